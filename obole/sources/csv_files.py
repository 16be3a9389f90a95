"""The published CSV dialect: UTF-8, commas, a header, ``NA`` for null and doubled quotes."""

import csv
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from obole.functions.display import NULL_TEXT
from obole.operators.ordering import with_row_number
from obole.sources.filesystem import Folder, split_path

CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_TEXT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
RECORDS_PER_FILE = 200_000

# A record ends at the first line feed outside quotes.
RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def csv_writer(
    df: DataFrame, records_per_file: int = RECORDS_PER_FILE
) -> DataFrameWriter:
    """Return a writer for the dialect. Files are kept small as multiline CSV is not splittable."""
    writer = df.write.format("csv").options(
        **CSV_OPTIONS, maxRecordsPerFile=records_per_file
    )
    return writer.option(
        "comment", "\0"
    )  # Otherwise a record that starts with # is quoted.


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in Folder(spark, folder).names()
        if name.endswith(".csv")
    ]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def read_csv_by_name(
    spark: SparkSession, files: Iterable[str], schema: StructType
) -> DataFrame:
    """Read CSV files into one DataFrame, matching their columns to ``schema`` by name.

    A single scan would resolve columns by position, so each distinct header gets its own scan.
    Extra columns are dropped; a missing column or an unparseable value raises an error.
    """
    files_by_header = defaultdict(list)
    for file in files:
        folder, name = split_path(file)
        files_by_header[Folder(spark, folder).first_line(name) or b""].append(file)
    scans = [
        _scan_csv(spark, header, paths, schema)
        for header, paths in files_by_header.items()
    ]
    return (
        reduce(DataFrame.unionByName, scans)
        if scans
        else empty_dataframe(spark, schema)
    )


def _scan_csv(
    spark: SparkSession, header: bytes, files: list[str], schema: StructType
) -> DataFrame:
    columns = next(csv.reader([header.decode("utf-8-sig")]))
    if missing := [name for name in schema.names if name not in columns]:
        raise ValueError(f"{files[0]} lacks the columns {missing}")
    types = {field.name: field.dataType for field in schema}
    file_schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )
    reader = spark.read.schema(file_schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(files).select(*schema.names)


def read_written_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``csv_writer`` output as raw ``record`` text with a ``row_no``, skipping headers."""
    file_name = col("_metadata.file_name")
    partition_id, file_index = (
        regexp_extract(file_name, pattern, 1).cast("long")
        for pattern in (r"^part-(\d+)", r"c(\d+)\.csv$")
    )
    records = spark.read.text(folder, wholetext=True).select(
        struct(partition_id, file_index).alias("file"),
        posexplode(regexp_extract_all("value", lit(RECORD_PATTERN), 1)).alias(
            "place", "record"
        ),
    )
    data_rows = records.filter(col("place") > 0)
    return with_row_number(data_rows, band=col("file"), order=["place"]).select(
        "row_no", "record"
    )
