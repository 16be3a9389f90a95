"""Parsing and validation of published CSV files: file names, headers and rows."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    map_contains_key,
    map_from_arrays,
    min_by,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    struct,
    when,
)

from obole.columns import DISTRICT_KEY
from obole.functions.arithmetic import MONEY_TYPE
from obole.functions.delimited import split_csv_line
from obole.functions.evaluation import prevent_inlining
from obole.functions.parsing import parse_filename_date, missing_to_null
from obole.layouts import DATED_OUTPUTS
from obole.operators.joins import first_per_key
from obole.session import materialize
from obole.sources.extract_files import parse_dated_names
from obole.sources.filesystem import Folder
from obole.sources.tables import read_table
from obole.sources.text_lines import FILE, LINE, LINE_NO, read_lines, read_records

LINE_TEXT = "line_text"
OUTPUT_DATE = "output_date"
OUTPUT_NAME = "output_name"
ACCEPTED = "accepted"

INTEGER_PATTERN = r"\A[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
ALL_COLUMNS = {
    name: dtype
    for spec in DATED_OUTPUTS.values()
    for name, dtype in spec.columns.items()
}


@dataclass(frozen=True, eq=False)
class PublishedFiles:
    """``lines`` has the ``file_name``, ``line_no`` and ``line_text`` of each line, header first."""

    lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "PublishedFiles":
        """Load file contents from the ``published_lines`` table."""
        return cls(read_table(spark, data_dir, "published_lines"))

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "PublishedFiles":
        """Read the UTF-8 files in a folder whose names match a dated output.

        Supports line breaks in quoted fields and Windows (CRLF) line endings.
        """
        all_names = Folder(spark, folder).names()
        by_output = (
            parse_dated_names(all_names, f"_{output}.csv") for output in DATED_OUTPUTS
        )
        names = [name for files in by_output for name in files.values()]

        def is_complete(line: Column) -> Column:
            fields = split_csv_line(rtrim(line.cast("string"), lit("\r")))
            return array_size(fields) == size(_expected_columns())

        records = read_records(
            lambda batch: read_lines(spark, folder, batch), names, ",", is_complete
        )
        text = make_valid_utf8(col(LINE).cast("string"))
        lines = materialize(records.select(FILE, LINE_NO, text.alias(LINE_TEXT)))
        endings = lines.groupBy(FILE).agg(
            min_by(LINE_TEXT, LINE_NO).endswith("\r").alias("is_windows")
        )
        stripped = coalesce(
            when(col("is_windows"), regexp_replace(LINE_TEXT, r"\r\z", "")), LINE_TEXT
        )
        # There are at most four files per date, so the file list is safe to broadcast.
        return cls(
            lines.join(broadcast(endings), FILE).select(
                FILE, LINE_NO, stripped.alias(LINE_TEXT)
            )
        )

    @cached_property
    def files(self) -> DataFrame:
        """One row per file, with its ``verdict`` and any date and output parsed from its name."""
        has_valid_header = sort_array("header").eqNullSafe(
            sort_array(_expected_columns())
        )
        status = (
            when(col(OUTPUT_DATE).isNull(), "bad_name")
            .when(has_valid_header, ACCEPTED)
            .otherwise("bad_header")
        )
        metadata = self.lines.groupBy(FILE).agg(
            F.min(LINE_NO).alias("header_no"),
            split_csv_line(min_by(LINE_TEXT, LINE_NO)).alias("header"),
            (count("*") - 1).alias("n_lines"),
        )
        dates = [
            parse_filename_date(col(FILE), f"_{name}.csv") for name in DATED_OUTPUTS
        ]
        names = [when(day.isNotNull(), name) for day, name in zip(dates, DATED_OUTPUTS)]
        filename_columns = {
            OUTPUT_DATE: coalesce(*dates),
            OUTPUT_NAME: coalesce(*names),
        }
        return materialize(
            metadata.withColumns(filename_columns).withColumn("verdict", status)
        )

    @cached_property
    def good_rows(self) -> DataFrame:
        """The valid rows of all accepted files, typed, with null in the columns of other outputs.

        A valid row is well formed, matches its file's date and has values that cast to their types.
        Only districts, money and shares are nullable. Duplicate keys keep the first row per file.
        """
        accepted = broadcast(self.files.filter(col("verdict") == ACCEPTED))
        parsed = (
            self.lines.join(accepted, FILE)
            .filter(col(LINE_NO) != col("header_no"))
            .withColumn("values", prevent_inlining(split_csv_line(col(LINE_TEXT))))
            .filter(array_size("values") == size("header"))
            .withColumn("fields", prevent_inlining(map_from_arrays("header", "values")))
        )
        values = [_cast_field(name).alias(name) for name in ALL_COLUMNS]
        typed = parsed.withColumn("row", prevent_inlining(struct(*values)))
        # As a plain filter, a condition on every field would take the optimizer exponential time.
        all_fields_valid = prevent_inlining(
            array_min(array(*map(_is_valid, ALL_COLUMNS)))
        )
        flagged = typed.withColumn("is_good", all_fields_valid)
        valid = flagged.filter("is_good").select(
            FILE,
            LINE_NO,
            OUTPUT_DATE,
            OUTPUT_NAME,
            "row.*",
            col(LINE_NO).alias("order"),
        )
        keys = [name for name, dtype in ALL_COLUMNS.items() if dtype == "string"]
        return materialize(first_per_key(valid, [FILE, *keys], "order"))

    def rows(self, output: str) -> DataFrame:
        """Return the valid rows of one output, projected to its schema."""
        output_rows = self.good_rows.filter(col(OUTPUT_NAME) == output)
        return output_rows.select(*DATED_OUTPUTS[output].columns)

    def accepted_dates(self) -> dict[str, set[date]]:
        """Map each output to the dates that have an accepted file, with or without rows."""
        accepted = self.files.filter(col("verdict") == ACCEPTED).select(
            OUTPUT_NAME, OUTPUT_DATE
        )
        rows = accepted.collect()
        return {
            name: {day for output, day in rows if output == name}
            for name in DATED_OUTPUTS
        }

    def bad_lines(self) -> DataFrame:
        """Return all lines of rejected files (verdict as ``reason``) and each ``bad_row``."""
        with_status = self.lines.join(
            self.files.select(FILE, "header_no", "verdict"), FILE
        )
        is_accepted = col("verdict") == ACCEPTED
        reason = when(is_accepted, "bad_row").otherwise(col("verdict"))
        return (
            with_status.filter(~is_accepted | (col(LINE_NO) != col("header_no")))
            .join(self.good_rows, [FILE, LINE_NO], "left_anti")
            .select(FILE, LINE_NO, LINE_TEXT, reason.alias("reason"))
        )

    def validate(self) -> DataFrame:
        """Return each file's ``verdict``, line count excluding the header, and valid row count."""
        valid_counts = self.good_rows.groupBy(FILE).agg(count("*").alias("n_rows"))
        file_statuses = self.files.select(
            FILE, OUTPUT_DATE, OUTPUT_NAME, "verdict", "n_lines"
        )
        return file_statuses.join(valid_counts, FILE, "left").fillna(0, "n_rows")


def _expected_columns() -> Column:
    cases = [
        when(col(FILE).endswith(f"_{name}.csv"), lit(list(output.columns)))
        for name, output in DATED_OUTPUTS.items()
    ]
    return coalesce(*cases)


def _get_field(name: str) -> Column:
    return missing_to_null(col("fields")[name])


def _cast_field(name: str) -> Column:
    """Cast a field to its type, returning null if it is missing, malformed or out of range."""
    text, dtype = _get_field(name), ALL_COLUMNS[name]
    if dtype == "string":
        return text
    if dtype == "date":
        return when(text == col(OUTPUT_DATE).cast("string"), col(OUTPUT_DATE))
    if dtype in ("int", "bigint"):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    number = when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    if dtype == "double":
        return when(F.abs(number) < float("inf"), number)
    # Check the magnitude first, since exact arithmetic on an extreme exponent could take hours.
    bounded_text = when(F.abs(number) < 1e-3, "0").when(F.abs(number) < 1e30, text)
    return bounded_text.try_cast(dtype)


def _is_valid(name: str) -> Column:
    is_nullable = name in DISTRICT_KEY or ALL_COLUMNS[name] in (MONEY_TYPE, "double")
    null_allowed = (
        _get_field(name).isNull() if is_nullable else ~map_contains_key("fields", name)
    )
    return col("row")[name].isNotNull() | null_allowed
