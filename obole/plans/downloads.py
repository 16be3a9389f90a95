"""Validate downloads awaiting ingestion and parse the rows of the valid extracts."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    posexplode,
    row_number,
    transform,
    when,
)

from obole.columns import DATE, EXTRACT_FIELDS
from obole.functions.delimited import parse_header, deduplicate_names, snake_case
from obole.functions.parsing import parse_filename_date
from obole.operators.joins import broadcast_if_small
from obole.operators.records import matches_layout, has_fields, parse_lines, with_layout
from obole.session import materialize
from obole.sources.extract_files import EXTRACT_SUFFIX
from obole.sources.tables import read_table

DOWNLOAD_ID = "download_id"
ACCEPTED = "accepted"
MALFORMED = "malformed"


def normalize_headers(downloads: DataFrame) -> DataFrame:
    """Map each download's header fields to unique ASCII column names, one row per field."""
    column_names = deduplicate_names(transform("raw_name", snake_case)).alias(
        "column_name"
    )
    return (
        downloads.select(
            DOWNLOAD_ID, parse_header(col("header_line")).alias("raw_name")
        )
        .select(
            DOWNLOAD_ID,
            posexplode(arrays_zip("raw_name", column_names)).alias("place", "field"),
        )
        .select(DOWNLOAD_ID, (col("place") + 1).alias("field_no"), "field.*")
    )


def precheck_downloads(downloads: DataFrame, suffix: str = EXTRACT_SUFFIX) -> DataFrame:
    """Add the snapshot date, layout and ``fault`` columns.

    ``fault`` holds the first failed check: file name, HTTP status or header.
    """
    is_http_success = coalesce(col("http_status").between(200, 299), lit(False))
    failure_reason = (
        when(col(DATE).isNull(), "bad_name")
        .when(~is_http_success, "bad_status")
        .when(~has_fields(EXTRACT_FIELDS), "bad_header")
    )
    return (
        with_layout(downloads, EXTRACT_FIELDS)
        .withColumn(DATE, parse_filename_date(col("file_name"), suffix))
        .withColumn("fault", failure_reason)
    )


@dataclass(frozen=True, eq=False)
class Deliveries:
    """Download attempts and their raw lines."""

    downloads: DataFrame
    lines: DataFrame
    suffix: str = EXTRACT_SUFFIX

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, suffix: str = EXTRACT_SUFFIX
    ) -> "Deliveries":
        """Load both download tables. Valid file names are a date followed by ``suffix``."""
        downloads = read_table(spark, data_dir, "downloads")
        return cls(downloads, read_table(spark, data_dir, "download_lines"), suffix)

    def validate(self) -> DataFrame:
        """Add a ``verdict`` to each download, accepting the latest valid download per date."""
        line_counts = self.lines.groupBy(DOWNLOAD_ID).agg(count("*").alias("n_lines"))
        failure_reason = coalesce("fault", when(col("n_lines").isNull(), "no_lines"))
        window = Window.partitionBy(DATE, failure_reason).orderBy(
            desc("fetched_at"), desc(DOWNLOAD_ID)
        )
        dedup_status = when(row_number().over(window) == 1, ACCEPTED).otherwise(
            "superseded"
        )
        return (
            precheck_downloads(self.downloads, self.suffix)
            .join(line_counts, DOWNLOAD_ID, "left")
            .withColumn("verdict", coalesce(failure_reason, dedup_status))
            .fillna(0, "n_lines")
            .drop("fault")
        )

    @cached_property
    def _verdicts(self) -> DataFrame:
        return materialize(self.validate())

    def accepted(self) -> DataFrame:
        """Return the accepted downloads: at most one per date, so they are safe to broadcast."""
        return self._verdicts.filter(col("verdict") == ACCEPTED)

    def rejected(self) -> DataFrame:
        """Return the downloads that failed validation or were superseded, with their verdicts."""
        return self._verdicts.filter(col("verdict") != ACCEPTED)

    def are_all_misnamed(self) -> bool:
        """Return whether downloads exist but none has a date, which suggests a wrong ``suffix``."""
        return bool(self._verdicts.agg(bool_and(col(DATE).isNull())).first()[0])

    def rows(self) -> DataFrame:
        """Parse well-formed lines of accepted downloads into string fields and a snapshot date."""
        parsed = parse_lines(self._accepted_lines(), EXTRACT_FIELDS)
        return parsed.select(DOWNLOAD_ID, "line_no", DATE, *EXTRACT_FIELDS)

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines of accepted downloads, with ``malformed`` as ``reason``."""
        malformed = self._accepted_lines().filter(~matches_layout())
        return malformed.select(*self.lines.columns, lit(MALFORMED).alias("reason"))

    def rejected_lines(self) -> DataFrame:
        """Return the lines of rejected downloads, with the verdict as ``reason``."""
        reasons = self.rejected().select(DOWNLOAD_ID, col("verdict").alias("reason"))
        return self.lines.join(broadcast_if_small(reasons), DOWNLOAD_ID)

    def _accepted_lines(self) -> DataFrame:
        layouts = self.accepted().select(DOWNLOAD_ID, DATE, "layout")
        return self.lines.join(broadcast(layouts), DOWNLOAD_ID)


def query_normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's French header fields as unique lowercase ASCII column names."""
    return normalize_headers(read_table(spark, data_dir, "downloads"))


def query_validate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's validation result, with at most one accepted per date."""
    return (
        Deliveries.load(spark, data_dir)
        .validate()
        .select(DOWNLOAD_ID, DATE, "n_lines", "verdict")
    )
