"""Data quality checks for rows that cleaning drops or leaves incomplete, and snapshot anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lag, lit, struct, when

from obole.columns import (
    AMOUNT,
    DATE,
    ENTITY_TYPE,
    EXTRACT_FIELDS,
    NAME,
    PARTY,
    POSTAL,
    YEAR,
)
from obole.functions.parsing import missing_to_null, parse_amount, parse_year
from obole.operators.series import forward_fill_dates
from obole.plans.register import Register
from obole.sources.tables import read_table

SHRINK_THRESHOLD_PERCENT = 99

# Maps each reason a retained row can be incomplete to its field and the parser used in cleaning.
COMPLETENESS_CHECKS = {
    "bad_year": (YEAR, parse_year),
    "bad_amount": (AMOUNT, parse_amount),
    "no_name": (NAME, missing_to_null),
    "no_postal_code": (POSTAL, missing_to_null),
}


def find_defective_rows(register: Register) -> DataFrame:
    """Return raw rows that cleaning drops or leaves incomplete, with ``reason`` and ``raw_value``.

    A dropped row appears once; a retained row appears once per invalid field.
    """

    def build_defect(reason: str, field: str) -> Column:
        value = missing_to_null(col(field))
        return struct(lit(reason).alias("reason"), value.alias("raw_value"))

    field_defects = [
        when(parser(col(field)).isNull(), build_defect(reason, field))
        for reason, (field, parser) in COMPLETENESS_CHECKS.items()
    ]
    defects = (
        when(register.is_gift, array(*field_defects))
        .when(register.is_tracked, array(build_defect("other_type", ENTITY_TYPE)))
        .otherwise(array(build_defect("other_party", PARTY)))
    )
    return register.raw.select("*", inline(defects)).filter(col("reason").isNotNull())


def count_defects(defective_rows: DataFrame) -> DataFrame:
    """Count defective rows per snapshot, reason and raw value."""
    return defective_rows.groupBy(DATE, "reason", "raw_value").agg(
        count("*").alias("n_rows")
    )


def check_snapshot_health(raw: DataFrame) -> DataFrame:
    """Return the row count, exact duplicate count and status per calendar day of the archive."""
    snapshot_stats = (
        raw.groupBy(DATE, *EXTRACT_FIELDS)
        .count()
        .groupBy(DATE)
        .agg(F.sum("count").alias("n_rows"), F.sum(col("count") - 1).alias("n_repeats"))
        .withColumn("rows_before", lag("n_rows").over(Window.orderBy(DATE)))
    )
    has_snapshot = col("calendar_date") == col(DATE)
    row_count = col("n_rows")
    previous_count = col("rows_before")
    has_shrunk = row_count * 100 < previous_count * SHRINK_THRESHOLD_PERCENT
    return forward_fill_dates(snapshot_stats, DATE).select(
        "calendar_date",
        when(has_snapshot, row_count).otherwise(0).alias("n_rows"),
        when(has_snapshot, col("n_repeats")).otherwise(0).alias("n_repeats"),
        when(has_snapshot, row_count - previous_count).alias("row_change"),
        when(~has_snapshot, "missing")
        .when(has_shrunk, "shrunk")
        .otherwise("ok")
        .alias("verdict"),
    )


def query_snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing snapshots, row count drops and duplicate rows for each day of the archive."""
    return check_snapshot_health(read_table(spark, data_dir, "contributions"))
