"""Resume an interrupted run, given only a listing of the files it published."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    when,
)

from obole.columns import DATE
from obole.jobs.nightly import process_dates, rebuild_histories
from obole.jobs.outputs import Outputs
from obole.layouts import DATED_OUTPUTS
from obole.plans.geography import load_lookup
from obole.plans.register import Register
from obole.session import new_scratch_folder
from obole.sources.tables import read_table

# The column that counts contributions or switchers in each output. On every date, the first
# two have equal sums, as do the last two.
COUNT_COLUMN_BY_OUTPUT = {
    "cumulatif": "donateurs",
    "cumulatif_circ": "donateurs",
    "transfuges_od": "n",
    "transfuges_summary": "transfuges_entrants",
}


class MissingDates(ValueError):
    """Raised when register dates are missing from the stored outputs."""


def find_pending_snapshots(raw_df: DataFrame, listing: DataFrame) -> DataFrame:
    """Return snapshot dates with at least one ``<date>_<output>.csv`` missing from ``listing``."""
    expected_name = format_string("%s_%s.csv", col(DATE).cast("string"), "output")
    file_exists = col("file_name").isNotNull()
    last_complete = F.max(when(col("n_missing") == 0, col(DATE))).over(
        Window.partitionBy()
    )
    return (
        raw_df.groupBy(DATE)
        .agg(count("*").alias("n_rows"))
        .withColumn("output", explode(lit(list(DATED_OUTPUTS))))
        .join(listing, col("file_name") == expected_name, "left")
        .groupBy(DATE, "n_rows")
        .agg(
            count_if(~file_exists).cast("int").alias("n_missing"),
            bool_or(file_exists & (col("output") == "cumulatif")).alias("has_totals"),
        )
        .withColumn("is_late", coalesce(col(DATE) < last_complete, lit(False)))
        .filter(col("n_missing") > 0)
        .select(DATE, "n_missing", "has_totals", "is_late", "n_rows")
    )


def resume(
    register: Register, lookup: DataFrame, listing: DataFrame, outputs: Outputs
) -> list[date]:
    """Write all four outputs for each date that is incomplete in ``listing``; return those dates.

    Dates that a previous call already completed in ``outputs`` are not rewritten.
    """
    pending_df = find_pending_snapshots(register.raw, listing).select(DATE)
    pending_dates = sorted(row[DATE] for row in pending_df.collect())
    versions = register.known_versions or {}
    pending_versions = {
        day: versions.get(day) for day in pending_dates - outputs.done().keys()
    }
    process_dates(register, lookup, outputs, pending_versions)
    return pending_dates


def rebuild_histories_if_complete(register: Register, outputs: Outputs) -> None:
    """Rebuild the history tables, or raise if missing dates would make their deltas incorrect.

    An interrupted run's listing identifies its completed dates but does not contain their data.
    """
    if missing := sorted(register.dates - outputs.done().keys()):
        raise MissingDates(
            f"{len(missing)} dates, from {missing[0]} on, have no stored outputs"
        )
    rebuild_histories(outputs)


def count_outputs(outputs: Outputs, dates: list[date]) -> DataFrame:
    """Return the row count and the sum of the count column for each output on each of ``dates``."""
    output_dfs = [
        table.read(dates).select(
            col(table.column).alias(DATE),
            lit(name).alias("output_name"),
            col(COUNT_COLUMN_BY_OUTPUT[name]).alias("counted"),
        )
        for name, table in outputs.dated.items()
    ]
    # Add a placeholder row per date and output so that empty outputs are reported with zeros.
    placeholder_df = (
        outputs.spark.range(1)
        .select(explode(lit(dates).cast("array<date>")).alias(DATE))
        .withColumn("output_name", explode(lit(list(DATED_OUTPUTS))))
        .withColumn("counted", lit(None))
    )
    return (
        reduce(DataFrame.union, output_dfs, placeholder_df)
        .groupBy(DATE, "output_name")
        .agg(count("counted").alias("n_rows"), F.sum("counted").alias("n_counted"))
        .fillna(0, "n_counted")
    )


def query_pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot dates that still need processing, based on the output file names."""
    return find_pending_snapshots(
        read_table(spark, data_dir, "contributions"),
        read_table(spark, data_dir, "output_files"),
    )


def query_resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process an interrupted run's partial and missing dates, and return the output counts."""
    outputs = Outputs(spark, new_scratch_folder(spark))
    listing = read_table(spark, data_dir, "output_files")
    dates = resume(
        Register.load(spark, data_dir), load_lookup(spark, data_dir), listing, outputs
    )
    return count_outputs(outputs, dates)
