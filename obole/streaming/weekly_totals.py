"""Weekly opening, closing and peak totals per party, fiscal year and district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, trunc
from pyspark.sql.streaming import StreamingQuery

from obole.columns import AMOUNT, DATE, DISTRICT_CODE, PARTY, PARTY_NO, POSTAL, YEAR
from obole.functions.arithmetic import sum_or_zero
from obole.operators.joins import lookup_join
from obole.plans.geography import load_lookup
from obole.plans.register import Register
from obole.roster import Roster
from obole.session import materialize, new_scratch_folder
from obole.sources.stored import StoredTable
from obole.sources.tables import read_roster
from obole.streaming.batches import Feed, RunningAggregate

GROUP_KEYS = (PARTY, YEAR, DISTRICT_CODE)
GROUP_SCHEMA = "entite_politique string, annee_financiere int, co_circ string"
DAILY_SCHEMA = f"snapshot_date date, {GROUP_SCHEMA}, amount decimal(28,2)"
WEEKLY_SCHEMA = f"""
    week_start date, {GROUP_SCHEMA}, n_snapshots int, opening_amount decimal(28,2),
    closing_amount decimal(28,2), peak_amount decimal(28,2)"""


class WeeklyDistrictTotals:
    """Accumulates daily totals, then rolls them up by week, since a snapshot may span batches."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.daily = RunningAggregate(
            spark, f"{output_dir}/daily", DAILY_SCHEMA, _sum_by_date
        )
        self.weekly = StoredTable(spark, f"{output_dir}/weekly", WEEKLY_SCHEMA)

    def start(
        self, source: Feed, roster: Roster, lookup_df: DataFrame
    ) -> StreamingQuery:
        """Start streaming raw contributions. Arrival order and batching do not affect results."""
        districts_df = materialize(lookup_df.select(POSTAL, DISTRICT_CODE))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            joined_df = lookup_join(batch_df, districts_df, [POSTAL])
            amounts_df = joined_df.select(
                DATE, roster.name(), YEAR, DISTRICT_CODE, col(AMOUNT).alias("amount")
            )
            self.daily.add(amounts_df, batch_id)
            self.weekly.replace(_aggregate_by_week(self.daily.read()))

        contributions_df = Register(
            source.read(self.spark, "contributions"), roster
        ).gifts
        projected_df = contributions_df.select(DATE, PARTY_NO, YEAR, POSTAL, AMOUNT)
        return source.start(projected_df, self.output_dir, process_batch)


def _sum_by_date(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy(DATE, *GROUP_KEYS).agg(sum_or_zero("amount").alias("amount"))


def _aggregate_by_week(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy(trunc(DATE, "week").alias("week_start"), *GROUP_KEYS).agg(
        count("*").alias("n_snapshots"),
        min_by("amount", DATE).alias("opening_amount"),
        max_by("amount", DATE).alias("closing_amount"),
        F.max("amount").alias("peak_amount"),
    )


def query_stream_weekly_district_totals(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Stream the archive, and return each week's totals per party, fiscal year and district."""
    job = WeeklyDistrictTotals(spark, new_scratch_folder(spark))
    source = Feed(f"{data_dir}/contributions.parquet")
    job.start(
        source, read_roster(spark, data_dir), load_lookup(spark, data_dir)
    ).awaitTermination()
    return job.weekly.read()
