"""Giving seasonality: the share of its annual total that each party has raised by each month end.

This shows whether a total is ahead of or behind the usual pace. It requires an archive that spans
full years, such as the month-end snapshots of the register.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, median, month, struct, year

from obole.columns import DATE, PARTY_NO, YEAR
from obole.functions.arithmetic import safe_divide
from obole.plans.changes import aggregate_states
from obole.plans.register import Register
from obole.sources.tables import read_roster, read_table


def compute_giving_seasonality(register: Register) -> DataFrame:
    """Compute the cumulative share of the final annual total raised, per party and month.

    A year is included if its latest snapshot is from a later calendar year and shows a positive
    total, which is treated as final. Each month uses its last snapshot with contributions for that
    party and year, and is omitted if there is none. Unparseable amounts are skipped.
    """
    # There is one row per snapshot for a party and year.
    party_year_window = Window.partitionBy(PARTY_NO, YEAR)
    totals = aggregate_states(register.gifts_with_year, [PARTY_NO, YEAR]).withColumn(
        "final", F.max(struct(DATE, "amount")).over(party_year_window)
    )
    is_closed = (year(col("final")[DATE]) > col(YEAR)) & (col("final.amount") > 0)
    share = max_by(safe_divide(col("amount"), col("final.amount")), DATE).alias(
        "reached"
    )
    return (
        totals.filter(is_closed & (year(DATE) == col(YEAR)))
        .groupBy(PARTY_NO, YEAR, month(DATE).alias("month"))
        .agg(share)
        .groupBy(register.roster.name(), "month")
        .agg(
            count("*").alias("n_years"),
            median("reached").alias("usual_share"),
            F.min("reached").alias("lowest_share"),
            F.max("reached").alias("highest_share"),
        )
    )


def query_giving_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of its annual total that each party typically raises by each month end."""
    monthly_snapshots = read_table(spark, data_dir, "monthly_contributions")
    return compute_giving_seasonality(
        Register(monthly_snapshots, read_roster(spark, data_dir))
    )
