"""Distribution and concentration of donors' yearly totals within a single snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    floor,
    when,
)

from obole.columns import AMOUNT, DONOR_KEY, PARTY_NO, YEAR
from obole.functions.arithmetic import safe_divide
from obole.operators.ordering import with_running_total, top_per_group
from obole.plans.register import Register

PARTY_YEAR = [PARTY_NO, YEAR]
TOP_DONORS = 10

# Amounts are whole cents, so a band of this width holds at most 100,000 distinct values.
BAND_WIDTH = 1000


def _gifts_with_valid_amount(snapshot: Register) -> DataFrame:
    return snapshot.gifts_with_year.filter(col(AMOUNT).isNotNull())


def _aggregate_donor_totals(snapshot: Register) -> DataFrame:
    by_donor = _gifts_with_valid_amount(snapshot).groupBy(*PARTY_YEAR, *DONOR_KEY)
    return by_donor.agg(F.sum(AMOUNT).alias("amount"), count("*").alias("n_rows"))


def top_donors(snapshot: Register, n: int = TOP_DONORS) -> DataFrame:
    """Return the top ``n`` donors per party and year, with their share of the total."""
    order = [desc("amount"), *map(asc_nulls_last, DONOR_KEY)]
    top_donors_df = top_per_group(
        _aggregate_donor_totals(snapshot), PARTY_YEAR, order, n, "donor_rank"
    )
    party_totals_df = (
        _gifts_with_valid_amount(snapshot)
        .groupBy(*PARTY_YEAR)
        .agg(F.sum(AMOUNT).alias("raised"))
    )
    # Safe to broadcast: there is at most one row per party and four-digit year.
    return top_donors_df.join(broadcast(party_totals_df), PARTY_YEAR).select(
        snapshot.roster.name(),
        YEAR,
        "donor_rank",
        *DONOR_KEY,
        "amount",
        "n_rows",
        safe_divide(col("amount"), col("raised")).alias("amount_share"),
    )


def compute_amount_distribution(snapshot: Register) -> DataFrame:
    """Compute the exact median, 90th percentile and Gini index of donors' positive totals.

    All three are derived from cumulative donor counts per distinct total, which avoids sorting all
    of a party's donors together or comparing them pairwise.
    """
    amount, n_donors = col("amount"), col("count")
    histogram_df = (
        _aggregate_donor_totals(snapshot)
        .filter(amount > 0)
        .groupBy(*PARTY_YEAR, amount)
        .count()
    )
    cumulative_df = with_running_total(
        histogram_df,
        n_donors,
        band=floor(amount / BAND_WIDTH),
        order=[amount],
        groups=PARTY_YEAR,
    )
    n_below = col("weight_before")
    n_total = col("group_weight")
    n_above = n_total - n_below - n_donors

    def percentile(percent: int) -> Column:
        return F.min(when((n_below + n_donors) * 100 >= n_total * percent, amount))

    gini_numerator = F.sum(amount * n_donors * (n_below - n_above))
    return cumulative_df.groupBy(snapshot.roster.name(), YEAR).agg(
        F.sum(n_donors).alias("n_donors"),
        percentile(50).alias("median_total"),
        percentile(90).alias("p90_total"),
        safe_divide(gini_numerator, F.sum(n_donors) * F.sum(amount * n_donors)).alias(
            "gini"
        ),
    )


def query_top_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten donors per party and year, with their share of the total."""
    return top_donors(Register.load(spark, data_dir).latest())


def query_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and concentration of donors' yearly totals per party and year."""
    return compute_amount_distribution(Register.load(spark, data_dir).latest())
