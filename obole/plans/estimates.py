"""Approximate aggregations over the full archive.

Bounded-size sketches avoid shuffling individual contribution or donor rows.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    xxhash64,
)

from obole.columns import AMOUNT, DATE, NAME, PARTY, PARTY_NO, POSTAL, YEAR
from obole.operators.frequent import find_frequent_values
from obole.plans.register import Register

# A HyperLogLog sketch with 2^14 buckets takes at most 16 kB and has a standard error of 0.8%.
DONOR_SKETCH_BITS = 14
# The rank error of a KLL sketch of this size rarely exceeds 0.15 percentage points.
QUANTILE_SKETCH_SIZE = 2048

PERCENTILES = (25, 50, 75, 90, 99)
HEAVY_HITTER_ONE_IN = 500


def _build_donor_sketches(register: Register) -> DataFrame:
    """Compute the row count and an HLL donor ``sketch`` per snapshot, party and year."""
    # xxhash64 skips nulls, so without the null flag (x, null) and (null, x) would collide.
    donor_hash = xxhash64(NAME, col(NAME).isNull(), POSTAL)
    return register.gifts.groupBy(DATE, PARTY_NO, YEAR).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(donor_hash, DONOR_SKETCH_BITS).alias("sketch"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch.

    An unmerged sketch's estimate depends on input order, so it is first unioned with itself.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch)).alias("donors_estimate")


def estimate_distinct_donors(register: Register) -> DataFrame:
    """Return row counts and approximate distinct donor counts per snapshot, party and year."""
    return _build_donor_sketches(register).select(
        DATE,
        register.roster.name(),
        YEAR,
        "n_rows",
        _estimate_cardinality(col("sketch")),
    )


def donor_sketches(register: Register) -> DataFrame:
    """Build one mergeable donor ``sketch`` per party and year across all snapshots.

    Pre-aggregating by snapshot keeps any single task from merging the sketches of the whole scan.
    """
    return (
        _build_donor_sketches(register)
        .filter(col(YEAR).isNotNull())
        .groupBy(register.roster.name(), YEAR)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_donor_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each party's distinct donors for every year range, using only the sketches."""
    start_years = collect_list(YEAR).over(Window.partitionBy(PARTY).orderBy(YEAR))
    cumulative_window = Window.partitionBy(PARTY, "from_year").orderBy(YEAR)
    return (
        sketches.withColumn("starts", start_years)
        .withColumn("from_year", explode("starts"))
        .withColumn("sketch", hll_union_agg("sketch").over(cumulative_window))
        .select(
            PARTY,
            "from_year",
            col(YEAR).alias("to_year"),
            _estimate_cardinality(col("sketch")),
        )
    )


def estimate_amount_quantiles(
    register: Register, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate contribution amount quantiles per snapshot, party and year.

    The sketch stores integer cents, so every estimate is an amount that occurs in the data.
    """
    cents = (col(AMOUNT) * 100).cast("long")
    ranks = lit([percentile / 100 for percentile in percentiles])
    estimates = map_from_arrays(
        lit(list(percentiles)), kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    amount = (
        (col("cents") * Decimal("0.01")).cast("decimal(18,2)").alias("amount_estimate")
    )
    return (
        register.gifts_with_year.groupBy(DATE, PARTY_NO, YEAR)
        .agg(
            count(AMOUNT).alias("n_amounts"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .filter(col("n_amounts") > 0)
        .select("*", explode(estimates).alias("pct", "cents"))
        .select(DATE, register.roster.name(), YEAR, "pct", "n_amounts", amount)
    )


def find_frequent_postal_codes(
    register: Register, inverse_support: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find the heavy-hitter postal codes in each snapshot.

    The threshold is at least ``1 / inverse_support`` of the rows with a non-null postal code.
    """
    with_postal_code = register.gifts.filter(col(POSTAL).isNotNull())
    heavy_hitters = find_frequent_values(
        with_postal_code, DATE, POSTAL, inverse_support
    )
    return heavy_hitters.withColumnRenamed("n_rows", "rows_estimate")


def query_approx_distinct_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct donor counts per snapshot, party and year."""
    return estimate_distinct_donors(Register.load(spark, data_dir))


def query_approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate contribution amount quantiles per snapshot, party and year."""
    return estimate_amount_quantiles(Register.load(spark, data_dir))


def query_approx_heavy_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's heavy-hitter postal codes, such as placeholders."""
    return find_frequent_postal_codes(Register.load(spark, data_dir))
