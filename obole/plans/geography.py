"""Map postal codes to electoral districts.

The lookup grows with the number of postal codes, and the join key is skewed: one placeholder code
can account for a third of all contributions. Totals are therefore pre-aggregated by postal code or
donor before the join, and row-level joins check the lookup's size first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    grouping,
    lit,
    when,
)

from obole.columns import (
    AMOUNT,
    DATE,
    DISTRICT_KEY,
    DISTRICT_CODE,
    LOOKUP_POSTAL,
    MUNICIPALITY,
    NAME,
    PARTY_CODE,
    PARTY_NO,
    POSTAL,
    POSTAL_FIELDS,
    REGION,
    YEAR,
)
from obole.functions.arithmetic import sum_or_zero
from obole.functions.parsing import missing_to_null, normalise_postal_code
from obole.operators.joins import (
    broadcast_if_small,
    first_per_key,
    join_null_safe,
    lookup_join,
)
from obole.plans.register import Register, clean_contributions
from obole.sources.tables import read_table

GEO_COLUMNS = (REGION, DISTRICT_CODE, MUNICIPALITY)
ROLLUP_LEVELS = ("municipality", "district", "region", "all")


def _select_postal_fields(postal_districts: DataFrame) -> DataFrame:
    fields = [missing_to_null(col(name)).alias(name) for name in POSTAL_FIELDS]
    return postal_districts.select("line_no", *fields).withColumnRenamed(
        LOOKUP_POSTAL, POSTAL
    )


def district_lookup(postal_districts: DataFrame) -> DataFrame:
    """Deduplicate by postal code, keeping the first line. Null is treated as a regular key."""
    return first_per_key(_select_postal_fields(postal_districts), [POSTAL], "line_no")


def load_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the district lookup from the input tables in ``data_dir``."""
    return district_lookup(read_table(spark, data_dir, "postal_districts"))


def with_district(postal_totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the geography columns to a DataFrame pre-aggregated to a few rows per postal code."""
    return join_null_safe(postal_totals, lookup, [POSTAL], "left")


def enrich_contributions(register: Register, lookup: DataFrame) -> DataFrame:
    """Add the district to each cleaned contribution, or null if its postal code is unmatched."""
    contributions = clean_contributions(register).drop(PARTY_CODE)
    return lookup_join(contributions, lookup.select(POSTAL, *DISTRICT_KEY), [POSTAL])


def _activity_per_donor(contributions: DataFrame, *keys: str) -> DataFrame:
    return (
        contributions.groupBy(*keys, POSTAL, NAME)
        .agg(count("*").alias("n_rows"), F.sum(AMOUNT).alias("amount"))
        .withColumn("n_donors", lit(1))
    )


def _activity_per_postal_code(contributions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate row count, donor count and amount by ``keys`` and postal code.

    Each donor has a single postal code, so donor counts are additive too.
    """
    return (
        _activity_per_donor(contributions, *keys)
        .groupBy(*keys, POSTAL)
        .agg(*_activity_sum_exprs())
    )


def _activity_sum_exprs() -> list:
    counts = [F.sum(name).alias(name) for name in ("n_rows", "n_donors")]
    return [*counts, sum_or_zero("amount").alias("amount")]


def aggregate_district_activity(register: Register, lookup: DataFrame) -> DataFrame:
    """Aggregate rows, amount and distinct donors per snapshot, party and district, over all years.

    A party has few donors per postal code, so donor rows are joined directly to the lookup,
    avoiding the shuffle needed to aggregate by postal code first.
    """
    donors = _activity_per_donor(register.gifts, DATE, PARTY_NO)
    districts = broadcast_if_small(lookup.select(POSTAL, *DISTRICT_KEY))
    return (
        join_null_safe(donors, districts, [POSTAL], "left")
        .groupBy(DATE, PARTY_NO, *DISTRICT_KEY)
        .agg(*_activity_sum_exprs())
        .select(
            DATE, register.roster.name(), *DISTRICT_KEY, "n_rows", "amount", "n_donors"
        )
    )


def build_geography_rollup(snapshot: Register, lookup: DataFrame) -> DataFrame:
    """Roll up one snapshot's activity per party and year, from municipality to province level."""
    level_index = sum(grouping(geo_col) for geo_col in GEO_COLUMNS)
    geo_level = get(lit(list(ROLLUP_LEVELS)), level_index.cast("int")).alias(
        "geo_level"
    )
    grouping_sets = [
        [PARTY_NO, YEAR, *GEO_COLUMNS[:depth]] for depth in range(len(GEO_COLUMNS) + 1)
    ]
    return (
        with_district(_activity_per_postal_code(snapshot.gifts, PARTY_NO, YEAR), lookup)
        .groupingSets(grouping_sets, PARTY_NO, YEAR, *GEO_COLUMNS)
        .agg(geo_level, *_activity_sum_exprs())
        .select(
            snapshot.roster.name(),
            YEAR,
            "geo_level",
            *GEO_COLUMNS,
            "n_rows",
            "n_donors",
            "amount"
        )
    )


def audit_postal_matches(snapshot: Register, postal_districts: DataFrame) -> DataFrame:
    """Return the row count, amount and lookup match status of each postal code in a snapshot."""
    reference_codes = (
        _select_postal_fields(postal_districts)
        .filter(col(POSTAL).isNotNull())
        .groupBy(POSTAL)
        .agg(count_distinct(DISTRICT_CODE).cast("int").alias("n_districts"))
    )
    postal_totals = snapshot.gifts.groupBy(POSTAL).agg(
        count("*").alias("n_rows"), sum_or_zero(AMOUNT).alias("amount")
    )
    repair_candidates = reference_codes.select(col(POSTAL).alias("tidied"))
    joined = postal_totals.join(reference_codes, POSTAL, "left").join(
        repair_candidates, normalise_postal_code(col(POSTAL)) == col("tidied"), "left"
    )
    match_status = (
        when(col(POSTAL).isNull(), "missing")
        .when(col("n_districts") > 1, "split")
        .when(col("n_districts").isNotNull(), "listed")
        .when(col("tidied").isNotNull(), "repairable")
        .otherwise("unknown")
    )
    return joined.select(
        POSTAL,
        "n_rows",
        "amount",
        coalesce("n_districts", lit(0)).alias("n_districts"),
        match_status.alias("verdict"),
        when(match_status == "repairable", col("tidied")).alias("repaired_code"),
    )


def query_district_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postal code table deduplicated to the first district listed for each code."""
    return load_lookup(spark, data_dir)


def query_enriched_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned contributions of all snapshots, enriched with their electoral district."""
    return enrich_contributions(
        Register.load(spark, data_dir), load_lookup(spark, data_dir)
    )


def query_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's yearly totals by municipality, district, region and province."""
    return build_geography_rollup(
        Register.load(spark, data_dir).latest(), load_lookup(spark, data_dir)
    )


def query_postal_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the latest snapshot for missing, unmatched, mistyped or multi-district postal codes."""
    snapshot = Register.load(spark, data_dir).latest()
    return audit_postal_matches(
        snapshot, read_table(spark, data_dir, "postal_districts")
    )
