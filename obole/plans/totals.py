"""Party contribution totals for the open fiscal year, split by new and returning donors.

A contribution counts as returning if the same snapshot has one from the same donor to the same
party in any earlier year. As in the published figures, ``donateurs`` counts rows, not distinct
donors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from obole.columns import (
    AMOUNT,
    AMOUNT_TEXT,
    DATE,
    DISTRICT_KEY,
    DONOR_KEY,
    OPEN_YEAR,
    PARTY,
    PARTY_NO,
    POSTAL,
    TOTAL,
    TOTALS_DATE,
    YEAR,
)
from obole.functions.arithmetic import MONEY_TYPE, safe_divide, sum_or_zero, sum_strict
from obole.functions.parsing import parse_amount
from obole.plans.geography import load_lookup, with_district
from obole.plans.register import Register


def find_returning_donors(register: Register) -> DataFrame:
    """Return the donor-party pairs with a contribution before the open year, per snapshot."""
    return (
        register.gifts_with_open_year.filter(col(YEAR) < col(OPEN_YEAR))
        .select(DATE, *DONOR_KEY, PARTY_NO)
        .distinct()
        .select(
            DATE, *DONOR_KEY, register.roster.name(), lit(1).alias("ancien_donateur")
        )
    )


def party_totals(register: Register, skip_unreadable: bool = False) -> DataFrame:
    """Compute all measures per snapshot and party.

    Any unparseable amount makes its group's sums null, unless ``skip_unreadable`` is set.
    """
    return aggregate_totals(_aggregate_donor_totals(register, skip_unreadable))


def district_totals(
    register: Register, lookup: DataFrame, skip_unreadable: bool = False
) -> DataFrame:
    """Compute all measures per snapshot, party and district.

    Unmatched postal codes are grouped under a null district.
    """
    postal_totals = sum_additive_measures(
        _aggregate_donor_totals(register, skip_unreadable), POSTAL
    )
    return aggregate_totals(with_district(postal_totals, lookup), *DISTRICT_KEY)


def aggregate_totals(measures: DataFrame, *group_columns: str) -> DataFrame:
    """Roll up additive measures by snapshot, party and ``group_columns``, then add derived ones."""
    return _with_shares(sum_additive_measures(measures, *group_columns), *group_columns)


def _aggregate_donor_totals(register: Register, skip_unreadable: bool) -> DataFrame:
    """Compute the additive measures per snapshot, donor and party.

    A single aggregation covers both the open year and earlier years. This avoids a self-join, and
    partial aggregation reduces skewed donor keys before the shuffle.
    """
    is_open = col(YEAR) == col(OPEN_YEAR)
    is_returning = col("first_year") < col(OPEN_YEAR)
    # Most rows are from earlier years, whose amounts do not need parsing.
    open_year_amount = when(is_open, parse_amount(col(AMOUNT_TEXT)))
    total = sum_or_zero(AMOUNT) if skip_unreadable else sum_strict(col(AMOUNT), is_open)
    return (
        register.gifts_with_open_year.withColumn(AMOUNT, open_year_amount)
        .groupBy(DATE, OPEN_YEAR, PARTY_NO, *DONOR_KEY)
        .agg(
            total.alias(TOTAL),
            count_if(is_open).alias("donateurs"),
            F.min(YEAR).alias("first_year"),
        )
        .filter(col("donateurs") > 0)
        .select(
            col(DATE).alias(TOTALS_DATE),
            col(OPEN_YEAR).alias(YEAR),
            register.roster.name(),
            POSTAL,
            TOTAL,
            "donateurs",
            when(is_returning, col("donateurs"))
            .otherwise(0)
            .alias("anciens_donateurs"),
            when(is_returning, col(TOTAL)).alias("cumulatif_anciens"),
        )
    )


def sum_additive_measures(measures: DataFrame, *group_columns: str) -> DataFrame:
    """Sum the four additive measures by snapshot, party and ``group_columns``."""
    return measures.groupBy(TOTALS_DATE, YEAR, PARTY, *group_columns).agg(
        sum_strict(col(TOTAL)).alias(TOTAL),
        F.sum("donateurs").alias("donateurs"),
        F.sum("anciens_donateurs").alias("anciens_donateurs"),
        sum_or_zero("cumulatif_anciens").alias("cumulatif_anciens"),
    )


def _with_shares(measures: DataFrame, *group_columns: str) -> DataFrame:
    total, donors = col(TOTAL), col("donateurs")
    new_donors = donors - col("anciens_donateurs")
    new_amount = (total - col("cumulatif_anciens")).cast(MONEY_TYPE)
    return measures.select(
        PARTY,
        YEAR,
        *group_columns,
        total,
        donors,
        "anciens_donateurs",
        new_donors.alias("nouveaux_donateurs"),
        when(total.isNotNull(), col("cumulatif_anciens")).alias("cumulatif_anciens"),
        new_amount.alias("cumulatif_nouveaux"),
        safe_divide(new_donors, donors).alias("pct_nouveaux_donateurs"),
        safe_divide(new_amount, total).alias("pct_cumulatif_nouveaux"),
        TOTALS_DATE,
    )


def load_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input tables in ``data_dir`` and compute district totals for all snapshots."""
    return district_totals(Register.load(spark, data_dir), load_lookup(spark, data_dir))


def query_returning_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donor-party pairs seen before each snapshot's open fiscal year."""
    return find_returning_donors(Register.load(spark, data_dir))


def query_party_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date totals from new and returning donors, per snapshot and party."""
    return party_totals(Register.load(spark, data_dir))


def query_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date amounts and donor counts per snapshot, party and electoral district."""
    return load_district_totals(spark, data_dir)
