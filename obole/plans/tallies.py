"""Compute totals and switch flows with one scan of the contributions and one shuffle by donor.

Additive measures are pre-aggregated by date, party, location and origin party. The origin is null
for donors who did not switch. The pre-aggregated table is small, and every nightly output is
rolled up from it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count_if, posexplode, struct, when

from obole.columns import (
    AMOUNT,
    AMOUNT_TEXT,
    DATE,
    DISTRICT_KEY,
    DONOR_KEY,
    FLOWS_DATE,
    OPEN_YEAR,
    ORIGIN,
    PARTY,
    PARTY_NO,
    POSTAL,
    TOTAL,
    TOTALS_DATE,
    YEAR,
)
from obole.functions.arithmetic import MONEY_TYPE, single_value_or_null
from obole.functions.parsing import parse_amount
from obole.plans.geography import with_district
from obole.plans.register import Register
from obole.plans.switching import switch_summary
from obole.plans.totals import sum_additive_measures, aggregate_totals
from obole.session import materialize, small_tasks

RETURNING, UNREADABLE = 1, 2


def build_dated_outputs(
    register: Register, lookup: DataFrame | None
) -> dict[str, DataFrame]:
    """Build all snapshots' outputs, keyed by published name. District totals need ``lookup``."""
    donor_totals = _gifts_per_donor_and_party(register)
    outputs = {}
    # On both sides of the shuffle, a task holds a wide row for every donor and date that it reads.
    with small_tasks(register.raw):
        if lookup is None:
            subtotals = materialize(sum_additive_measures(donor_totals, ORIGIN))
        else:
            postal_totals = with_district(
                sum_additive_measures(donor_totals, POSTAL, ORIGIN), lookup
            )
            subtotals = materialize(
                sum_additive_measures(postal_totals, *DISTRICT_KEY, ORIGIN)
            )
            outputs["cumulatif_circ"] = aggregate_totals(subtotals, *DISTRICT_KEY)

    # A switcher has exactly one row in the open year, so the row count is the switcher count.
    flows = (
        subtotals.filter(col(ORIGIN).isNotNull())
        .groupBy(PARTY, ORIGIN, TOTALS_DATE)
        .agg(F.sum("donateurs").alias("n"))
        .select(PARTY, ORIGIN, "n", col(TOTALS_DATE).alias(FLOWS_DATE))
    )
    return outputs | {
        "cumulatif": aggregate_totals(subtotals),
        "transfuges_od": flows,
        "transfuges_summary": switch_summary(flows),
    }


def _gifts_per_donor_and_party(register: Register) -> DataFrame:
    """Aggregate once by donor with fixed columns per party, then explode to one row per party."""
    party = col(PARTY_NO)
    years_back = col(OPEN_YEAR) - col(YEAR)
    roster = register.roster
    is_open_year = years_back == 0
    flag = when(years_back > 0, RETURNING).when(
        is_open_year & col(AMOUNT).isNull(), UNREADABLE
    )

    def aggregate_party(number: int) -> Column:
        return struct(
            count_if((party == number) & is_open_year),
            F.sum(when(party == number, col(AMOUNT))),
            bit_or(when(party == number, col("flag"))),
        )

    def has_flag(bit: int) -> Column:
        return col("given.flags").bitwiseAND(bit) != 0

    by_party = array(*map(aggregate_party, roster.numbers)).cast(
        f"array<struct<n_rows: bigint, amount: {MONEY_TYPE}, flags: int>>"
    )
    current, previous = (
        single_value_or_null(when(years_back == lag, party)) for lag in (0, 1)
    )
    total = when(~has_flag(UNREADABLE), col("given.amount"))
    row_count = col("given.n_rows")
    return (
        register.gifts_with_open_year.withColumn(
            AMOUNT, when(is_open_year, parse_amount(col(AMOUNT_TEXT)))
        )
        .withColumn("flag", flag.otherwise(0))
        .groupBy(DATE, OPEN_YEAR, *DONOR_KEY)
        .agg(
            by_party.alias("by_party"),
            when(current != previous, previous).alias("origin"),
        )
        .select("*", posexplode("by_party").alias(PARTY_NO, "given"))
        .filter(row_count > 0)
        .select(
            col(DATE).alias(TOTALS_DATE),
            col(OPEN_YEAR).alias(YEAR),
            roster.name(),
            roster.name("origin").alias(ORIGIN),
            POSTAL,
            total.alias(TOTAL),
            row_count.alias("donateurs"),
            when(has_flag(RETURNING), row_count)
            .otherwise(0)
            .alias("anciens_donateurs"),
            when(has_flag(RETURNING), total).alias("cumulatif_anciens"),
        )
    )
