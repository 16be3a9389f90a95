"""Compute changes in totals between nightly snapshots.

The history tables require contiguous dates, so their changes are null across a missing snapshot.
The as-of comparison falls back to an earlier snapshot and reports the age of that baseline.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    datediff,
    desc,
    length,
    lit,
    signum,
    unix_date,
)

from obole.columns import (
    DATE,
    DISTRICT_CODE,
    DISTRICT_NAME,
    FLOWS_DATE,
    PARTY,
    TOTAL,
    TOTALS_DATE,
)
from obole.functions.arithmetic import MONEY_TYPE, round_half_even
from obole.operators.ordering import with_row_number
from obole.operators.series import (
    get_baseline_dates,
    lag_diff,
    contiguous_lag_diff,
    with_baselines,
)
from obole.plans.register import Register
from obole.plans.totals import party_totals
from obole.session import materialize

WEEK_DAYS = 7


@dataclass(frozen=True)
class HistoryOrder:
    """Output sort order of a history table: date descending, then ``keys`` with nulls last."""

    date: str
    keys: Sequence[str]

    def sort(self, history: DataFrame) -> DataFrame:
        """Sort the history globally so that its output files are written in order."""
        return history.orderBy(desc(self.date), *map(asc_nulls_last, self.keys))

    def number(self, history: DataFrame) -> DataFrame:
        """Add a ``row_no`` column with each row's position in this sort order."""
        key_order = [asc_nulls_last(key) for key in self.keys]
        return with_row_number(history, band=-unix_date(self.date), order=key_order)


PARTY_ORDER = HistoryOrder(TOTALS_DATE, [PARTY])
DISTRICT_ORDER = HistoryOrder(TOTALS_DATE, [PARTY, DISTRICT_NAME, DISTRICT_CODE])
SWITCH_ORDER = HistoryOrder(FLOWS_DATE, [PARTY])


def party_history(totals: DataFrame) -> DataFrame:
    """Add daily and weekly changes to the party totals. A year rollover appears as a drop."""
    return _with_changes(totals, Window.partitionBy(PARTY).orderBy(TOTALS_DATE))


def district_history(totals: DataFrame) -> DataFrame:
    """Add daily and weekly changes to the district totals."""
    return _with_changes(totals, _district_window())


def _district_window() -> WindowSpec:
    """Return a window by party and district name, which stays stable when codes are renumbered."""
    window = Window.partitionBy(PARTY, DISTRICT_NAME)
    return window.orderBy(TOTALS_DATE, asc_nulls_last(DISTRICT_CODE))


def _with_changes(totals: DataFrame, window: WindowSpec) -> DataFrame:
    changes = {
        name: contiguous_lag_diff(TOTAL, TOTALS_DATE, window, days).cast(MONEY_TYPE)
        for name, days in (("diff_hier", 1), ("diff_semaine", WEEK_DAYS))
    }
    return totals.withColumns(changes)


def rank_district_changes(
    previous_totals: DataFrame, current_totals: DataFrame
) -> DataFrame:
    """Rank the current district totals by their change from the previous totals, descending.

    New groups have a null change. Groups found only in ``previous_totals`` are excluded.
    """
    combined = previous_totals.withColumn("is_later", lit(False)).unionByName(
        current_totals.withColumn("is_later", lit(True))
    )
    changes = (
        combined.withColumn(
            "diff_hier", lag_diff(TOTAL, _district_window()).cast(MONEY_TYPE)
        )
        .filter("is_later")
        .drop("is_later")
    )
    tiebreakers = [asc_nulls_last(key) for key in DISTRICT_ORDER.keys]
    magnitude = signum("diff_hier") * length(F.abs("diff_hier").cast("string"))
    return with_row_number(
        changes, band=-magnitude.cast("int"), order=[desc("diff_hier"), *tiebreakers]
    )


def build_asof_comparison(totals: DataFrame) -> DataFrame:
    """Compare each party's total with the previous snapshot and one at least a week old.

    Output amounts are rounded. ``totals`` is read several times, so it should be stored or
    materialized.
    """
    total = col(TOTAL)
    return with_baselines(totals, [PARTY], TOTALS_DATE, TOTAL, WEEK_DAYS).select(
        TOTALS_DATE,
        PARTY,
        round_half_even(total).cast("long").alias(TOTAL),
        round_half_even(total - col("previous_value")).cast("long").alias("diff_hier"),
        datediff(TOTALS_DATE, "previous_date").alias("jours_hier"),
        round_half_even(total - col("lookback_value"))
        .cast("long")
        .alias("diff_lastweek"),
        datediff(TOTALS_DATE, "lookback_date").alias("jours_lastweek"),
    )


def get_latest_comparison(totals: DataFrame) -> DataFrame:
    """Return the rows of ``build_asof_comparison`` for the latest date."""
    latest_date = totals.agg(F.max(TOTALS_DATE)).scalar()
    return build_asof_comparison(totals).filter(col(TOTALS_DATE) == latest_date)


def query_asof_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's party totals with the previous one and one at least a week older."""
    return build_asof_comparison(
        materialize(party_totals(Register.load(spark, data_dir)))
    )


def query_latest_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest party totals with the previous snapshot and one at least a week old."""
    register = Register.load(spark, data_dir)
    baselines = get_baseline_dates(register.open_years.dropna(), DATE, WEEK_DAYS)
    # Pruning to the latest date and its two baselines gives the same result as reading all dates.
    required_dates = baselines.orderBy(desc(DATE)).first() or []
    return get_latest_comparison(
        materialize(party_totals(register.on(filter(None, required_dates))))
    )
