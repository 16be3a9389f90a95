"""Loading, filtering and cleaning of the nightly snapshot archive.

Every snapshot restates all fiscal years, so values are never summed across snapshots. All snapshots
go through one plan, with the snapshot date as part of every key.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lead, when

from obole.columns import (
    AMOUNT,
    AMOUNT_TEXT,
    DATE,
    ENTITY_TYPE,
    NAME,
    OPEN_YEAR,
    PARTY,
    PARTY_NO,
    POSTAL,
    YEAR,
)
from obole.functions.parsing import missing_to_null, parse_amount, parse_year
from obole.roster import Roster
from obole.session import materialize
from obole.sources.tables import EMPTY, get_partition_versions, read_roster, read_table

PARTY_TYPE = "Parti"
SEARCH_GROWTH_FACTOR = 4
SKIPPED_RUNS = 16


@dataclass(frozen=True, eq=False)
class Register:
    """Raw snapshots, batch or streaming, together with the parties to track."""

    raw: DataFrame
    roster: Roster
    known_versions: Mapping[date, str | None] | None = None
    known_open_years: Mapping[date, int | None] | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Register":
        """Load the contributions and parties from a directory of input tables."""
        versions = get_partition_versions(spark, data_dir)
        raw = read_table(spark, data_dir, "contributions")
        return cls(raw, read_roster(spark, data_dir), versions)

    @cached_property
    def versions(self) -> Mapping[date, str | None]:
        """Versions by date, as in ``get_partition_versions``. Scans the table only if unknown."""
        if self.known_versions is not None:
            return self.known_versions
        return {row[DATE]: None for row in self.raw.select(DATE).distinct().collect()}

    @cached_property
    def dates(self) -> list[date]:
        """The sorted dates of non-empty snapshots. There is at most one snapshot per day."""
        return sorted(day for day, version in self.versions.items() if version != EMPTY)

    def changed_since(self, seen: Mapping[date, str | None]) -> set[date]:
        """Return the dates that have been overwritten since the versions recorded in ``seen``."""
        known = self.known_versions or {}
        return {
            day
            for day in known.keys() & seen.keys()
            if known[day] not in (None, seen[day])
        }

    def on(self, dates: Iterable[date]) -> "Register":
        """Select the given snapshots, using a literal filter so that other dates are pruned."""
        dates = set(dates)
        return self._where(col(DATE).isin(sorted(dates)), lambda day: day in dates)

    def without(self, dates: Iterable[date]) -> "Register":
        """Exclude the given snapshots.

        Scans cannot prune on a long NOT IN list, so the longest date runs also get range filters.
        """
        dates = set(dates)
        by_run = groupby(
            enumerate(sorted(dates)), lambda item: item[1].toordinal() - item[0]
        )
        runs = [[day for _, day in run] for _, run in by_run]
        is_included = ~col(DATE).isin(sorted(dates))
        for run in sorted(runs, key=len)[-SKIPPED_RUNS:]:
            is_included &= (col(DATE) < run[0]) | (col(DATE) > run[-1])
        return self._where(is_included, lambda day: day not in dates)

    def _where(
        self, condition: Column, date_filter: Callable[[date], bool]
    ) -> "Register":
        versions, open_years = (
            known and {day: value for day, value in known.items() if date_filter(day)}
            for known in (self.known_versions, self.known_open_years)
        )
        return Register(self.raw.filter(condition), self.roster, versions, open_years)

    def latest(self) -> "Register":
        """Select the latest snapshot, as expected by any parameter named ``snapshot``."""
        return self.on(self.dates[-1:])

    def prepared(self) -> "Register":
        """Return a register with dates and open years precomputed in one pass, for reuse."""
        if self.known_open_years is not None:
            return self
        open_years = dict(self.open_years.collect())
        versions = dict.fromkeys(open_years) | dict(self.known_versions or {})
        return Register(self.raw, self.roster, versions, open_years)

    def newest_result(self, compute: Callable[["Register"], DataFrame]) -> DataFrame:
        """Run ``compute`` on the latest snapshots, widening the lookback until it returns rows."""
        for recent in self._widening_search(1):
            result = materialize(compute(recent))
            if not result.isEmpty():
                break
        return result

    def latest_dates_with_gifts(self, count: int) -> list[date]:
        """Return the last ``count`` dates that have an open year, and therefore totals."""
        for recent in self._widening_search(count):
            dates = sorted(row[DATE] for row in recent.open_years.dropna().collect())
            if len(dates) >= count:
                break
        return dates[-count:]

    def _widening_search(self, count: int) -> Iterator["Register"]:
        """Yield the latest ``count`` snapshots, then exponentially more until all are included."""
        while count < len(self.dates):
            yield self.on(self.dates[-count:])
            count *= SEARCH_GROWTH_FACTOR
        yield self

    @cached_property
    def is_tracked(self) -> Column:
        """Whether a raw row belongs to a tracked party."""
        return col(PARTY).isin(list(self.roster.spellings))

    @property
    def is_gift(self) -> Column:
        """Whether a raw row is a gift to a tracked party itself, not to one of its candidates."""
        return self.is_tracked & (col(ENTITY_TYPE) == PARTY_TYPE)

    @cached_property
    def gifts(self) -> DataFrame:
        """The typed gifts, with the party as ``party_no``. Keeps duplicate and incomplete rows."""
        typed_columns = {
            NAME: missing_to_null(col(NAME)),
            POSTAL: missing_to_null(col(POSTAL)),
            YEAR: parse_year(col(YEAR)),
            AMOUNT: parse_amount(col(AMOUNT)),
            AMOUNT_TEXT: col(AMOUNT),
            PARTY_NO: self.roster.number_of_spelling(PARTY),
        }
        return (
            self.raw.filter(self.is_gift)
            .withColumns(typed_columns)
            .drop(PARTY, ENTITY_TYPE)
        )

    @property
    def gifts_with_year(self) -> DataFrame:
        """The gifts whose fiscal year could be parsed."""
        return self.gifts.filter(col(YEAR).isNotNull())

    @cached_property
    def open_years(self) -> DataFrame:
        """Each snapshot's ``open_year``: its gifts' latest fiscal year, not the wall-clock year."""
        if (known := self.known_open_years) is not None:
            columns = [
                pa.array(list(known), pa.date32()),
                pa.array(known.values(), pa.int32()),
            ]
            return self.raw.sparkSession.createDataFrame(
                pa.table(columns, [DATE, OPEN_YEAR])
            )
        gift_year = when(self.is_gift, parse_year(col(YEAR)))
        return self.raw.groupBy(DATE).agg(F.max(gift_year).alias(OPEN_YEAR))

    @property
    def gifts_with_open_year(self) -> DataFrame:
        """The gifts joined to their snapshot's open year. One row per date is broadcast."""
        return self.gifts.join(broadcast(self.open_years), DATE)

    @property
    def calendar(self) -> DataFrame:
        """``open_years`` with ``previous_date``, ``previous_open_year`` and ``next_date``.

        With one row per date, it is safe to sort in one task and to broadcast.
        """
        date_window = Window.orderBy(DATE)
        lag_lead_columns = {
            "previous_date": lag(DATE).over(date_window),
            "previous_open_year": lag(OPEN_YEAR).over(date_window),
            "next_date": lead(DATE).over(date_window),
        }
        return self.open_years.withColumns(lag_lead_columns)


def clean_contributions(register: Register, *extra_columns: str) -> DataFrame:
    """Return the typed gifts to tracked parties, with canonical party names and codes."""
    roster = register.roster
    party = roster.name()
    code = roster.code(roster.name())
    return register.gifts.select(
        *extra_columns, DATE, NAME, POSTAL, YEAR, party, code, AMOUNT
    )


def query_clean_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every snapshot's typed gifts to tracked parties, with canonical party names."""
    return clean_contributions(Register.load(spark, data_dir))
