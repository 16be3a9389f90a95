"""The nightly job's output folder: four dated outputs, three history tables and a checkpoint."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from obole.functions.arithmetic import MONEY_TYPE
from obole.layouts import DATED_OUTPUTS
from obole.plans import history
from obole.sources.stored import (
    CsvFormat,
    Manifest,
    Parquet,
    PartitionedTable,
    StoredTable,
)


class History(NamedTuple):
    """Spec for a sorted table of all dates in ``source``. Optional ``with_changes`` adds deltas."""

    name: str
    published_name: str
    source: str
    order: history.HistoryOrder
    with_changes: Callable[[DataFrame], DataFrame] | None = None

    @property
    def schema(self) -> str:
        delta_ddl = (
            f", diff_hier {MONEY_TYPE}, diff_semaine {MONEY_TYPE}"
            if self.with_changes
            else ""
        )
        return DATED_OUTPUTS[self.source].schema + delta_ddl

    def build(self, source_df: DataFrame) -> DataFrame:
        return self.order.sort(
            self.with_changes(source_df) if self.with_changes else source_df
        )


PARTY_HISTORY, DISTRICT_HISTORY, SWITCH_HISTORY = HISTORIES = (
    History(
        "party_history",
        "cumulatif_quotidiens.csv",
        "cumulatif",
        history.PARTY_ORDER,
        history.party_history,
    ),
    History(
        "district_history",
        "cumulatifs_circ_quotidiens.csv",
        "cumulatif_circ",
        history.DISTRICT_ORDER,
        history.district_history,
    ),
    History(
        "switch_history",
        "transfuges_summary.csv",
        "transfuges_summary",
        history.SWITCH_ORDER,
    ),
)


class Outputs:
    """The tables under one output folder. Date-partitioned tables use ``file_format``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: type[Parquet | CsvFormat] = Parquet,
    ):
        self.spark = spark
        self.folder = folder
        self.dated = {
            name: PartitionedTable(
                spark, f"{folder}/{name}", spec.schema, spec.date, file_format
            )
            for name, spec in DATED_OUTPUTS.items()
        }
        self.party_totals = self.dated["cumulatif"]
        self.district_totals = self.dated["cumulatif_circ"]
        self.switch_flows = self.dated["transfuges_od"]
        self.switch_summary = self.dated["transfuges_summary"]
        self.histories = {
            spec.name: StoredTable(spark, f"{folder}/{spec.name}", spec.schema)
            for spec in HISTORIES
        }
        self.party_history, self.district_history, self.switch_history = (
            self.histories.values()
        )
        self._progress = Manifest(spark, f"{folder}/progress")

    def done(self) -> dict[date, str | None]:
        """Map each date that has all four outputs to its input version, if any."""
        checkpoint = self._progress.read().get("done", {})
        return {date.fromisoformat(day): version for day, version in checkpoint.items()}

    def mark_done(self, versions: Mapping[date, str | None]) -> None:
        """Record that the dates in ``versions`` have all four outputs."""
        self._record(self.done() | dict(versions))

    def reopen(self, dates: Iterable[date]) -> None:
        """Remove dates from the checkpoint before they are overwritten."""
        done = self.done()
        if invalidated := done.keys() & set(dates):
            self._record({day: done[day] for day in done.keys() - invalidated})

    def histories_are_stale(self) -> bool:
        """Return whether any dated output has changed since the history tables were built."""
        return self._progress.read().get("histories_stale", False)

    def mark_histories_stale(self) -> None:
        self._progress.update(histories_stale=True)

    def mark_histories_current(self) -> None:
        self._progress.update(histories_stale=False)

    def _record(self, done: Mapping[date, str | None]) -> None:
        checkpoint = {str(day): done[day] for day in sorted(done)}
        self._progress.update(done=checkpoint, histories_stale=True)
