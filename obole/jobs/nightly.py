"""The nightly job: write four outputs per new snapshot, then rebuild the three history tables."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, unix_date

from obole.columns import FLOWS_DATE, PARTY, TOTAL, TOTALS_DATE, YEAR
from obole.jobs.outputs import (
    DISTRICT_HISTORY,
    HISTORIES,
    PARTY_HISTORY,
    SWITCH_HISTORY,
    History,
    Outputs,
)
from obole.plans import history
from obole.plans.geography import load_lookup
from obole.plans.register import Register
from obole.plans.switching import switch_flows, switch_summary
from obole.plans.tallies import build_dated_outputs
from obole.plans.totals import district_totals, party_totals
from obole.session import run_concurrently, new_scratch_folder
from obole.sources.stored import CsvFormat, PartitionedTable

DATES_PER_STEP = 100
MAX_CONCURRENT_WRITERS = 8

log = logging.getLogger(__name__)


def run_nightly(
    spark: SparkSession, data_dir: str, output_dir: str, redo: Iterable[date] = ()
) -> Outputs:
    """Incrementally refresh ``output_dir`` from the tables in ``data_dir``."""
    outputs = Outputs(spark, output_dir)
    refresh(Register.load(spark, data_dir), load_lookup(spark, data_dir), outputs, redo)
    return outputs


def refresh(
    register: Register, lookup: DataFrame, outputs: Outputs, redo: Iterable[date] = ()
) -> list[date]:
    """Process snapshots that are unprocessed, have changed, or are listed in ``redo``.

    Returns their dates. A late-arriving snapshot of any age corrects the deltas of later dates.
    """
    done, redo = outputs.done(), set(redo)
    up_to_date = done.keys() - register.changed_since(done) - redo
    snapshots = register.without(up_to_date).prepared()
    pending = get_pending_dates(snapshots.versions, up_to_date, redo)
    for dates in batch_dates(pending):
        process_dates(
            snapshots, lookup, outputs, {day: snapshots.versions[day] for day in dates}
        )
    rebuild_histories(outputs)
    return pending


def get_pending_dates(
    available: Iterable[date], done: Iterable[date], redo: Iterable[date]
) -> list[date]:
    """Return the available dates that are unprocessed or listed in ``redo``."""
    available, redo = set(available), set(redo)
    if unknown := redo - available:
        raise ValueError(f"there is no snapshot for {sorted(map(str, unknown))}")
    return sorted(available.difference(done) | redo)


def batch_dates(dates: Sequence[date]) -> Iterator[Sequence[date]]:
    """Yield dates in batches, so an interrupted backfill loses at most one batch of work."""
    for start in range(0, len(dates), DATES_PER_STEP):
        yield dates[start : start + DATES_PER_STEP]


def process_dates(
    register: Register,
    lookup: DataFrame,
    outputs: Outputs,
    versions: Mapping[date, str | None],
) -> None:
    """Overwrite the four outputs for the dates in ``versions``, and only then mark them done.

    The checkpoint records each date's input version so that later corrections can be detected.
    """
    if not versions:
        return
    dates = sorted(versions)
    log.info("processing %d snapshots from %s to %s", len(dates), dates[0], dates[-1])
    output_dfs = build_dated_outputs(register.on(dates), lookup)
    outputs.reopen(dates)
    write_outputs(output_dfs, outputs, dates)
    outputs.mark_done(versions)


def store_dated(
    table: PartitionedTable, rows: DataFrame, dates: Sequence[date] = ()
) -> None:
    """Write an aggregate as one file per date, with empty partitions for ``dates`` without rows."""
    table.replace(
        rows.repartitionById(MAX_CONCURRENT_WRITERS, unix_date(table.column)), dates
    )


def write_outputs(
    dfs: Mapping[str, DataFrame], outputs: Outputs, dates: Sequence[date] = ()
) -> None:
    """Write dated outputs concurrently. ``dfs`` is keyed by published output name."""
    writes = [
        partial(store_dated, outputs.dated[name], dfs[name], dates) for name in dfs
    ]
    run_concurrently(outputs.spark, *writes)


def rebuild_histories(outputs: Outputs) -> None:
    """Rebuild the three history tables if a date was processed since they were last built."""
    if outputs.histories_are_stale():
        run_concurrently(
            outputs.spark,
            *[partial(rebuild_history, outputs, spec) for spec in HISTORIES],
        )
        outputs.mark_histories_current()


def rebuild_history(outputs: Outputs, which: History) -> None:
    """Rebuild one sorted history table from all partitions of its source output."""
    outputs.histories[which.name].replace(
        which.build(outputs.dated[which.source].read())
    )


def summarise_outputs(outputs: Outputs) -> DataFrame:
    """Left-join the party history to district and flow row counts and the switch history."""
    join_keys = [TOTALS_DATE, PARTY]
    districts = outputs.district_history.read()
    flows, switchers = (
        table.read().withColumnRenamed(FLOWS_DATE, TOTALS_DATE)
        for table in (outputs.switch_flows, outputs.switch_history)
    )
    return (
        outputs.party_history.read()
        .select(
            *join_keys,
            YEAR,
            TOTAL,
            "donateurs",
            "nouveaux_donateurs",
            "diff_hier",
            "diff_semaine",
        )
        .join(
            districts.groupBy(join_keys).agg(count("*").alias("district_rows")),
            join_keys,
            "left",
        )
        .join(
            flows.groupBy(join_keys).agg(count("*").alias("flow_rows")),
            join_keys,
            "left",
        )
        .join(switchers, join_keys, "left")
        .fillna(0, ["district_rows", "flow_rows"])
    )


def query_nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job against an empty output folder and summarise its outputs."""
    return summarise_outputs(
        run_nightly(spark, data_dir, new_scratch_folder(spark))
    ).drop(YEAR)


def query_party_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write party totals by date and build their history with daily and weekly deltas."""
    outputs = Outputs(spark, new_scratch_folder(spark))
    store_dated(outputs.party_totals, party_totals(Register.load(spark, data_dir)))
    rebuild_history(outputs, PARTY_HISTORY)
    return history.PARTY_ORDER.number(outputs.party_history.read())


def build_district_history(
    spark: SparkSession, data_dir: str, output_dir: str
) -> Outputs:
    """Write the district totals of all snapshots and their history, skipping the other outputs."""
    outputs = Outputs(spark, output_dir)
    totals = district_totals(
        Register.load(spark, data_dir), load_lookup(spark, data_dir)
    )
    store_dated(outputs.district_totals, totals)
    rebuild_history(outputs, DISTRICT_HISTORY)
    return outputs


def query_district_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write district totals by date and build their history with daily and weekly deltas."""
    outputs = build_district_history(spark, data_dir, new_scratch_folder(spark))
    return history.DISTRICT_ORDER.number(outputs.district_history.read())


def query_switch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV switch summary per date and union them by column name into a history."""
    outputs = Outputs(spark, new_scratch_folder(spark), CsvFormat)
    flows = switch_flows(Register.load(spark, data_dir))
    store_dated(outputs.switch_summary, switch_summary(flows))
    rebuild_history(outputs, SWITCH_HISTORY)
    return history.SWITCH_ORDER.number(outputs.switch_history.read())
