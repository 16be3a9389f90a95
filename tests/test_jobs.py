"""Failure recovery, reruns and corrections for jobs that persist results, using synthetic data."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from obole.definitions import get_sql_definition
from obole.jobs import nightly, report
from obole.jobs.archive import Archive, refresh_from_archive
from obole.jobs.extract_folder import ExtractFolder
from obole.jobs.ledger import merge_into_ledger
from obole.jobs.outputs import Outputs
from obole.jobs.published import find_reconciliation_mismatches
from obole.jobs.resume import (
    MissingDates,
    count_outputs,
    rebuild_histories_if_complete,
    resume,
)
from obole.jobs.retention import Timeline
from obole.layouts import DATED_OUTPUTS
from obole.plans.downloads import Deliveries
from obole.plans.geography import load_lookup
from obole.plans.history import PARTY_ORDER
from obole.plans.register import Register
from obole.sources.stored import Manifest, superseded
from obole.sources.tables import read_table, store_roster
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import (
    HEADER,
    ROSTER,
    SimulatedFailure,
    archive_date,
    encode_line,
    make_df,
    make_contribution,
    make_district_lookup,
    register,
    stop,
)


def make_snapshot_rows(*days: int) -> list[tuple]:
    """Build snapshot rows in which Union raises 10 per day from one donor who switched parties."""
    return [
        row
        for n in days
        for row in (
            make_contribution("a", "Aube", 2023, on=n),
            make_contribution("a", "Union", amount=f"{10 * n}", on=n),
        )
    ]


def read_daily_changes(outputs: Outputs) -> dict:
    return {
        row.date_cumulatif: row.diff_hier
        for row in outputs.party_history.read().collect()
    }


def files(directory: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def make_deliveries(
    spark, download_id: int, hour: int, day: int, lines: list[bytes]
) -> Deliveries:
    file_name = f"{archive_date(day)}contributions.csv"
    fetched_at = datetime(2024, 4, 1, hour)
    return Deliveries(
        make_df(
            spark,
            "downloads",
            [(download_id, file_name, fetched_at, 200, HEADER.encode("cp1252"))],
        ),
        make_df(
            spark, "download_lines", [(download_id, *line) for line in enumerate(lines)]
        ),
    )


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "outputs"))


def test_late_snapshot_backfills_daily_changes_and_rerun_is_noop(
    spark, tmp_path, outputs
):
    nightly.refresh(
        register(spark, make_snapshot_rows(1, 3)), make_district_lookup(spark), outputs
    )
    assert read_daily_changes(outputs) == {archive_date(1): None, archive_date(3): None}

    all_snapshots = register(spark, make_snapshot_rows(1, 2, 3))
    assert nightly.refresh(all_snapshots, make_district_lookup(spark), outputs) == [
        archive_date(2)
    ]
    assert read_daily_changes(outputs) == {
        archive_date(1): None,
        archive_date(2): 10,
        archive_date(3): 10,
    }
    assert find_reconciliation_mismatches(outputs).isEmpty()

    mtimes_before = files(tmp_path)
    assert nightly.refresh(all_snapshots, make_district_lookup(spark), outputs) == []
    assert files(tmp_path) == mtimes_before


@pytest.mark.parametrize("failing", DATED_OUTPUTS)
def test_next_run_recovers_from_failure_between_writes(
    spark, monkeypatch, outputs, failing
):
    snapshots = register(spark, make_snapshot_rows(1, 2))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(outputs.dated[failing], "replace", stop)
        nightly.refresh(snapshots, make_district_lookup(spark), outputs)
    assert outputs.done() == {}

    assert nightly.refresh(snapshots, make_district_lookup(spark), outputs) == [
        archive_date(1),
        archive_date(2),
    ]
    assert [table.read().count() for table in outputs.dated.values()] == [2, 2, 2, 4]


def test_failure_before_history_write_does_not_reprocess_dates(
    spark, monkeypatch, outputs
):
    snapshots = register(spark, make_snapshot_rows(1, 2))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(outputs.party_history, "replace", stop)
        nightly.refresh(snapshots, make_district_lookup(spark), outputs)
    assert nightly.refresh(snapshots, make_district_lookup(spark), outputs) == []
    assert read_daily_changes(outputs) == {archive_date(1): None, archive_date(2): 10}


def test_backlog_is_processed_in_batches(spark, monkeypatch, outputs):
    monkeypatch.setattr(nightly, "DATES_PER_STEP", 2)
    nightly.refresh(
        register(spark, make_snapshot_rows(1, 2, 3)),
        make_district_lookup(spark),
        outputs,
    )
    assert read_daily_changes(outputs) == {
        archive_date(1): None,
        archive_date(2): 10,
        archive_date(3): 10,
    }
    assert (
        len({Path(path).parent for path in outputs.party_totals.partitions().values()})
        == 2
    )


def test_redo_reprocesses_requested_date(spark, outputs):
    nightly.refresh(
        register(spark, make_snapshot_rows(1, 2)), make_district_lookup(spark), outputs
    )
    corrected = register(
        spark,
        [*make_snapshot_rows(1), make_contribution("b", "Union", amount="15", on=2)],
    )
    assert nightly.refresh(
        corrected, make_district_lookup(spark), outputs, redo=[archive_date(2)]
    ) == [archive_date(2)]
    assert read_daily_changes(outputs) == {archive_date(1): None, archive_date(2): 5}
    assert {row.date for row in outputs.switch_history.read().collect()} == {
        archive_date(1)
    }


def test_redo_rejects_date_without_snapshot(spark, outputs):
    with pytest.raises(ValueError, match="no snapshot"):
        nightly.refresh(
            register(spark, make_snapshot_rows(1)),
            make_district_lookup(spark),
            outputs,
            redo=[archive_date(9)],
        )
    assert outputs.done() == {}


def test_resume_processes_only_incomplete_dates_and_is_idempotent(
    spark, tmp_path, outputs
):
    file_names = [f"{archive_date(1)}_{name}.csv" for name in DATED_OUTPUTS] + [
        f"{archive_date(2)}_cumulatif.csv"
    ]
    listing = make_df(spark, "file_name string", [(name,) for name in file_names])
    snapshots = register(
        spark, [*make_snapshot_rows(1), make_contribution("b", "Union", on=2)]
    )

    assert resume(snapshots, make_district_lookup(spark), listing, outputs) == [
        archive_date(2)
    ]
    assert all(
        list(table.partitions()) == [str(archive_date(2))]
        for table in outputs.dated.values()
    )
    counts = count_outputs(outputs, [archive_date(2)]).orderBy("output_name")
    assert [row.n_rows for row in counts.collect()] == [1, 1, 0, 0]

    mtimes_before = files(tmp_path)
    resume(snapshots, make_district_lookup(spark), listing, outputs)
    assert files(tmp_path) == mtimes_before

    with pytest.raises(MissingDates, match=str(archive_date(1))):
        rebuild_histories_if_complete(snapshots, outputs)
    assert outputs.histories_are_stale() and outputs.party_history.read().isEmpty()
    nightly.process_dates(
        snapshots, make_district_lookup(spark), outputs, {archive_date(1): None}
    )
    rebuild_histories_if_complete(snapshots, outputs)
    assert read_daily_changes(outputs) == {archive_date(1): None, archive_date(2): 90}


def test_ingestion_is_idempotent_and_older_download_does_not_overwrite_newer(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    archive.add_snapshots(make_df(spark, "contributions", make_snapshot_rows(1, 2)))
    newer = make_deliveries(
        spark, 7, 9, 2, [encode_line(make_contribution("b", "Union")[1:]), b"cut short"]
    )
    assert archive.file_downloads(newer) == [archive_date(2)]
    versions = archive.versions()

    assert archive.file_downloads(newer) == []
    assert archive.file_downloads(make_deliveries(spark, 8, 3, 2, [b";;;;;"])) == []
    assert archive.versions() == versions
    assert_same_rows(
        archive.contents().collect(),
        [(archive_date(1), None, 2, 1, False), (archive_date(2), 7, 1, 1, True)],
    )
    assert archive.unusable.read().collect() == [(7, 1, b"cut short", "malformed")]


def test_correction_without_valid_rows_clears_outputs_for_its_date(
    spark, tmp_path, outputs
):
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.add_snapshots(make_df(spark, "contributions", make_snapshot_rows(1, 2, 3)))
    refresh_from_archive(archive, ROSTER, make_district_lookup(spark), outputs)

    archive.file_downloads(make_deliveries(spark, 7, 9, 2, [b"cut short"]))
    assert refresh_from_archive(
        archive, ROSTER, make_district_lookup(spark), outputs
    ) == [archive_date(2)]
    assert read_daily_changes(outputs) == {archive_date(1): None, archive_date(3): None}
    assert all(
        table.read([archive_date(2)]).isEmpty() for table in outputs.dated.values()
    )
    assert (
        refresh_from_archive(archive, ROSTER, make_district_lookup(spark), outputs)
        == []
    )


def test_extracts_are_ingested_once_and_error_page_stays_pending(spark, tmp_path):
    def write_extract(day: int, header: str) -> None:
        lines = [
            header.encode("cp1252"),
            *(encode_line(row[1:]) for row in make_snapshot_rows(day)),
            b"cut",
        ]
        (tmp_path / f"{archive_date(day)}contributions.csv").write_bytes(
            b"\n".join(lines)
        )

    postal_file = tmp_path / "codes.txt"
    tables_dir = str(tmp_path / "tables")
    postal_file.write_text(
        "CO_POSTL;CO_CIRC;NM_CIRC\nA1A1A1;002;Aval\nA1A1A1;001;Amont\n"
    )
    folder = ExtractFolder(spark, str(tmp_path), str(postal_file), ROSTER)
    write_extract(1, HEADER)
    write_extract(2, "<!DOCTYPE html>")
    assert folder.file_in(tables_dir) == [archive_date(1)]
    write_extract(2, HEADER)
    assert folder.file_in(tables_dir) == [archive_date(2)]
    assert folder.file_in(tables_dir, redo=[archive_date(1)]) == [archive_date(1)]

    ingested = Register.load(spark, tables_dir)
    assert ingested.roster == ROSTER
    assert_same_rows(ingested.raw.collect(), make_snapshot_rows(1, 2))
    assert load_lookup(spark, tables_dir).first().nm_circ == "Aval"
    quarantined = Archive(spark, tables_dir).malformed.read()
    assert_same_rows(
        quarantined.collect(), [(archive_date(1), b"cut"), (archive_date(2), b"cut")]
    )


@pytest.mark.parametrize(
    "first, second",
    [("plain", "archive"), ("tables", "archive"), ("archive", "tables")],
)
def test_entry_points_recompute_only_new_or_updated_dates(
    spark, tmp_path, outputs, first, second
):
    tables_dir = str(tmp_path / "tables")
    seed_df = make_df(spark, "contributions", make_snapshot_rows(1, 2, 3))
    archive = Archive(spark, tables_dir)
    archive.add_snapshots(seed_df)
    store_roster(spark, ROSTER, tables_dir)
    entry_points = {
        "plain": lambda: nightly.refresh(
            Register(seed_df, ROSTER), make_district_lookup(spark), outputs
        ),
        "tables": lambda: nightly.refresh(
            Register.load(spark, tables_dir), make_district_lookup(spark), outputs
        ),
        "archive": lambda: refresh_from_archive(
            archive, ROSTER, make_district_lookup(spark), outputs
        ),
    }
    assert entry_points[first]() == [archive_date(1), archive_date(2), archive_date(3)]

    for day in (2, 4):
        line = encode_line(make_contribution("b", "Union", amount="25")[1:])
        archive.file_downloads(make_deliveries(spark, day, 9, day, [line]))
    assert entry_points[second]() == [archive_date(2), archive_date(4)]
    assert read_daily_changes(outputs) == {
        archive_date(1): None,
        archive_date(2): 15,
        archive_date(3): 5,
        archive_date(4): -5,
    }
    assert [refresh() for refresh in entry_points.values()] == [[], [], []]


def test_suffix_matching_no_downloads_is_logged(spark, tmp_path, caplog):
    deliveries = replace(
        make_deliveries(spark, 7, 9, 2, [b";;;;;"]), suffix="-dons.csv"
    )
    assert Archive(spark, str(tmp_path)).file_downloads(deliveries) == []
    assert "-dons.csv" in caplog.text


def test_extract_folder_aggregates_by_district_and_quarantines_malformed_postal_lines(
    spark, tmp_path
):
    contributions = [
        make_contribution("a", "Aube"),
        make_contribution("a", "Aube", 2020),
        make_contribution("b", "Union", code="B2B2B2"),
    ]
    lines = [HEADER.encode("cp1252"), *(encode_line(row[1:]) for row in contributions)]
    (tmp_path / f"{archive_date(1)}contributions.csv").write_bytes(b"\n".join(lines))
    postal_file = tmp_path / "codes.txt"
    postal_file.write_text(
        "CO_POSTL;CO_CIRC;NM_CIRC\nA1A1A1;001;Amont\nB2B2B2;002\nB2B2B2;003;X\n"
    )
    folder = ExtractFolder(spark, str(tmp_path), str(postal_file), ROSTER)
    assert_same_rows(
        folder.activity().collect(),
        [
            (archive_date(1), "Aube", "001", "Amont", 2, 200, 1),
            (archive_date(1), "Union", None, None, 1, 100, 1),
        ],
    )

    folder.file_in(str(tmp_path / "tables"))
    quarantined = spark.read.parquet(str(tmp_path / "tables/quarantine/postal_lines"))
    assert quarantined.select("line_no", "malformed_line").collect() == [
        (2, b"B2B2B2;002")
    ]


def test_every_line_is_either_ingested_or_quarantined(spark, tmp_path, small_dir):
    archive = Archive(spark, str(tmp_path))
    deliveries = Deliveries.load(spark, small_dir)
    archive.file_downloads(deliveries)
    stored_count = archive.snapshots.read().count() + archive.unusable.read().count()
    assert stored_count == deliveries.lines.count()
    assert (
        archive.rejected.read().count() + len(archive.versions())
        == deliveries.downloads.count()
    )


def test_publishes_reports_and_csv_exports_from_stored_outputs(
    spark, tmp_path, outputs
):
    contributions = [
        *make_snapshot_rows(1, 2, 3),
        make_contribution("b", "Union", amount="70", on=4),
    ]
    nightly.refresh(
        register(spark, contributions), make_district_lookup(spark), outputs
    )

    digests = report.daily_report(outputs, ROSTER, str(tmp_path / "report"))
    switcher_digest = digests.filter("kind = 'switchers'").first().digest
    assert (
        f"au {archive_date(4)}" in switcher_digest
        and "UV    1-  0=  1" in switcher_digest
    )
    output_names = {path.name for path in (tmp_path / "report").iterdir()}
    assert output_names >= {
        "texts",
        "scoreboard",
        "switch_matrix",
        "net_migration",
        "trend_series",
    }

    district_changes = report.compare_district_totals(
        outputs, f"{archive_date(3):%Y%m%d}", str(archive_date(1))
    )
    assert district_changes.select("date_cumulatif", "diff_hier").collect() == [
        (archive_date(3), 20)
    ]
    assert len(district_changes.inputFiles()) == 2
    with pytest.raises(ValueError, match="two different dates"):
        report.compare_district_totals(outputs, archive_date(1), archive_date(9))

    report.export_history(outputs.party_history, PARTY_ORDER, str(tmp_path / "csv"))
    export_dir = report.export_history(
        outputs.party_history, PARTY_ORDER, str(tmp_path / "csv")
    )
    (csv_file,) = Path(export_dir).glob("*.csv")
    header, latest_line, *older_lines = csv_file.read_text().splitlines()
    assert header.split(",") == outputs.party_history.schema.names
    assert (
        latest_line
        == f"Union,2024,70.00,1,0,1,0.00,70.00,1.0,1.0,{archive_date(4)},40.00,NA"
    )
    assert len(older_lines) == 3
    assert spark.read.csv(str(tmp_path / "csv"), header=True).count() == 4


def test_ledger_upsert_is_independent_of_batching_and_recovers_from_failure(
    spark, monkeypatch, tmp_path, awkward_dir
):
    archive = Register.load(spark, awkward_dir)
    middle_batch = archive.on(archive.dates[4:9])
    rows_before_failure = merge_into_ledger(middle_batch, str(tmp_path)).collect()
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Manifest, "update", stop)
        merge_into_ledger(archive, str(tmp_path))
    assert_same_rows(
        merge_into_ledger(middle_batch, str(tmp_path)).collect(), rows_before_failure
    )

    merge_into_ledger(archive.on(archive.dates[7:]), str(tmp_path))
    ledger = merge_into_ledger(archive, str(tmp_path))
    assert_matches_sql(ledger, get_sql_definition("ledger_upsert"), awkward_dir)


def test_ledger_reflects_corrected_snapshot(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    ledger_dir = str(tmp_path / "ledger")

    def merge_and_read(snapshots: Register, **kwargs) -> tuple:
        (row,) = merge_into_ledger(snapshots, ledger_dir, **kwargs).collect()
        return row.first_amount, row.amount, row.n_snapshots

    def make_rows(*daily_amounts: tuple[int, str]) -> list[tuple]:
        return [
            make_contribution("a", "Aube", amount=amount, on=day)
            for day, amount in daily_amounts
        ]

    archive.add_snapshots(
        make_df(spark, "contributions", make_rows((1, "5"), (2, "10")))
    )
    assert merge_and_read(archive.register(ROSTER)) == (5, 10, 2)
    archive.add_snapshots(make_df(spark, "contributions", make_rows((2, "99"))))
    with pytest.raises(ValueError, match="all merged snapshots"):
        merge_and_read(archive.register(ROSTER).latest())
    assert merge_and_read(archive.register(ROSTER)) == (5, 99, 2)
    assert merge_and_read(
        register(spark, make_rows((1, "6"), (2, "99"))), redo=[archive_date(1)]
    ) == (6, 99, 2)


def test_purge_keeps_duplicates_ignores_session_time_zone_and_is_idempotent(
    spark, configure, tmp_path, awkward_dir
):
    configure("spark.sql.session.timeZone", "America/Montreal")
    timeline = Timeline(spark, str(tmp_path))
    timeline.store(read_table(spark, awkward_dir, "posts"))
    assert timeline.purge(2021).collect() == [("9999999999999999999", 2020, 1)]
    assert timeline.purge(2023).collect() == [("0001", 2022, 2)]
    assert timeline.purge(2023).collect() == []
    assert [row.id_str for row in timeline.posts.read().collect()] == ["0002", "0002"]
    assert timeline.purged.read().count() == 2

    parquet_rows = spark.read.parquet(str(tmp_path / "posts")).collect()
    assert [row.id_str for row in parquet_rows] == ["0002", "0002"]
    assert superseded(spark, str(tmp_path)) == [str(tmp_path / "posts/_retired")]
