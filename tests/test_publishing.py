"""Tests for importing published CSV files and updating their folder. All data is synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest

from obole.jobs import nightly, report
from obole.jobs.outputs import Outputs
from obole.jobs.publish import Publication
from obole.jobs.published import (
    import_published_outputs,
    find_reconciliation_mismatches,
    quarantine_bad_lines,
)
from obole.layouts import DATED_OUTPUTS, published_name
from obole.plans.published_files import PublishedFiles
from obole.sources.filesystem import Folder
from tests.comparison import assert_same_rows
from tests.made_up import (
    SimulatedFailure,
    archive_date,
    make_contribution,
    make_district_lookup,
    register,
    stop,
)
from tests.test_jobs import read_daily_changes, files, make_snapshot_rows


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "outputs"))


def write_totals(folder: Path, day: int, total: str, end: str = "\n") -> None:
    header = ",".join(DATED_OUTPUTS["cumulatif"].columns)
    row = f"Union,2024,{total},2,0,2,0,{total},1,1,{archive_date(day)}"
    (folder / published_name(archive_date(day), "cumulatif")).write_text(
        header + end + row + end
    )


def adopt(spark, folder: Path, outputs: Outputs, *extract_dates) -> int:
    return import_published_outputs(
        PublishedFiles.in_folder(spark, str(folder)), outputs, extract_dates
    )


def test_imported_files_are_added_to_history_and_reconciled(spark, tmp_path, outputs):
    (tmp_path / f"{archive_date(1)}_transfuges_od.csv").write_text(
        f"entite_politique,parti_origine,n,date\nUnion,Aube,3,{archive_date(1)}\n"
    )
    # This summary has reordered columns and omits the party that only lost donors.
    (tmp_path / f"{archive_date(1)}_transfuges_summary.csv").write_text(
        f"date,transfuges_sortants,transfuges_entrants,entite_politique\n{archive_date(1)},0,3,Union\n"
    )
    (tmp_path / "transfuges_summary.csv").write_text(
        "a consolidated history, not a dated output"
    )
    assert adopt(spark, tmp_path, outputs) == 2

    assert outputs.switch_history.read().collect() == [("Union", 3, 0, archive_date(1))]
    assert outputs.done() == {}
    (mismatch,) = find_reconciliation_mismatches(outputs).collect()
    assert mismatch == (archive_date(1), "Aube", "transfuges_sortants", 0, 3, False)


def test_import_rounds_off_float_error_and_is_idempotent(
    spark, tmp_path, outputs, caplog
):
    write_totals(tmp_path, 1, "1e5", end="\r\n")
    write_totals(tmp_path, 2, "100100.09999999999")
    adopt(spark, tmp_path, outputs)
    assert read_daily_changes(outputs) == {
        archive_date(1): None,
        archive_date(2): Decimal("100.10"),
    }

    files_before = files(tmp_path)
    assert adopt(spark, tmp_path, outputs) == 0
    assert files(tmp_path) == files_before
    assert "no published file could be adopted" in caplog.text


def test_extract_takes_precedence_over_published_file(spark, tmp_path, outputs):
    for day in (1, 2, 3):
        write_totals(tmp_path, day, "500")
    nightly.refresh(
        register(spark, make_snapshot_rows(1)), make_district_lookup(spark), outputs
    )
    assert adopt(spark, tmp_path, outputs, archive_date(3)) == 1
    assert read_daily_changes(outputs) == {archive_date(1): None, archive_date(2): 490}

    nightly.refresh(
        register(spark, make_snapshot_rows(1, 2)), make_district_lookup(spark), outputs
    )
    assert read_daily_changes(outputs) == {archive_date(1): None, archive_date(2): 10}


def test_export_import_round_trip_preserves_histories(
    spark, tmp_path, awkward_dir, outputs
):
    original = nightly.run_nightly(spark, awkward_dir, str(tmp_path / "original"))
    report.export_dated_outputs(original, str(tmp_path / "csv"))
    adopt(spark, tmp_path / "csv", outputs)
    for name, history in original.histories.items():
        assert_same_rows(
            outputs.histories[name].read().collect(), history.read().collect()
        )


def test_every_published_line_is_header_valid_row_or_quarantined(
    spark, tmp_path, awkward_dir
):
    published = PublishedFiles.load(spark, awkward_dir)
    quarantined_df = quarantine_bad_lines(published, str(tmp_path)).read()
    header_count = published.files.filter("verdict = 'accepted'").count()
    assert (
        header_count + published.good_rows.count() + quarantined_df.count()
        == published.lines.count()
    )
    assert {row.reason for row in quarantined_df.collect()} == {
        "bad_name",
        "bad_header",
        "bad_row",
    }


def read_published_changes(spark, folder: Path) -> list[tuple]:
    history_df = spark.read.csv(str(folder / "cumulatif_quotidiens.csv"), header=True)
    return sorted((row.date_cumulatif, row.diff_hier) for row in history_df.collect())


def test_publish_backfills_missing_dates_and_keeps_one_copy_of_each_history(
    spark, tmp_path
):
    write_totals(tmp_path, 1, "4")
    write_totals(tmp_path, 2, "999")
    (tmp_path / "cumulatif_quotidiens.csv").write_text(
        "the history of an earlier program"
    )
    first_day_files = {
        path: stamp
        for path, stamp in files(tmp_path).items()
        if str(archive_date(1)) in path.name
    }

    publication = Publication(spark, str(tmp_path))
    assert publication.update(
        register(spark, make_snapshot_rows(2)), make_district_lookup(spark)
    ) == [archive_date(2)]
    snapshots = register(
        spark,
        [*make_snapshot_rows(2), make_contribution("b", "Union", amount="25", on=3)],
    )
    assert publication.update(snapshots, make_district_lookup(spark)) == [
        archive_date(3)
    ]
    assert read_published_changes(spark, tmp_path) == [
        (str(archive_date(day)), change)
        for day, change in ((1, "NA"), (2, "16.00"), (3, "5.00"))
    ]
    empty_flows_csv = (
        tmp_path / published_name(archive_date(3), "transfuges_od")
    ).read_text()
    assert empty_flows_csv == "entite_politique,parti_origine,n,date\n"

    files_before = files(tmp_path)
    assert (
        Publication(spark, str(tmp_path)).update(snapshots, make_district_lookup(spark))
        == []
    )
    assert (
        files(tmp_path) == files_before
        and first_day_files.items() <= files_before.items()
    )
    retired_contents = [path.read_text() for path in tmp_path.glob("_retired/*/*.csv")]
    assert (
        len(retired_contents) == 2
        and "the history of an earlier program" in retired_contents
    )


@pytest.mark.parametrize("failing", ["_transfuges_od.csv", "part-"])
def test_publish_recovers_from_failure_on_next_run(
    spark, tmp_path, monkeypatch, failing
):
    snapshots = register(spark, make_snapshot_rows(1, 2))
    original_move = Folder.move

    def move_or_fail(folder: Folder, name: str, new_name: str) -> None:
        (stop if failing in new_name else original_move)(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Folder, "move", move_or_fail)
        Publication(spark, str(tmp_path)).update(snapshots, make_district_lookup(spark))
    publication = Publication(spark, str(tmp_path))
    publication.update(snapshots, make_district_lookup(spark))
    assert publication.finished_dates() == {archive_date(1), archive_date(2)}
    assert read_published_changes(spark, tmp_path) == [
        (str(archive_date(1)), "NA"),
        (str(archive_date(2)), "10.00"),
    ]
