"""End-to-end tests that run the CLI commands in typical workflow order."""

import pytest

from obole import cli
from obole.jobs.outputs import Outputs
from tests.made_up import HEADER, archive_date


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_list_shows_every_query_with_description(run):
    lines = run("list").splitlines()
    assert len(lines) > 70 and all(len(line.split()) > 3 for line in lines)


def test_pipeline_from_downloads_to_report(run, small_dir, tmp_path):
    archive = tmp_path / "archive"
    output = tmp_path / "output"
    run("file-snapshots", small_dir, archive)
    run("file-downloads", small_dir, archive, "--output", output)
    run("verify", output)
    report = run("daily-report", small_dir, output, tmp_path / "report")
    assert report.startswith("Cumulatif 2024-03-22")
    assert "2024-03-08" in run("movers", output, "--dates", "20240307", "2024-03-08")
    assert len(run("export", output, tmp_path / "csv", "--dated").splitlines()) == 3
    assert len(list(tmp_path.glob("csv/2024-03-22_*.csv"))) == 4
    assert run("adopt", tmp_path / "csv", tmp_path / "adopted") == "adopted 112 files\n"
    assert run("unused-folders", archive).strip().endswith("snapshot_date=2024-03-13")


def test_ingests_and_publishes_extracts_with_default_parties(run, tmp_path):
    # The donor and contributions are synthetic.
    parties = ("Parti québécois", "Québec solidaire")
    contributions = [f"Essai, Jo;H0H0H0;2024;{party};Parti;60" for party in parties]
    (tmp_path / f"{archive_date(1)}-dons.csv").write_text(
        "\n".join([HEADER, *contributions]), encoding="cp1252"
    )
    (tmp_path / "codes.txt").write_text("CO_POSTL;CO_CIRC;NM_CIRC\nH0H0H0;001;Amont\n")

    tables = tmp_path / "tables"
    output = tmp_path / "output"
    options = ["--output", output, "--suffix=-dons.csv"]
    run("file-extracts", tmp_path, tmp_path / "codes.txt", tables, *options)
    assert "Parti québécois  60$" in run(
        "daily-report", tables, output, tmp_path / "report"
    )
    assert "PQ-QS" in run("multi-party-donors", tables, tmp_path / "multi")
    assert "Amont" in run("query", "district_leaders", tables)

    run("publish", tables, tmp_path / "a")
    run(
        "publish-extracts",
        tmp_path,
        tmp_path / "codes.txt",
        tmp_path / "b",
        "--suffix=-dons.csv",
    )
    from_tables, from_files = (
        tmp_path / f"{x}/{archive_date(1)}_cumulatif_circ.csv" for x in "ab"
    )
    assert "Amont,60.00" in from_files.read_text()
    assert set(from_tables.read_text().splitlines()) == set(
        from_files.read_text().splitlines()
    )


def test_query_writes_result_to_new_directory(spark, run, small_dir, tmp_path):
    run("query", "rows_per_year", small_dir, "--to", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "annee_financiere",
        "n",
    ]


def test_finish_does_not_build_histories_when_dates_are_missing(
    spark, run, small_dir, tmp_path
):
    history = Outputs(spark, str(tmp_path)).party_history
    with pytest.raises(SystemExit, match="17 dates"):
        run("finish", small_dir, tmp_path)
    assert history.read().isEmpty()

    run("refresh", small_dir, tmp_path)
    assert "transfuges_summary" in run("finish", small_dir, tmp_path)
    assert history.read().select("date_cumulatif").distinct().count() == 25


def test_merge_ledger_and_purge_posts_commands(run, small_dir, tmp_path):
    run("merge-ledger", small_dir, tmp_path / "ledger")
    assert list(tmp_path.glob("ledger/*/*.parquet"))
    assert "|2022 " in run(
        "purge-posts", tmp_path / "timeline", 2023, "--data", small_dir
    )
    assert "|2022 " not in run("purge-posts", tmp_path / "timeline", 2023)


@pytest.mark.parametrize(
    "job, table",
    [
        ("nightly", "contributions"),
        ("ingest", "download_lines"),
        ("first-seen", "contributions"),
        ("weekly", "contributions"),
    ],
)
def test_stream_processes_available_data_and_stops(
    run, small_dir, tmp_path, job, table
):
    run("stream", job, f"{small_dir}/{table}.parquet", small_dir, tmp_path)
    assert list(tmp_path.rglob("*.parquet"))
