"""Tests for file readers and table storage. All file contents are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, lit, raise_error
from pyspark.sql.types import StructType

from obole import session
from obole.plans.geography import district_lookup
from obole.sources.csv_files import csv_writer, read_csv_by_name, read_written_records
from obole.sources.extract_files import read_extracts, read_postal_file
from obole.sources.stored import (
    CsvFormat,
    Manifest,
    Parquet,
    PartitionedTable,
    StoredTable,
    superseded,
)
from tests.comparison import assert_same_rows
from tests.made_up import HEADER, archive_date, make_df

DATED_SCHEMA = "night date, text string"


def write(path: Path, *lines: str, end: str = "\r\n") -> str:
    path.write_bytes("".join(line + end for line in lines).encode("cp1252"))
    return str(path)


def test_extracts_are_discovered_by_filename_and_parsed_by_header(spark, tmp_path):
    write(
        tmp_path / f"{archive_date(1)} dons+.csv",
        HEADER,
        '"Cœur; l’""é""";NA;2024;Aube;Parti; 5 €',
        "a;b",
    )
    reordered_header = ";".join(["Remarque", *reversed(HEADER.upper().split(";"))])
    write(
        tmp_path / f"{archive_date(2)} dons+.csv",
        reordered_header,
        'x;7;Parti;Union;"";A1;Roy',
        end="\n",
    )
    write(tmp_path / f"{archive_date(3)} dons+.csv", "<!DOCTYPE html>", "a;b;c;d;e;f")
    write(tmp_path / f"{archive_date(4)} dons+.csv")
    for ignored_name in (
        f"{archive_date(5)} dons+.csv.tmp",
        "2024-02-30 dons+.csv",
        "notes.txt",
    ):
        write(tmp_path / ignored_name, HEADER, "a;b;c;d;e;f")

    extracts = read_extracts(spark, str(tmp_path), " dons+.csv")
    assert_same_rows(
        extracts.rows.collect(),
        [
            (archive_date(1), 'Cœur; l’"é"', None, "2024", "Aube", "Parti", " 5 €"),
            (archive_date(2), "Roy", "A1", None, "Union", "Parti", "7"),
        ],
    )
    assert extracts.malformed_lines.collect() == [(archive_date(1), b"a;b")]
    assert extracts.dates == [archive_date(1), archive_date(2)]
    assert extracts.rejected_files == [
        f"{archive_date(3)} dons+.csv",
        f"{archive_date(4)} dons+.csv",
    ]


def test_folder_without_extracts_returns_no_rows_and_warns(spark, tmp_path, caplog):
    assert read_extracts(spark, str(tmp_path), multiline=True).rows.collect() == []
    assert "no file" in caplog.text and "contributions.csv" in caplog.text


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_extracts(spark, str(tmp_path / "nowhere"))


def test_postal_code_deduplication_keeps_first_line_across_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    lines = [f"P{n % 97};{999 - n:03};Circ {n}" for n in range(900)]
    postal_df = read_postal_file(
        spark, write(tmp_path / "codes.txt", "CO_POSTL;CO_CIRC;NM_CIRC", *lines)
    )
    assert postal_df.select("line_no.split").distinct().count() > 10
    assert_same_rows(
        district_lookup(postal_df).collect(),
        [(*line.split(";"), None, None) for line in lines[:97]],
    )


def test_postal_file_without_district_columns_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks"):
        read_postal_file(
            spark, write(tmp_path / "codes.txt", "CO_POSTL;NM_MUN", "A1;Bourg")
        )


def test_multiline_records_are_parsed_across_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 300)
    names = [f"{n}" + '\n"é";\r\n\n' * (n % 4) for n in range(60)] + [
        "long" + "\nligne" * 200
    ]
    lines = [
        '"' + name.replace('"', '""') + '";"a\nb";2024;Aube;Parti;5' for name in names
    ]
    write(
        tmp_path / f"{archive_date(1)}contributions.csv",
        HEADER,
        *lines,
        "simple;c;2024;Aube;Parti;5",
    )
    df = read_extracts(spark, str(tmp_path), multiline=True).rows
    assert_same_rows(
        df.select("nom_prenom", "code_postal").collect(),
        [(name, "a\nb") for name in names] + [("simple", "c")],
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_unclosed_quote_does_not_consume_following_lines(spark, tmp_path, multiline):
    write(
        tmp_path / f"{archive_date(1)}contributions.csv",
        HEADER,
        '"a;b;c;d;e;f',
        "a;b;c;d;e;f",
    )
    extracts = read_extracts(spark, str(tmp_path), multiline=multiline)
    assert extracts.rows.count() == 1
    assert extracts.malformed_lines.collect() == [(archive_date(1), b'"a;b;c;d;e;f')]


def test_two_unmatched_quotes_invalidate_only_their_own_lines(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 5000)
    opening_line = '"a;b;c;d;e;f'
    multiline_record = '"two\nlines";b;c;d;e;f'
    cases = [
        ('a"b;c;d;e;f;g', 1001),
        ('a";b;c;d;e;f', 1001),
        ('a";b', 1),
        (opening_line, 3),
    ]
    cases_by_day = dict(enumerate(cases, 1))
    for day, (closing_line, valid_count) in cases_by_day.items():
        lines = [
            opening_line,
            *["a;b;c;d;e;f"] * valid_count,
            closing_line,
            multiline_record,
        ]
        write(tmp_path / f"{archive_date(day)}contributions.csv", HEADER, *lines)

    extracts = read_extracts(spark, str(tmp_path), multiline=True)
    assert_same_rows(
        extracts.rows.groupBy("snapshot_date", "nom_prenom").count().collect(),
        [
            (archive_date(day), "a", valid_count)
            for day, (_, valid_count) in cases_by_day.items()
        ]
        + [(archive_date(day), "two\nlines", 1) for day in cases_by_day],
    )
    assert_same_rows(
        extracts.malformed_lines.collect(),
        [
            (archive_date(n), line.encode())
            for n in cases_by_day
            for line in (opening_line, cases_by_day[n][0])
        ],
    )


def test_malformed_postal_line_is_logged_and_not_replaced_by_later_duplicate(
    spark, tmp_path, caplog
):
    lines = [
        "CO_POSTL;CO_CIRC;NM_CIRC",
        'A1;001;Le "Haut"',
        "A1;002;Aval",
        "B2;003;Port",
        '"B2";4',
    ]
    postal_df = read_postal_file(spark, write(tmp_path / "codes.txt", *lines))
    districts_df = district_lookup(postal_df).select("code_postal", "co_circ")
    assert_same_rows(districts_df.collect(), [("A1", None), ("B2", "003")])
    assert "2 malformed lines" in caplog.text


def test_csv_files_are_unioned_by_column_name(spark, tmp_path):
    schema = StructType.fromDDL("a int, b int")
    paths = [
        write(tmp_path / "1.csv", "a,b", "1,2"),
        write(tmp_path / "2.csv", "b,x,a", "4,y,NA"),
    ]
    assert_same_rows(
        read_csv_by_name(spark, paths, schema).collect(), [(1, 2), (None, 4)]
    )
    with pytest.raises(ValueError, match="lacks"):
        read_csv_by_name(spark, [write(tmp_path / "3.csv", "a", "1")], schema)


def test_written_records_preserve_order_across_files(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(100).withColumn("text", lit('a,"b"\nc')).orderBy(desc("id"))
    csv_writer(df, records_per_file=5).save(str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/*.csv"))) >= 20
    assert_same_rows(
        read_written_records(spark, str(tmp_path / "out")).collect(),
        [(100 - n, f'{n},"a,""b""\nc"') for n in range(100)],
    )


@pytest.mark.parametrize("file_format", [Parquet, CsvFormat])
def test_partitions_round_trip_and_can_be_overwritten_or_cleared(
    spark, tmp_path, file_format
):
    table = PartitionedTable(spark, str(tmp_path), DATED_SCHEMA, "night", file_format)
    unchanged_rows = [
        (archive_date(1), text) for text in (None, ' "a", b ', "é\nœ", "c:\\", "#")
    ]
    table.replace(
        make_df(
            spark,
            DATED_SCHEMA,
            [*unchanged_rows, (archive_date(2), "old"), (archive_date(3), "old")],
        )
    )
    table.replace(
        make_df(spark, DATED_SCHEMA, [(archive_date(2), "new")]), [archive_date(3)]
    )
    assert_same_rows(
        table.read().collect(), [*unchanged_rows, (archive_date(2), "new")]
    )
    assert table.read(
        [archive_date(2), archive_date(3), archive_date(9)]
    ).collect() == [(archive_date(2), "new")]
    superseded_folders = superseded(spark, str(tmp_path))
    assert [folder.rpartition("=")[2] for folder in superseded_folders] == [
        str(archive_date(2)),
        str(archive_date(3)),
    ]


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), DATED_SCHEMA)
    df = make_df(spark, DATED_SCHEMA, [(archive_date(1), "a")]).repartition(2)
    table.replace(df)
    with pytest.raises(PySparkException):
        table.replace(df.withColumn("text", raise_error("stopped")))
    assert table.read().collect() == [(archive_date(1), "a")]
    assert table.current_folder() not in superseded(spark, str(tmp_path))


def test_truncated_manifest_is_ignored(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    manifest.update(a=1)
    (tmp_path / "_manifest" / "0000000001.json").write_text('{"a": ')
    assert manifest.read() == {"a": 1}
    manifest.update(b=2)
    assert manifest.read() == {"a": 1, "b": 2}


def test_manifest_read_returns_latest_version(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    for version in range(20):
        manifest.update(number=version)
        assert manifest.read() == {"number": version}


def test_data_is_not_reported_superseded_when_manifest_is_corrupt(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), DATED_SCHEMA)
    table.replace(make_df(spark, DATED_SCHEMA, [(archive_date(1), "a")]))
    first_manifest = tmp_path / "_manifest" / "0000000000.json"
    first_manifest.rename(first_manifest.with_stem("0000000007"))
    with pytest.raises(FileNotFoundError, match="first manifest"):
        superseded(spark, str(tmp_path))


def make_stub_session(master: str, **settings: str) -> SimpleNamespace:
    """Stub a SparkSession for folder selection, since a real one cannot change these settings."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_folder_is_under_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", **{session.CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert session.new_scratch_folder(cluster_session).startswith(
        "hdfs:///shared/obole-"
    )


def test_shared_folder_setting_is_optional_only_in_local_mode():
    local_session = make_stub_session("local[2]")
    assert session.get_shared_folder(local_session) == session.get_shared_folder(
        local_session
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(make_stub_session("yarn"))
