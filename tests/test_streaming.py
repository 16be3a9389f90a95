"""Tests that streaming jobs match batch results regardless of batching, order and restarts."""

import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from obole.definitions import get_sql_definition
from obole.plans.geography import load_lookup
from obole.sources.tables import SCHEMAS, read_table
from obole.streaming.batches import Feed, RunningAggregate
from obole.streaming.first_seen import FirstSeenDonors
from obole.streaming.ingest import ExtractIngest
from obole.streaming.nightly import NightlyStream
from obole.streaming.weekly_totals import WeeklyDistrictTotals
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import (
    HEADER,
    ROSTER,
    make_arrow_table,
    archive_date,
    encode_line,
    make_df,
    make_contribution,
    make_district_lookup,
    stop,
)


class FailingFeed(Feed):
    """Fails after a micro-batch is written but before Spark commits it, forcing a replay."""

    def start(self, stream_df, output_dir, process_batch):
        return super().start(
            stream_df, output_dir, lambda *args: stop(process_batch(*args))
        )


def run_stream_with_restart(table_path: Path, landing_dir: Path, start_query) -> None:
    """Stream a table as three randomly split files, failing on the second and then restarting."""
    arrow_table = pq.read_table(table_path)
    shuffled_indices = random.Random(0).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    landing_dir.mkdir()

    def write_chunk(index: int) -> None:
        pq.write_table(
            arrow_table.take(shuffled_indices[index::3]),
            landing_dir / f"{index}.parquet",
        )

    write_chunk(0)
    start_query(Feed(str(landing_dir))).awaitTermination()
    write_chunk(1)
    with pytest.raises(StreamingQueryException):
        start_query(FailingFeed(str(landing_dir))).awaitTermination()
    write_chunk(2)
    start_query(Feed(str(landing_dir), files_per_batch=1)).awaitTermination()


def test_first_seen_donors(spark, tmp_path, awkward_dir):
    job = FirstSeenDonors(spark, str(tmp_path / "out"))
    table_path = Path(awkward_dir, "contributions.parquet")
    run_stream_with_restart(
        table_path, tmp_path / "in", lambda source: job.start(source, ROSTER)
    )
    assert_matches_sql(
        job.register.read(), get_sql_definition("stream_first_seen_donors"), awkward_dir
    )


def test_weekly_totals_do_not_double_count_rows(spark, tmp_path, awkward_dir):
    job = WeeklyDistrictTotals(spark, str(tmp_path / "out"))
    districts_df = load_lookup(spark, awkward_dir)
    table_path = Path(awkward_dir, "contributions.parquet")
    run_stream_with_restart(
        table_path,
        tmp_path / "in",
        lambda source: job.start(source, ROSTER, districts_df),
    )
    reference_sql = get_sql_definition("stream_weekly_district_totals")
    assert_matches_sql(job.weekly.read(), reference_sql, awkward_dir)


def test_ingest_stores_each_line_exactly_once(spark, tmp_path, awkward_dir):
    job = ExtractIngest(spark, str(tmp_path / "out"))
    read_downloads = partial(read_table, spark, awkward_dir, "downloads")
    table_path = Path(awkward_dir, "download_lines.parquet")
    run_stream_with_restart(
        table_path,
        tmp_path / "in",
        lambda source: job.start(source, read_downloads, ROSTER),
    )
    assert_matches_sql(
        job.counts(), get_sql_definition("stream_extract_ingest"), awkward_dir
    )

    counts = (
        job.counts()
        .agg(F.sum("n_kept"), F.sum("n_malformed"), F.sum("n_lines"))
        .first()
    )
    quarantined_df = job.quarantine.read()
    for stored_df, expected_count in (
        (job.cleaned.read(), counts[0]),
        (quarantined_df.filter("reason = 'malformed'"), counts[1]),
        (
            quarantined_df.filter("reason = 'unusable_download'"),
            len(pq.read_table(table_path)) - counts[2],
        ),
    ):
        line_keys = stored_df.select("download_id", "line_no").collect()
        assert len(line_keys) == len(set(line_keys)) == expected_count > 0


def test_ingest_picks_up_download_registered_while_running(spark, tmp_path):
    job = ExtractIngest(spark, str(tmp_path / "out"))

    def append_download(download_id: int) -> None:
        file_name = f"{archive_date(download_id)}contributions.csv"
        fetched_at = datetime(2024, 4, download_id)
        for table, row in (
            (
                "downloads",
                (download_id, file_name, fetched_at, 200, HEADER.encode("cp1252")),
            ),
            (
                "download_lines",
                (download_id, 1, encode_line(make_contribution("a", "Aube")[1:])),
            ),
        ):
            make_df(spark, table, [row]).write.parquet(
                f"{tmp_path}/{table}.parquet", "append"
            )

    append_download(1)
    source = Feed(f"{tmp_path}/download_lines.parquet", interval="1 second")
    query = job.start(
        source, partial(read_table, spark, str(tmp_path), "downloads"), ROSTER
    )
    try:
        query.processAllAvailable()
        append_download(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.download_id for row in job.cleaned.read().collect()) == [1, 2]
    assert job.quarantine.read().isEmpty()


def test_nightly_stream_does_not_reprocess_completed_dates(spark, tmp_path):
    job = NightlyStream(spark, str(tmp_path / "out"))
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()

    def write_snapshot(day: int) -> None:
        rows = [make_contribution("a", "Aube", amount=str(day), on=day)]
        pq.write_table(
            make_arrow_table(SCHEMAS["contributions"], rows),
            landing_dir / f"{day}.parquet",
        )

    write_snapshot(2)
    with pytest.raises(StreamingQueryException):
        job.start(
            FailingFeed(str(landing_dir)), ROSTER, make_district_lookup(spark)
        ).awaitTermination()
    completed_partitions = job.outputs.party_totals.partitions()
    write_snapshot(1)
    job.start(
        Feed(str(landing_dir)), ROSTER, make_district_lookup(spark)
    ).awaitTermination()

    assert completed_partitions.items() < job.outputs.party_totals.partitions().items()
    deltas_df = job.outputs.party_history.read().select("date_cumulatif", "diff_hier")
    assert_same_rows(
        deltas_df.collect(), [(archive_date(1), None), (archive_date(2), 1)]
    )


def test_running_aggregate_compacts_parts_and_ignores_replayed_batches(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key string, n bigint"
    totals = RunningAggregate(spark, str(tmp_path), schema, sum_by_key, max_parts=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5):
        totals.add(make_df(spark, schema, [(None, 1), ("a", batch_id)]), batch_id)
    assert_same_rows(totals.read().collect(), [(None, 6), ("a", 15)])
    assert len(totals.read().inputFiles()) <= 2
