"""Tests that steps buffering a task's rows use small splits regardless of session config.

All contributions are synthetic.
"""

from contextlib import ExitStack

import pytest
from pyspark.sql.functions import spark_partition_id

from obole.jobs.archive import Archive
from obole.session import (
    ADAPTIVE_PARTITIONS_SETTING,
    FINE_SPLIT_BYTES,
    MERGE_BYTES,
    MERGE_SETTING,
    PARTITIONS_SETTING,
    SPLIT_BYTES,
    SPLIT_SETTING,
    fine_tasks,
    limit_split_size,
    small_tasks,
)
from obole.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.made_up import SimulatedFailure, stop


def test_snapshots_are_archived_with_one_task_per_small_split(
    spark, four_splits_dir, tmp_path
):
    raw_df = read_table(spark, four_splits_dir, "contributions")
    archive = Archive(spark, str(tmp_path))
    archive.add_snapshots(raw_df)
    stored_df = archive.snapshots.read()
    assert len(stored_df.inputFiles()) == 4
    assert_same_rows(stored_df.select(raw_df.columns).collect(), raw_df.collect())


@pytest.mark.parametrize(
    "earlier, inside",
    [(None, str(SPLIT_BYTES)), ("1GB", str(SPLIT_BYTES)), ("64k", "64k")],
)
def test_split_size_is_only_lowered_and_is_restored_after_failure(
    spark, earlier, inside
):
    new_session = spark.newSession()
    if earlier:
        new_session.conf.set(SPLIT_SETTING, earlier)
    with pytest.raises(SimulatedFailure), limit_split_size(new_session):
        assert new_session.conf.get(SPLIT_SETTING) == inside
        stop()
    assert new_session.conf.get(SPLIT_SETTING, None) == earlier


def test_split_size_limit_holds_until_last_overlapping_context_exits(spark, configure):
    configure(SPLIT_SETTING, "128m")
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(limit_split_size(spark))
        second.enter_context(limit_split_size(spark))
        first.close()
        assert spark.conf.get(SPLIT_SETTING) == str(SPLIT_BYTES)
    assert spark.conf.get(SPLIT_SETTING) == "128m"


@pytest.mark.parametrize("setting", [PARTITIONS_SETTING, ADAPTIVE_PARTITIONS_SETTING])
def test_shuffle_keeps_one_partition_per_small_split(
    spark, four_splits_dir, monkeypatch, setting
):
    monkeypatch.setattr("obole.session.MERGE_BYTES", 1)
    new_session = spark.newSession()
    new_session.conf.set(setting, 1)
    new_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", False
    )
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    raw_df = read_table(new_session, four_splits_dir, "contributions")
    with small_tasks(raw_df):
        donors = raw_df.distinct().withColumn("task", spark_partition_id()).collect()
    assert (len(donors), len({donor.task for donor in donors})) == (40, 4)
    assert new_session.conf.get(setting) == "1"


def test_small_tasks_preserves_finer_grained_session_shuffle_settings(spark, configure):
    configure(PARTITIONS_SETTING, 50)
    configure(MERGE_SETTING, "64k")
    with small_tasks(spark.range(100, numPartitions=4)):
        assert (spark.conf.get(PARTITIONS_SETTING), spark.conf.get(MERGE_SETTING)) == (
            "50",
            "64k",
        )


def test_overlapping_contexts_use_max_shuffle_partitions_and_restore_settings_after_failure(
    spark,
):
    new_session = spark.newSession()
    config_keys = (PARTITIONS_SETTING, MERGE_SETTING, SPLIT_SETTING)
    new_session.conf.set(PARTITIONS_SETTING, 2)
    with pytest.raises(SimulatedFailure), ExitStack() as stack:
        for num_partitions in (10, 30, 20):
            stack.enter_context(
                small_tasks(new_session.range(100, numPartitions=num_partitions))
            )
        assert [int(new_session.conf.get(key)) for key in config_keys] == [
            30,
            MERGE_BYTES,
            SPLIT_BYTES,
        ]
        stop()
    assert [new_session.conf.get(key, None) for key in config_keys] == ["2", None, None]


def test_fine_tasks_uses_smaller_splits_and_restores_settings_after_failure(spark):
    new_session = spark.newSession()
    config_keys = (PARTITIONS_SETTING, SPLIT_SETTING)
    new_session.conf.set(PARTITIONS_SETTING, 2)
    with pytest.raises(SimulatedFailure), fine_tasks(
        new_session.range(100, numPartitions=30)
    ):
        assert [int(new_session.conf.get(key)) for key in config_keys] == [
            30,
            FINE_SPLIT_BYTES,
        ]
        stop()
    assert [new_session.conf.get(key, None) for key in config_keys] == ["2", None]
