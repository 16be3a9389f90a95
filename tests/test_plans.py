"""Check that physical plans use scans, joins and shuffles that scale to large inputs."""

import re
from collections.abc import Iterator
from dataclasses import replace

import pytest

from obole.catalog import discover_queries
from obole.jobs import studies
from obole.jobs.archive import Archive
from obole.operators.joins import lookup_join
from obole.plans import changes, tallies
from obole.plans.geography import load_lookup
from obole.plans.register import Register
from obole.session import materialize, written
from obole.sources.stored import store
from obole.sources.tables import read_roster, read_table, store_roster
from obole.streaming.batches import Feed
from obole.streaming.nightly import NightlyStream

QUERIES = discover_queries()
ANALYSES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith("obole.plans")
]


@pytest.fixture
def plan(spark, small_dir, capsys, configure):
    """Return a function that explains a DataFrame or named query, with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 5000)

    def explain(query) -> str:
        (
            QUERIES[query](spark, small_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return explain


def find_contribution_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "snapshot_date" in line
    ]


def iter_contribution_scan_paths(plan: str) -> Iterator[str]:
    """Yield the ancestor operators of each contributions scan, starting from the plan root."""
    ancestors = {}
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        ancestors = {level: node for level, node in ancestors.items() if level < depth}
        if find_contribution_scans(line):
            yield "\n".join(ancestors.values())
        ancestors[depth] = operator


def assert_aggregates_before_shuffle(plan: str) -> None:
    assert not re.search("Python|Pandas|InArrow|CartesianProduct|NestedLoopJoin", plan)
    for path in iter_contribution_scan_paths(plan):
        assert "Exchange" not in path or "Aggregate" in path.rpartition("Exchange")[2]


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_avoids_python_udfs_uses_equi_joins_and_aggregates_before_shuffle(
    plan, name
):
    assert_aggregates_before_shuffle(plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "party_totals",
        "district_totals",
        "switch_summary",
        "multi_party_amounts",
        "donor_paths",
    ],
)
def test_donors_are_shuffled_once(plan, name):
    assert len(re.findall(r"Exchange hashpartitioning\(.*nom_prenom", plan(name))) == 1


def test_all_four_nightly_outputs_share_one_donor_shuffle(
    spark, plan, monkeypatch, small_dir
):
    captured_plans = []

    def capture_plan(df):
        captured_plans.append(plan(df))
        return materialize(df)

    monkeypatch.setattr(tallies, "materialize", capture_plan)
    register = Register.load(spark, small_dir).prepared()
    lookup = load_lookup(spark, small_dir)
    outputs = tallies.build_dated_outputs(register, lookup)
    all_plans = "\n".join([*captured_plans, *map(plan, outputs.values())])
    assert len(outputs) == 4 and len(find_contribution_scans(all_plans)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(.*nom_prenom", all_plans)) == 1


@pytest.mark.parametrize("by_district", [True, False])
def test_donor_aggregation_uses_one_task_per_small_split(
    spark, monkeypatch, four_splits_dir, by_district
):
    register = Register.load(spark, four_splits_dir)
    partition_counts = []

    def capture_partition_count(df):
        partition_counts.append(register.raw.select("*").rdd.getNumPartitions())
        return materialize(df)

    monkeypatch.setattr(tallies, "materialize", capture_partition_count)
    lookup = load_lookup(spark, four_splits_dir) if by_district else None
    (totals,) = tallies.build_dated_outputs(register, lookup)["cumulatif"].collect()
    assert partition_counts == [4]
    assert (totals.donateurs, totals.montant_cumulatif) == (40, 4000)


def test_nightly_stream_uses_one_shuffle_partition_per_small_split(
    spark, plan, configure, monkeypatch, four_splits_dir, tmp_path
):
    captured_plans = []

    def capture_plan(df):
        captured_plans.append(plan(df))
        return materialize(df)

    monkeypatch.setattr(tallies, "materialize", capture_plan)
    configure("spark.sql.shuffle.partitions", 2)
    roster = read_roster(spark, four_splits_dir)
    lookup = load_lookup(spark, four_splits_dir)
    job = NightlyStream(spark, str(tmp_path))
    job.start(
        Feed(f"{four_splits_dir}/contributions.parquet"), roster, lookup
    ).awaitTermination()
    (plan_text,), (totals,) = captured_plans, job.outputs.party_history.read().collect()
    assert re.findall(
        r"Exchange hashpartitioning\(.*nom_prenom.*, (\d+)\)", plan_text
    ) == ["4"]
    assert (totals.donateurs, totals.montant_cumulatif) == (40, 4000)


def test_change_feed_uses_one_shuffle_partition_per_small_split(
    spark, plan, configure, monkeypatch, four_splits_dir
):
    captured_plans = []

    def capture_plan(df):
        captured_plans.append(plan(df))
        return written(df)

    monkeypatch.setattr(changes, "written", capture_plan)
    configure("spark.sql.shuffle.partitions", 2)
    feed = changes.query_snapshot_changes(spark, four_splits_dir)
    (plan_text,) = captured_plans
    assert_aggregates_before_shuffle(plan_text)
    assert re.findall(
        r"Exchange hashpartitioning\(.*nom_prenom.*, (\d+)\)", plan_text
    ) == ["4", "4"]
    assert "Exchange" not in plan(feed) and feed.collect() == []
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_versioned_table_uses_one_shuffle_partition_per_small_split(
    spark, plan, configure, monkeypatch, four_splits_dir, tmp_path
):
    captured_plans = []

    def capture_plan(df, location):
        captured_plans.append(plan(df))
        return store(df, location)

    monkeypatch.setattr(studies, "store", capture_plan)
    configure("spark.sql.shuffle.partitions", 2)
    versions = studies.write_versioned_table(
        Register.load(spark, four_splits_dir), str(tmp_path)
    )
    (plan_text,) = captured_plans
    assert_aggregates_before_shuffle(plan_text)
    assert re.findall(
        r"Exchange hashpartitioning\(.*nom_prenom.*, (\d+)\)", plan_text
    ) == ["4", "4"]
    assert versions.count() == 40
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_stored_or_partitioned_archive_lists_dates_without_spark_job(
    spark, small_dir, tmp_path
):
    source = Register.load(spark, small_dir)
    stored_dir = str(tmp_path / "stored")
    partitioned_dir = str(tmp_path / "partitioned")
    Archive(spark, stored_dir).add_snapshots(source.raw)
    source.raw.write.partitionBy("snapshot_date").parquet(
        f"{partitioned_dir}/contributions.parquet"
    )
    for data_dir in (stored_dir, partitioned_dir):
        store_roster(spark, source.roster, data_dir)
        metadata_only = replace(Register.load(spark, data_dir), raw=None)
        assert metadata_only.dates == source.dates


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    (scan,) = find_contribution_scans(plan("rows_per_year"))
    pushed_filters, _, read_schema = scan.partition("PushedFilters")[2].partition(
        "ReadSchema"
    )
    assert "EqualTo(snapshot_date,2024-03-20)" in pushed_filters
    assert (
        "EqualTo(type_dentite_politique,Parti)" in pushed_filters
        and "In(entite_politique" in pushed_filters
    )
    assert not re.search("nom_prenom|code_postal|montant_total", read_schema)


def test_excluded_dates_are_pushed_down_as_range_filters(spark, plan, small_dir):
    register = Register.load(spark, small_dir)
    latest = register.without(register.dates[:-1])
    assert latest.dates == register.dates[-1:]
    assert f"GreaterThan(snapshot_date,{register.dates[-2]})" in plan(latest.open_years)


def test_stored_archive_uses_date_partition_pruning(spark, plan, small_dir, tmp_path):
    archive = Archive(spark, str(tmp_path))
    register = Register.load(spark, small_dir)
    archive.add_snapshots(register.raw)
    latest = Register(archive.snapshots.read(), register.roster).latest()
    assert re.search(r"PartitionFilters: \[[^]]*= 2024-03-20", plan(latest.gifts))


@pytest.mark.parametrize("name", ["top_donors", "district_lookup"])
def test_top_n_queries_use_partial_window_group_limit(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


def test_postal_lookup_is_broadcast_only_below_size_threshold(spark, plan, small_dir):
    facts = read_table(spark, small_dir, "contributions")
    lookup = load_lookup(spark, small_dir)
    broadcast_plan, salted_plan = (
        plan(lookup_join(facts, lookup, ["code_postal"], max_bytes))
        for max_bytes in (10**6, 100)
    )
    assert "SortMergeJoin" not in broadcast_plan
    assert re.search("SortMergeJoin .*_salt", salted_plan)
    assert re.search("SortMergeJoin .*code_postal", plan("district_totals"))
