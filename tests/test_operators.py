"""Tests for the generic operators, checked against brute-force results on synthetic data."""

import random
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from obole.functions import edit_distance as distances
from obole.operators import similarity
from obole.operators.components import connected_components
from obole.operators.frequent import find_frequent_values
from obole.operators.joins import first_per_key, join_null_safe, lookup_join
from obole.operators.ordering import with_row_number, with_running_total
from obole.plans.identity import cluster_identities, find_name_variant_pairs
from tests.comparison import assert_same_rows
from tests.made_up import make_df, make_contribution, register


@pytest.mark.parametrize(
    "how, expected",
    [
        ("inner", [(None, 1, "x")]),
        ("left", [(None, 1, "x"), ("", 2, None)]),
        ("left_semi", [(None, 1)]),
        ("left_anti", [("", 2)]),
    ],
)
def test_null_join_key_matches_null_but_not_empty_string(spark, how, expected):
    left = make_df(spark, "key string, n int", [(None, 1), ("", 2)])
    right = make_df(spark, "key string, value string", [(None, "x")])
    assert_same_rows(join_null_safe(left, right, ["key"], how).collect(), expected)


def test_first_per_key_preserves_nulls(spark):
    rows = [("a", 7, "late"), ("a", 2, None), (None, 9, "late"), (None, 3, "first")]
    df = make_df(spark, "key string, line int, value string", rows).repartition(3)
    assert_same_rows(
        first_per_key(df, ["key"], "line").collect(), [("a", None), (None, "first")]
    )


@pytest.mark.parametrize("hot_key", ["hot", None, "unlisted"])
def test_large_lookup_join_salts_hot_key_and_preserves_rows(spark, configure, hot_key):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    values = {f"k{n}": n for n in range(500)} | {"hot": -1, None: -2}
    keys = [hot_key] * 3000 + [f"k{n}" for n in range(1000)]
    facts = make_df(spark, "key string", [(key,) for key in keys]).repartition(32)
    lookup = make_df(spark, "key string, value int", list(values.items()))

    joined = lookup_join(facts, lookup, ["key"], max_bytes=100, rows_per_task=100)
    rows = joined.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(key, values.get(key)) for key in keys]
    )
    assert max(Counter(row.task for row in rows).values()) < len(keys) / 3


def test_running_totals_carry_over_between_bands(spark):
    rng = random.Random(0)
    weights = {group: [rng.randint(0, 9) for _ in range(200)] for group in ("a", None)}
    rows = [(group, *item) for group in weights for item in enumerate(weights[group])]
    df = make_df(
        spark, "team string, place int, weight int", rng.sample(rows, len(rows))
    )
    actual = with_running_total(
        df,
        col("weight"),
        band=floor(col("place") / 17),
        order=["place"],
        groups=["team"],
    )
    expected = [
        (group, position, values[position], total - values[position], sum(values))
        for group, values in weights.items()
        for position, total in enumerate(accumulate(values))
    ]
    assert_same_rows(actual.collect(), expected)


def test_rows_with_null_band_are_numbered_last(spark):
    df = make_df(
        spark, "band int, name string", [(None, "a"), (2, "c"), (2, "b"), (1, "d")]
    )
    numbered = with_row_number(df, band=col("band"), order=["name"]).orderBy("row_no")
    assert [(row.row_no, row.name) for row in numbered.collect()] == list(
        enumerate("dbca", 1)
    )


def test_frequent_values_are_exact_at_the_threshold(spark):
    values = (
        ["big"] * 500 + ["at"] * 100 + ["under"] * 99 + [f"v{n}" for n in range(301)]
    )
    df = make_df(
        spark,
        "night int, code string",
        [(1, value) for value in values] + [(2, "under")],
    )
    assert_same_rows(
        find_frequent_values(df, "night", "code", one_in=10).collect(),
        [(1, "big", 1000, 500), (1, "at", 1000, 100), (2, "under", 1, 1)],
    )


def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(other):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def generate_typo_strings(seed: int, count: int) -> list[str]:
    """Generate strings by chaining random edits, using a small alphabet so near matches are common."""
    rng = random.Random(seed)
    texts = ["", "ab", "abé😀abbaé😀ba", "succession de b", "a" * 9]
    while len(texts) < count:
        text = rng.choice(texts)
        position = rng.randint(0, len(text))
        texts.append(
            text[:position]
            + rng.choice(["", *"abé😀"])
            + text[position + rng.randint(0, 1) :]
        )
    return texts


@pytest.mark.parametrize(
    "max_distance, crowd", [(2, 1000), (2, 4), (1, 2), (3, 12), (0, 2)]
)
def test_similar_pairs_match_brute_force_for_any_bucket_size(
    spark, max_distance, crowd
):
    rows = [
        ("rare" if n % 9 == 0 else "hot", n, text)
        for n, text in enumerate(generate_typo_strings(1, 300))
    ]
    df = make_df(spark, "code string, id int, text string", rows)
    actual = similarity.find_similar_pairs(
        df, "code", "id", col("text"), max_distance, crowd
    )
    expected = [
        (a[0], a[1], b[1], distance)
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and (distance := edit_distance(a[2], b[2])) <= max_distance
    ]
    assert_same_rows(actual.collect(), expected)


def test_large_block_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    texts = {
        f"succession de {''.join(rng.choices('abcdefgh', k=9))} et fils"
        for _ in range(3000)
    }
    df = make_df(spark, "code string, text string", [("hot", text) for text in texts])
    # Stub the distance to 0 so the result contains every candidate pair that was compared.
    monkeypatch.setattr(similarity.F, "levenshtein", lambda *_: lit(0))
    candidate_count = similarity.find_similar_pairs(
        df, "code", "text", col("text"), 2
    ).count()
    assert candidate_count < 20 * len(texts)


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_long_string_edit_distance_path_matches_reference(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(distances, "LONG_TEXT_BYTES", -1)
    pairs = list(product(generate_typo_strings(3, 60), repeat=2))
    distance_col = distances.edit_distance(col("a"), col("b"), max_distance)
    for a, b, distance in (
        make_df(spark, "a string, b string", pairs).select("*", distance_col).collect()
    ):
        assert distance == (
            edit_distance(a, b) if edit_distance(a, b) <= max_distance else -1
        )


def test_long_name_variants_match_pairwise_and_resolve_to_one_identity(spark):
    name = "".join(random.Random(6).choices("abcdefghé", k=1900))
    variants = [
        f"{name[:position]}z{name[position + 1 :]}" for position in range(50, 1850, 9)
    ]
    snapshot = register(
        spark, [make_contribution(variant, "Aube") for variant in variants]
    )
    assert find_name_variant_pairs(snapshot).groupBy("distance").count().collect() == [
        (2, 19_900)
    ]
    identities = (
        cluster_identities(snapshot).select("identity_name", "n_variants").distinct()
    )
    assert identities.collect() == [(min(variants), 200)]


def test_long_strings_are_compared_without_truncation(spark):
    rng = random.Random(4)
    middle = "".join(rng.choices("cdefgh ", k=150))
    affixes = sorted(
        {
            ("".join(rng.choices("ab", k=3)), "".join(rng.choices("xy", k=3)))
            for _ in range(40)
        }
    )
    rows = [
        ("hot", n, f"{'début ' * 300}{head}{middle}{tail}")
        for n, (head, tail) in enumerate(affixes)
    ]
    df = make_df(spark, "code string, id int, text string", rows)
    expected = [
        ("hot", a, b, distance)
        for a, b in combinations(range(len(affixes)), 2)
        if (distance := sum(map(edit_distance, affixes[a], affixes[b]))) <= 2
    ]
    actual = similarity.find_similar_pairs(df, "code", "id", col("text"), 2)
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("small_block_edges", [0, 50, 1000])
def test_connected_components_match_brute_force_for_small_and_large_blocks(
    spark, small_block_edges
):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("hub", 99, leaf) for leaf in range(80)]
    edges += [("sparse", *rng.sample(range(70), 2)) for _ in range(40)]

    components = {}
    for block, a, b in edges:
        merged = components.get((block, a), {a}) | components.get((block, b), {b})
        components |= {(block, node): merged for node in merged}
    edges_df = make_df(spark, "code string, a int, b int", edges)
    assert_same_rows(
        connected_components(edges_df, "code", ("a", "b"), small_block_edges).collect(),
        [(*node_key, min(component)) for node_key, component in components.items()],
    )
