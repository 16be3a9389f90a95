"""Tests for near-duplicate clustering against an all-pairs comparison of synthetic texts."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from obole.llm import near_duplicates
from obole.llm.near_duplicates import cluster_near_duplicates, query_near_duplicates
from obole.llm.sketches import JaccardMatcher
from obole.llm.tables import read_corpus_table
from tests.llm.brute_force import find_duplicate_clusters
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, make_dataframe, generate_text


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [generate_text(rng, 1)]
    return " ".join(words)


def make_near_duplicate_texts(seed: int) -> dict[int, str]:
    """Generate near-duplicate texts keyed by document ID.

    The texts include edit chains around the similarity threshold, one large cluster of
    near-duplicates, and many documents that share a boilerplate passage.
    """
    rng, texts = random.Random(seed), []
    for size in (3, 6, 9, 14, 25, 60, 200):
        variants = [generate_text(rng, size)]
        while len(variants) < 25:
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + size // 16)
                )
            )
        texts += variants
    base_text = generate_text(rng, 100)
    boilerplate = generate_text(rng, 60)
    texts += [
        apply_random_edits(rng, base_text, rng.choice([0, 1, 1, 2, 9]))
        for _ in range(150)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(4, 30))} {boilerplate}" for _ in range(60)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "width, limits", [(5, {}), (2, {}), (2, {"tile_weight": 5000, "long_list": 20})]
)
def test_clusters_match_brute_force_regardless_of_tiling(spark, width, limits):
    texts = make_near_duplicate_texts(seed=width)
    clusters = cluster_near_duplicates(
        documents(spark, texts), JaccardMatcher(width), **limits
    )
    assert sorted(clusters.collect()) == find_duplicate_clusters(texts, width)


def test_shared_boilerplate_needs_no_pairwise_block_comparison(spark, monkeypatch):
    rng = random.Random(20)
    remaining_counts = []
    remaining_tiles = near_duplicates._remaining_tiles
    boilerplate = generate_text(rng, 100)
    texts = [
        f"{generate_text(rng, rng.randint(18, 60), 'south')} {boilerplate}"
        for _ in range(600)
    ]
    texts += [f"{text} end" for text in texts[:50]]

    def spy_remaining_tiles(*args):
        remaining_counts.append(remaining_tiles(*args).select("id").distinct().count())
        return remaining_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    duplicates = cluster_near_duplicates(
        documents(spark, texts), tile_weight=20_000
    ).filter("NOT kept")
    assert sorted(row[::2] for row in duplicates.collect()) == [
        (600 + n, n) for n in range(50)
    ]
    assert remaining_counts == [0]


def test_duplicates_linked_only_through_source_are_resolved_in_first_pass(
    spark, monkeypatch
):
    rng = random.Random(22)
    source = generate_text(rng, 200).split()
    texts = []
    for _ in range(600):
        positions = rng.sample(range(4, 196, 5), 4)
        texts.append(
            " ".join(
                f"{rng.random()}" if n in positions else source[n] for n in range(200)
            )
        )

    monkeypatch.setattr(
        near_duplicates, "_undecided", lambda *_: pytest.fail("not settled")
    )
    docs = documents(spark, [*texts, " ".join(source)])
    clusters = cluster_near_duplicates(docs, tile_weight=50_000, long_list=100)
    assert clusters.select("component_id").distinct().collect() == [(0,)]


def test_matches_missed_by_first_tiles_are_found_in_later_pass(spark, monkeypatch):
    texts = make_near_duplicate_texts(seed=21)
    first_tiles = near_duplicates._first_tiles

    def assign_single_group(originals, _):
        return originals.selectExpr(
            "0L leader", "id", "n_shingles + 300 weight", "0L sightings"
        )

    monkeypatch.setattr(near_duplicates, "_circles", assign_single_group)
    monkeypatch.setattr(
        near_duplicates,
        "_first_tiles",
        lambda *args: first_tiles(*args).filter("id > 0"),
    )
    clusters = cluster_near_duplicates(
        documents(spark, texts), JaccardMatcher(2), tile_weight=20_000
    )
    assert sorted(clusters.collect()) == find_duplicate_clusters(texts, 2)


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_single_tile_matches_brute_force_across_thresholds(percent):
    texts = make_near_duplicate_texts(seed=percent)
    matcher = JaccardMatcher(2, percent)
    shingle_sets = matcher.shingle_sets(pa.array(texts.values()))
    labels = matcher.merge_linked(shingle_sets, np.array(list(texts)))
    assert sorted(zip(texts, labels)) == [
        row[::2] for row in find_duplicate_clusters(texts, 2, percent)
    ]


def test_small_sets_at_threshold_always_share_a_blocking_key():
    for union_size in range(1, 16):
        values = np.arange(1, union_size + 1, dtype=np.uint64)
        for missing in combinations(range(union_size), union_size // 5):
            shingle_sets = [
                np.delete(values, list(missing[side::2])) for side in (0, 1)
            ]
            left_keys, right_keys = JaccardMatcher().list_keys(shingle_sets).to_pylist()
            assert set(left_keys) & set(right_keys)


def test_large_sets_at_threshold_share_a_blocking_key_and_are_merged():
    rng = np.random.default_rng(13)
    matcher = JaccardMatcher()
    for _ in range(500):
        values = rng.integers(2**63, size=501, dtype=np.uint64)
        at_threshold, below_threshold = (
            [np.sort(values[:450]), np.sort(values[50:end])] for end in (500, 501)
        )
        left_keys, right_keys = matcher.list_keys(at_threshold).to_pylist()
        assert set(left_keys) & set(right_keys)
        assert list(matcher.merge_linked(at_threshold, np.array([1, 2]))) == [1, 1]
        assert list(matcher.merge_linked(below_threshold, np.array([1, 2]))) == [1, 2]


def test_handles_edge_case_rows(spark):
    variants = ["A", "É", "é", "a\tB\nc", "A b  C", "a\xa0b c"]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *variants]))
    docs = documents(spark, texts, "id", "label", "keys", "kept")
    clusters = cluster_near_duplicates(docs.union(docs), JaccardMatcher(2))
    assert sorted(clusters.collect()) == sorted(find_duplicate_clusters(texts, 2) * 2)


def test_rows_with_null_id_are_not_clustered(spark):
    docs = make_dataframe(
        spark, "doc_id long, text string", [(None, "a b"), (2, "a b"), (1, "a b")]
    )
    rows = cluster_near_duplicates(docs).orderBy("doc_id").collect()
    assert rows == [(None, 1, None, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_query_matches_brute_force(spark, small_dir):
    texts = dict(
        row[:2] for row in read_corpus_table(spark, small_dir, "documents").collect()
    )
    assert sorted(
        query_near_duplicates(spark, small_dir).collect()
    ) == find_duplicate_clusters(texts, 2)
