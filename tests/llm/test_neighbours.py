"""Tests for exact top-k inner product search against brute force, using synthetic vectors."""

import math
import random

import duckdb
import pytest

from obole.llm import neighbours
from tests.llm.brute_force import find_top_k_neighbours
from tests.llm.made_up import make_dataframe, with_extra_columns, write_corpus

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def make_clustered_vectors(count: int) -> dict[int, list[int]]:
    rng = random.Random(10)
    centroids = [
        [offset * (i == axis) for i in range(6)]
        for axis in range(6)
        for offset in (1000, -1000)
    ]
    return {
        n: [x + rng.randint(-20, 20) for x in rng.choice(centroids)]
        for n in range(count)
    }


def search(spark, queries: dict, data: dict, k: int, **block_sizes) -> list:
    dfs = (
        make_dataframe(spark, VECTOR_SCHEMA, list(vectors.items()))
        for vectors in (queries, data)
    )
    dfs = [with_extra_columns(df.union(df), "id", "score", "group") for df in dfs]
    return sorted(neighbours.top_inner_products(*dfs, k, **block_sizes).collect())


def test_cluster_pruning_preserves_exact_results(spark):
    data = make_clustered_vectors(1500)
    queries = {vec_id: data[vec_id] for vec_id in range(0, 1500, 10)}
    actual = search(spark, queries, data, 5, query_block=16, data_block=100)
    assert actual == find_top_k_neighbours(queries, data, 5)

    dfs = [
        make_dataframe(spark, "id long, vector array<long>", list(x.items()))
        for x in (queries, data)
    ]
    _, candidates = neighbours.route_to_blocks(
        neighbours.Space.of(*dfs), *dfs, 5, 16, 100
    )
    num_groups = candidates.select("group").distinct().count()
    assert num_groups >= 10 and candidates.count() < 0.3 * num_groups * len(data)


def test_handles_ties_zeros_unequal_norms_and_many_duplicates(spark):
    rng = random.Random(11)
    data = {
        n: [rng.randint(-2, 2) * (1 + n % 7) for _ in range(n % 4)]
        for n in range(-50, 350)
    }
    data |= {n: [9, 9, 9] for n in range(350, 600)}
    queries = {vec_id: data[vec_id] for vec_id in range(-50, 600, 9)} | {
        1000: [1, -1, 0, 5]
    }
    actual = search(spark, queries, data, 4, query_block=10, data_block=60)
    assert actual == find_top_k_neighbours(queries, data, 4)


def test_scores_are_exact_beyond_double_precision(spark):
    data = {n: [2**30 + 1, n] for n in range(4)}
    assert search(spark, data, data, 5) == find_top_k_neighbours(data, data, 5)


@pytest.mark.parametrize(
    "queries, data", [({}, {1: [1]}), ({1: [1]}, {}), ({1: []}, {1: []})]
)
def test_search_without_candidates_returns_no_rows(spark, queries, data):
    assert search(spark, queries, data, 5) == []


def test_invalid_vectors_are_excluded(spark, tmp_path):
    invalid_vectors = [
        None,
        [None, 1],
        [math.nan, 1],
        [1, math.inf],
        [-math.inf, 1],
        [3e38, 1],
    ]
    rows = [(50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    rows += [(0, [0.5, -0.001]), (1, [1, 1]), (None, [1])]
    corpus_dir = write_corpus(tmp_path, embeddings=rows)
    assert neighbours.query_top_inner_products(spark, corpus_dir).collect() == [
        (0, 1, 1, 127 * 256)
    ]


def test_query_matches_duckdb_reference_sql(spark, large_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{large_dir}/embeddings.parquet").create_view("embeddings")
    expected = sorted(connection.sql(neighbours.TOP_INNER_PRODUCTS_SQL).fetchall())
    assert (
        sorted(neighbours.query_top_inner_products(spark, large_dir).collect())
        == expected
    )
