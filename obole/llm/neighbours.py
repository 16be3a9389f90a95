"""Exact top-k maximum inner product search, implemented as a Voronoi-partitioned kNN join.

An extra dimension maps all data vectors onto a sphere, where maximising the inner product is
equivalent to minimising the distance. Queries and data are partitioned by nearest pivot. Per-cell
statistics then bound the distance from a pivot to the neighbours of its queries, so each data
vector is replicated only to the query groups for which it is a candidate. See Lu, Shen, Chen and
Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (VLDB 2012).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from obole.llm.batches import add_batch_columns, iter_blocks
from obole.llm.tables import hash_sample, read_corpus_table
from obole.operators.ordering import top_per_group
from obole.session import written

MIN_PIVOTS, MAX_PIVOTS = 32, 1024
QUERY_BLOCK = 16_384
DATA_BLOCK = 32_768
MAX_SCORES_PER_BATCH = 1 << 21
MAX_COMPONENTS_PER_BATCH = 1 << 17
MAX_SQUARED_NORM = 2.0**62
ROUNDING_TOLERANCE = 1e-6
QUANTISATION_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
BLOCK_KEYS = ("group", "query_block", "data_block")

TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
    FROM whole q JOIN whole d ON q.vec_id != d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def quantise(vector: Column, scale: int = QUANTISATION_SCALE) -> Column:
    """Map components to ``floor(scale * x)``. Null, non-finite or out-of-range ones become null."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < MAX_SQUARED_NORM, floor(scaled))

    return transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector_col: str = "vector",
    query_block: int = QUERY_BLOCK,
    data_block: int = DATA_BLOCK,
) -> DataFrame:
    """Return the top ``k`` integer vectors by inner product for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties are broken by the
    smaller id, and the row with the query's own id is excluded. A row is dropped if its id, vector
    or any component is null, or if its norm exceeds 2**31, which could overflow a score. Short
    vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector. Other columns
    are ignored, and the result is empty if either input is empty.

    Each task scores at most roughly ``query_block`` queries against ``data_block`` vectors, even if
    many vectors are identical. Unclustered data cannot be pruned, so every query block is then
    compared with every data block.
    """
    queries, data = (
        written(_get_valid_vectors(df, key, vector_col)) for df in (queries, data)
    )
    space = Space.of(queries, data)
    if space is None:
        return data.sparkSession.createDataFrame([], RESULT_SCHEMA)

    query_df, data_df = route_to_blocks(
        space, queries, data, k, query_block, data_block
    )
    block_top_k = (
        query_df.groupBy(*BLOCK_KEYS)
        .cogroup(data_df.groupBy(*BLOCK_KEYS))
        .applyInArrow(
            lambda left, right: _compute_block_top_k(left, right, k, space.width),
            "query_id long, vec_id long, score long",
        )
    )
    ranked = top_per_group(
        block_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def query_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches in the corpus for each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


@dataclass(frozen=True)
class Space:
    """The unit sphere used for distance calculations, with up to ``MAX_PIVOTS`` pivots."""

    width: int
    largest_norm: float
    pivots: np.ndarray

    @classmethod
    def of(cls, queries: DataFrame, data: DataFrame) -> "Space | None":
        """Build a space with hash-sampled queries as pivots, or return None if a side is empty."""
        aggs = F.count("*"), F.max(size("vector")), F.max(_squared_norm(col("vector")))
        count, width, max_squared_norm = data.agg(*aggs).first()
        num_pivots = min(max(math.isqrt(count), MIN_PIVOTS), MAX_PIVOTS)
        sample = hash_sample(queries, num_pivots).toArrow()["vector"]
        if count == 0 or len(sample) == 0:
            return None
        return cls(
            width, math.sqrt(max_squared_norm) or 1, _to_unit_vectors(sample, width)
        )

    def query_distances(self, vectors: pa.Array) -> np.ndarray:
        return self.distances(_to_unit_vectors(vectors, self.width))

    def data_distances(self, vectors: pa.Array) -> np.ndarray:
        # The extra dimension gives every data vector unit norm and is 0 for every pivot.
        products = _to_matrix(vectors, self.width) / self.largest_norm @ self.pivots.T
        return np.sqrt(
            np.maximum(1 + np.square(self.pivots).sum(axis=1) - 2 * products, 0)
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(
            self.pivots
        ).sum(axis=1)
        return np.sqrt(np.maximum(squared_norms - 2 * points @ self.pivots.T, 0))


def route_to_blocks(
    space: Space,
    queries: DataFrame,
    data: DataFrame,
    k: int,
    query_block: int,
    data_block: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate the ``id`` and ``vector`` rows of both inputs to every block that needs them."""

    def find_nearest_pivot(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distances = space.query_distances(vectors)
        return distances.argmin(axis=1), distances.min(axis=1)

    schema = "cell int, distance double"
    vector = col("vector")
    queries = written(
        add_batch_columns(
            queries, vector, schema, find_nearest_pivot, MAX_COMPONENTS_PER_BATCH
        )
    )
    summary = (
        queries.groupBy("cell")
        .agg(F.count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    cells, query_counts, query_radii = (column.to_numpy() for column in summary.columns)
    data_counts, data_radii, knn_radii = _compute_cell_stats(space, data, k + 1)

    # Each query has k other rows within its cell radius plus the pivot's kNN radius, which bounds
    # the distance to its nearest neighbours.
    search_radii = 2 * query_radii + knn_radii[cells] + ROUNDING_TOLERANCE
    pivot_dists = space.distances(space.pivots[cells])
    groups = _group_cells(pivot_dists[:, cells], query_counts, query_block)
    membership = groups == np.arange(groups.max() + 1)[:, None]
    max_data_rows = (
        membership @ (pivot_dists - data_radii <= search_radii[:, None])
    ) @ data_counts

    # Split small searches into extra blocks so that every core is used.
    query_blocks = np.ceil(membership @ query_counts / query_block)
    num_cores = data.sparkSession.sparkContext.defaultParallelism
    data_blocks = np.ceil(
        np.maximum(max_data_rows / data_block, num_cores / query_blocks.sum())
    )

    def find_target_groups(vectors: pa.Array) -> list[pa.Array]:
        in_range = space.data_distances(vectors)[:, cells] <= search_radii
        rows, group_ids = np.nonzero(
            in_range.astype(np.float32) @ membership.T.astype(np.float32)
        )
        offsets = np.searchsorted(rows, np.arange(len(vectors) + 1))
        return [pa.ListArray.from_arrays(offsets, group_ids.astype(np.int32))]

    cell_to_group = np.bincount(cells, groups)
    query_df = queries.withColumn(
        "group", _int_array_literal(cell_to_group)[col("cell")]
    )
    data_df = add_batch_columns(
        data, vector, "groups array<int>", find_target_groups, MAX_COMPONENTS_PER_BATCH
    )
    data_df = data_df.withColumn("group", explode("groups"))
    block_counts = {"query_block": query_blocks, "data_block": data_blocks}
    return _replicate_to_blocks(
        query_df, "query_block", block_counts
    ), _replicate_to_blocks(data_df, "data_block", block_counts)


def _get_valid_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(key).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    is_valid = col("id").isNotNull() & (
        _squared_norm(col("vector")) <= MAX_SQUARED_NORM
    )
    return vectors.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _compute_cell_stats(space: Space, data: DataFrame, k: int) -> list[np.ndarray]:
    """Return each pivot's cell size, cell radius and distance to its ``k``-th nearest data row."""
    num_pivots = len(space.pivots)

    def summarise_partition(batches):
        sizes = np.zeros(num_pivots, np.int64)
        radii = np.zeros(num_pivots)
        nearest = np.full((k, num_pivots), np.inf)
        for batch in batches:
            for vectors in iter_blocks(batch["vector"], MAX_COMPONENTS_PER_BATCH):
                distances = space.data_distances(vectors)
                cells = distances.argmin(axis=1)
                sizes += np.bincount(cells, minlength=num_pivots)
                np.maximum.at(radii, cells, distances.min(axis=1))
                nearest = np.partition(np.vstack([nearest, distances]), k, axis=0)[:k]
        columns = np.arange(num_pivots), sizes, radii, nearest.T.tolist()
        yield pa.record_batch(list(columns), ["cell", "size", "radius", "nearest"])

    partition_stats = data.mapInArrow(
        summarise_partition,
        "cell long, size long, radius double, nearest array<double>",
    )
    knn_radius = sort_array(flatten(collect_list("nearest")))[k - 1]
    summary = (
        partition_stats.groupBy("cell")
        .agg(F.sum("size"), F.max("radius"), knn_radius)
        .toArrow()
    )
    return [column.to_numpy() for column in summary.sort_by("cell").columns[1:]]


def _group_cells(
    pivot_dists: np.ndarray, sizes: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a group id per cell, greedily merging nearby cells up to ``capacity`` rows."""
    groups = np.full(len(sizes), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest = unassigned[
            np.argsort(pivot_dists[unassigned[0], unassigned], kind="stable")
        ]
        num_cells = np.searchsorted(np.cumsum(sizes[nearest]), capacity, side="right")
        groups[nearest[: max(num_cells, 1)]] = groups.max() + 1
    return groups


def _replicate_to_blocks(
    df: DataFrame, block_col: str, block_counts: dict[str, np.ndarray]
) -> DataFrame:
    """Hash each row into one ``block_col`` block and replicate it over the other side's blocks."""
    for name, counts_by_group in block_counts.items():
        num_blocks = _int_array_literal(counts_by_group)[col("group")]
        hashed_block = pmod(xxhash64("id"), num_blocks).cast("int")
        all_blocks = explode(sequence(lit(0), num_blocks - 1))
        df = df.withColumn(name, hashed_block if name == block_col else all_blocks)
    return df.select(*BLOCK_KEYS, "id", "vector")


def _int_array_literal(values: np.ndarray) -> Column:
    return lit(values.astype(np.int32))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``.

    Truncation is safe because components beyond the longest data vector cannot affect a score.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros((len(lengths), lengths.max(initial=width)), np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return padded[:, :width]


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    points = _to_matrix(vectors, width).astype(float)
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def _compute_block_top_k(
    queries: pa.Table, data: pa.Table, k: int, width: int
) -> pa.Table:
    """Return the top ``k`` matches in a data block for each query in a query block."""
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("id")
        query_ids = queries["id"].to_numpy()
        data_ids = data["id"].to_numpy()
        query_mat = _to_matrix(queries["vector"], width)
        data_mat = _to_matrix(data["vector"], width).T
        # Multiplying doubles is much faster, and is exact as long as no sum can exceed 2**53.
        if (
            int(abs(query_mat).max(initial=0))
            * int(abs(data_mat).max(initial=0))
            * width
            < 2**53
        ):
            query_mat = query_mat.astype(float)
            data_mat = data_mat.astype(float)

        step = max(MAX_SCORES_PER_BATCH // len(data), 1)
        sentinel = np.iinfo(np.int64).min
        for start in range(0, len(query_mat), step):
            ids = query_ids[start : start + step]
            scores = query_mat[start : start + step] @ data_mat
            scores[ids[:, None] == data_ids] = sentinel
            for _ in range(min(k, len(data))):
                best_idx = np.arange(len(ids)), scores.argmax(axis=1)
                matches = np.stack(
                    [ids, data_ids[best_idx[1]], scores[best_idx].astype(np.int64)]
                )
                results.append(matches[:, matches[2] > sentinel])
                scores[best_idx] = sentinel
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
