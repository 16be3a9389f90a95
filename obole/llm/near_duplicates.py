"""Near-duplicate clustering with bottom-k MinHash (Broder, 1997), without materialising pairs.

1. Sketch every text with one hash function. Deduplicate texts with identical shingle sets to one
   canonical document (``originals``).
2. Add the canonical documents to the posting lists of their retained hashes. Merge lists with the
   same leader into a *candidate group* (``circles``), so that each text is in few groups and any
   two matching texts share one.
3. Partition the groups into *tiles* of bounded weight. Each task estimates and verifies the
   matches in its tile, and returns only enough edges to keep its clusters connected.
4. Resolve *oversized groups* (``crowds``), which span several tiles, in an exact second pass. By
   then copies are in one cluster, and texts that share only a passage have too many unique
   shingles to match. Whatever remains outside the largest cluster is compared, tile by tile, with
   the rest of its group.
"""

import math

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from obole.llm.batches import add_batch_columns, sanitise_text
from obole.llm.sketches import JaccardMatcher
from obole.llm.tables import read_corpus_table
from obole.operators.components import contract_to_stars
from obole.operators.joins import broadcast_if_small
from obole.session import written

TILE_WEIGHT = 1_000_000
DOCUMENT_WEIGHT = 300
LONG_POSTING_LIST_THRESHOLD = 1_000
LONG_POSTING_LIST_SAMPLE_HITS = 10


def cluster_near_duplicates(
    docs: DataFrame,
    matcher: JaccardMatcher = JaccardMatcher(),
    key: str = "doc_id",
    text: str = "text",
    tile_weight: int = TILE_WEIGHT,
    long_list: int = LONG_POSTING_LIST_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows
    with a null id, a null text or no words match nothing. Duplicate rows get identical results,
    and different texts with the same id share their matches. Other columns are ignored.

    ``tile_weight`` is the number of shingles that a task compares at a time. Posting lists of
    about ``long_list`` members or more are salted so they are never gathered in one task. Neither
    setting changes which texts match.
    """
    texts = docs.select(
        col(key).cast("long").alias("id"), sanitise_text(text).alias("text")
    )
    sketches = _with_canonical_ids(written(_compute_sketches(texts, matcher)))
    originals = sketches.filter(col("id") == col("original"))
    candidate_groups = written(_circles(originals, long_list))
    candidate_texts = written(
        texts.join(broadcast_if_small(candidate_groups.select("id")), "id", "left_semi")
    )

    oversized_groups = written(_find_oversized_groups(candidate_groups, tile_weight))
    components = _find_tile_components(
        _first_tiles(candidate_groups, oversized_groups, tile_weight),
        candidate_texts,
        matcher,
    )
    labelled = _relabel(sketches.withColumnRenamed("original", "label"), components)
    if not oversized_groups.isEmpty():
        oversized_members = candidate_groups.join(
            broadcast_if_small(oversized_groups), "leader", "left_semi"
        )
        members = written(
            _relabel(oversized_members.withColumn("label", col("id")), components)
        )
        multi_cluster_groups = written(_find_multi_cluster_keys(members, "leader"))
        if not multi_cluster_groups.isEmpty():
            members = members.join(broadcast_if_small(multi_cluster_groups), "leader")
            unresolved_members = written(_undecided(members, candidate_texts, matcher))
            tiles = _remaining_tiles(unresolved_members, tile_weight)
            labelled = _relabel(
                labelled, _find_tile_components(tiles, candidate_texts, matcher)
            )

    return labelled.select(
        col("id").alias("doc_id"),
        "n_shingles",
        col("label").alias("component_id"),
        col("id").eqNullSafe(col("label")).alias("kept"),
    )


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 80%."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, JaccardMatcher(shingle_words=2))


def _compute_sketches(texts: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple:
        shingle_sets = matcher.shingle_sets(batch)
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in shingle_sets
        ]
        return list(map(len, shingle_sets)), digests, matcher.list_keys(shingle_sets)

    schema = "n_shingles long, digest binary, keys array<long>"
    return add_batch_columns(texts, col("text"), schema, sketch_batch).drop("text")


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with the same shingle set."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicate_digests = written(
        id_ranges.filter(col("first") < col("last")).drop("last")
    )
    canonical_id = when(col("id").isNotNull(), coalesce("first", "id"))
    joined = sketches.join(broadcast_if_small(duplicate_digests), "digest", "left")
    return joined.withColumn("original", canonical_id).drop("first", "digest")


def _circles(originals: DataFrame, long_list: int) -> DataFrame:
    """Build candidate groups from the posting lists with at least two members.

    Each row has ``leader``, ``id``, ``weight`` and ``sightings`` (sample hits of its long lists).

    A short list's leader is its smallest id. Any member can be the leader, so a document sample
    both detects the long lists and picks their leaders. Their keys can then be salted to avoid skew.
    """
    weight = (col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    postings = originals.select("id", weight, explode("keys").alias("key"))
    sample_modulus = max(long_list // LONG_POSTING_LIST_SAMPLE_HITS, 1)
    hot_keys = written(
        postings.filter(pmod(xxhash64("id"), sample_modulus) == 0)
        .groupBy("key")
        .agg(F.min("id").alias("known_leader"), count("*").alias("sightings"))
        .filter(col("sightings") >= LONG_POSTING_LIST_SAMPLE_HITS)
    )
    is_hot_key = col("known_leader").isNotNull()
    salted = postings.join(broadcast_if_small(hot_keys), "key", "left").withColumn(
        "key", when(is_hot_key, xxhash64("key", "id")).otherwise(col("key"))
    )
    min_id, max_id = (
        agg_fn("id").over(Window.partitionBy("key")) for agg_fn in (F.min, F.max)
    )
    leader = coalesce("known_leader", when(min_id < max_id, min_id)).alias("leader")
    return (
        salted.select(leader, "id", "weight", "sightings")
        .filter(col("leader").isNotNull())
        .groupBy("leader", "id", "weight")
        .agg(F.sum("sightings").alias("sightings"))
    )


def _find_oversized_groups(circles: DataFrame, tile_weight: int) -> DataFrame:
    """Return the ``leader``, tile count and ``hub`` of each group that needs several tiles.

    The hub is the member with the longest posting lists. Among edited copies, that is their source.
    """
    total_sample_hits = F.sum("sightings").over(Window.partitionBy("id"))
    return (
        circles.withColumn("sightings", total_sample_hits)
        .groupBy("leader")
        .agg(
            ceil(F.sum("weight") / tile_weight).alias("tiles"),
            F.max(struct("sightings", "id"))["id"].alias("hub"),
        )
        .filter(col("tiles") > 1)
    )


def _first_tiles(circles: DataFrame, crowds: DataFrame, tile_weight: int) -> DataFrame:
    """Assign group members to tiles for the first pass.

    Small groups share tiles. An oversized group is split across tiles, with its leader and hub
    replicated to each.
    """
    total_weight = circles.agg(F.sum("weight")).first()[0] or 0
    parallelism = circles.sparkSession.sparkContext.defaultParallelism
    shared_tile = pmod(
        xxhash64("leader"), max(math.ceil(2 * total_weight / tile_weight), parallelism)
    )
    dedicated_tile = xxhash64("leader", _block_id(col("tiles")))
    tile = when(col("tiles").isNull(), shared_tile).otherwise(dedicated_tile)
    return (
        circles.join(broadcast_if_small(crowds), "leader", "left")
        .select(
            tile.alias("tile"), explode(array("id", "leader", "hub")).alias("label")
        )
        .dropna()
        .distinct()
        .withColumn("id", col("label"))
    )


def _find_multi_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    is_mixed = (F.min("label") < F.max("label")).alias("is_mixed")
    return rows.groupBy(key).agg(is_mixed).filter("is_mixed").select(key)


def _undecided(
    members: DataFrame, texts: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    """Return the members that could still match another cluster, with their subgroup (``camp``).

    Only shingles that occur in several clusters can contribute to such a match. Members of the
    same subgroup need not be compared. ``camp`` is either a cluster label, or null for all texts
    that have so many other shingles that no two of them can match.
    """

    def shingle_batch(batch: pa.Array) -> list[list]:
        return [[hashes.view("int64") for hashes in matcher.shingle_sets(batch)]]

    member_texts = texts.join(
        broadcast_if_small(members.select("id", "label").distinct()), "id"
    )
    shingle_sets = written(
        add_batch_columns(
            member_texts, col("text"), "shingles array<long>", shingle_batch
        ).drop("text")
    )
    size, shared_count = col("size"), col("count")
    postings = shingle_sets.selectExpr(
        "*", "bigint(size(shingles)) AS size", "explode(shingles) AS key"
    )
    shared_shingles = broadcast_if_small(
        written(_find_multi_cluster_keys(postings, "key"))
    )
    candidates = (
        postings.join(shared_shingles, "key", "left_semi")
        .groupBy("id", "size")
        .count()
        .filter(matcher.links(shared_count, size))
    )
    subgroup = when(matcher.links(shared_count, 2 * size - shared_count), col("label"))
    return members.join(candidates, "id").select(
        *members.columns, subgroup.alias("camp")
    )


def _remaining_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Build a second-pass tile for each pair of blocks in an oversized group.

    Pairs are skipped if both blocks are inner blocks, which hold the group's largest subgroup.
    """
    subgroup_weights = members.groupBy("leader", "camp").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = subgroup_weights.groupBy("leader").agg(
        F.max(struct("weight", "camp"))["camp"].alias("largest"),
        ceil(F.max("weight") / tile_weight).alias("inner_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("outer_blocks"),
    )
    unresolved_groups = broadcast_if_small(
        written(block_counts.filter(col("outer_blocks") > 0))
    )

    num_inner = col("inner_blocks")
    num_outer = col("outer_blocks")
    is_inner = col("camp").eqNullSafe(col("largest"))
    block = when(is_inner, num_outer + _block_id(num_inner)).otherwise(
        _block_id(num_outer)
    )
    partner_blocks = sequence(
        lit(0), when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1
    )
    tile = xxhash64("leader", least("block", "partner"), greatest("block", "partner"))
    return (
        members.join(unresolved_groups, "leader")
        .select(
            "leader",
            "id",
            "label",
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .filter(col("block") != col("partner"))
        .select(tile.alias("tile"), "label", "id")
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "id"), num_blocks)


def _find_tile_components(
    tiles: DataFrame, texts: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    """Find the connected components formed by the matches within tiles.

    Return each ``label`` that is merged into a smaller one, with its new ``component``.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        shingle_sets = matcher.shingle_sets(tile["text"].combine_chunks())
        merged = matcher.merge_linked(shingle_sets, labels)
        return pa.table(
            {"high": labels[merged != labels], "low": merged[merged != labels]}
        )

    tile_texts = texts.join(broadcast_if_small(written(tiles)), "id").drop("id")
    nodes = contract_to_stars(
        tile_texts.groupBy("tile").applyInArrow(find_edges, "high long, low long")
    )
    return nodes.filter(col("node") != col("component")).withColumnRenamed(
        "node", "label"
    )


def _relabel(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(components), "label", "left")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")
