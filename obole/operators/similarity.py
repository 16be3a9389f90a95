"""An exact edit-distance self-join within blocks of any size.

Strings are bucketed by length. Each string is an *anchor* in the bucket for its own length, and a
*probe* in the buckets for that length and for shorter lengths within the maximum distance. Only
buckets with few anchor-probe pairs are compared, which bounds the work per task.

Oversized buckets are split using the pigeonhole principle (Li, Deng, Wang and Feng, "Pass-Join",
VLDB 2012): if an anchor is divided into ``max_distance + 1`` segments, every matching string
contains at least one of them unchanged, at nearly the same position. Strings that share a segment
form a smaller bucket, where only their remainders (the ``rest`` column) need comparing. Splitting
never separates a matching pair, so it cannot shrink a cluster of true near-duplicates. The bucket
size limit therefore doubles with each split, so splitting stops once it no longer helps.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    reverse,
    sequence,
    sha1,
    split,
    struct,
    substr,
    to_json,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from obole.functions.edit_distance import edit_distance
from obole.functions.evaluation import prevent_inlining
from obole.session import materialize

MAX_BUCKET_SIZE = 64
MAX_BROADCAST_BUCKETS = 1_000_000


def find_similar_pairs(
    df: DataFrame,
    block_col: str,
    label_col: str,
    text: Column,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs of rows in a block whose ``text`` differs by at most ``max_distance`` edits.

    ``block_col`` and ``label_col`` must be non-null and together identify a row. The result has
    ``block_col``, ``first`` and ``second`` (the sorted labels) and ``distance``. Buckets with more
    than ``max_bucket_size ** 2`` pairs are split, which does not change the result.
    """
    texts_df = df.select(block_col, label_col, text).toDF("block", "label", "rest")
    entries_df = _bucket_by_length(texts_df, max_distance)
    if (
        oversized_df := _find_oversized_buckets(
            entries_df, max_distance, max_bucket_size
        )
    ) is None:
        return _compare_within_buckets(entries_df, max_distance).withColumnRenamed(
            "block", block_col
        )

    # Use a compact surrogate key, so splitting copies only the key and the shrinking remainder.
    row_id = unhex(sha1(to_json(struct("block", "label"))))
    pending_df = (
        entries_df.join(oversized_df, "bucket")
        .withColumn("label", row_id)
        .drop("block")
    )
    candidates_df = _generate_candidate_pairs(pending_df, max_distance, max_bucket_size)
    verified_df = _verify_candidates(
        candidates_df, texts_df.withColumn("id", row_id), max_distance
    )
    direct_matches_df = _compare_within_buckets(
        entries_df.join(oversized_df, "bucket", "left_anti"), max_distance
    )
    return direct_matches_df.unionByName(verified_df).withColumnRenamed(
        "block", block_col
    )


def _generate_candidate_pairs(
    pending_df: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return the distinct label pairs whose remainders match in at least one bucket."""
    finished_dfs = []
    while True:
        pending_df = pending_df.filter("has_pairs").drop("has_pairs")
        max_bucket_size = 2 * max_bucket_size
        trimmed_df = _strip_common_affixes(
            pending_df.join(
                _with_join_hint(materialize(_common_affix_lengths(pending_df))),
                "bucket",
            )
        )
        entries_df = materialize(_split_buckets(trimmed_df, max_distance))
        if (
            oversized_df := _find_oversized_buckets(
                entries_df, max_distance, max_bucket_size
            )
        ) is None:
            break
        finished_dfs.append(entries_df.join(oversized_df, "bucket", "left_anti"))
        pending_df = entries_df.join(oversized_df, "bucket")

    entries_df = _repartition_fixed(
        reduce(DataFrame.unionByName, finished_dfs, entries_df), "bucket"
    )
    return (
        _compare_within_buckets(entries_df, max_distance)
        .select("first", "second")
        .distinct()
    )


def _verify_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, max_distance: int
) -> DataFrame:
    for side, prefix in (("first", "anchor_"), ("second", "")):
        rename_map = {name: prefix + name for name in ("block", "label", "rest")}
        candidates_df = candidates_df.join(
            texts_df.withColumnsRenamed(rename_map | {"id": side}), side
        )
    return _filter_by_distance(
        _repartition_fixed(candidates_df, "first", "second"), max_distance
    )


def _repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _with_join_hint(buckets_df: DataFrame) -> DataFrame:
    return buckets_df.hint(
        "broadcast" if buckets_df.count() <= MAX_BROADCAST_BUCKETS else "merge"
    )


def _bucket_by_length(texts_df: DataFrame, max_distance: int) -> DataFrame:
    """Bucket strings by length. ``excess`` is probe length minus anchor length; null for anchors."""
    excess_values = array(lit(None), *map(lit, range(max_distance + 1)))
    entries_df = texts_df.withColumn("excess", explode(excess_values))
    return entries_df.withColumn("bucket", xxhash64("block", _anchor_length()))


def _anchor_length() -> Column:
    return length("rest") - coalesce("excess", lit(0))


def _find_oversized_buckets(
    entries_df: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame | None:
    """Return the buckets that need splitting, or None if there are none.

    Remainders no longer than ``max_distance`` all match, so their buckets are not split.
    """
    n_probes = count("excess")
    n_anchors = count("*") - n_probes
    cost = greatest(n_probes * n_anchors.cast("double"), count("*"))
    is_oversized = (cost > max_bucket_size**2) & (
        F.max(_anchor_length()) > max_distance
    )
    buckets_df = entries_df.groupBy("bucket").agg(
        is_oversized.alias("is_crowded"),
        (least(n_probes, n_anchors) > 0).alias("has_pairs"),
    )
    oversized_df = materialize(buckets_df.filter("is_crowded").drop("is_crowded"))
    return None if oversized_df.isEmpty() else _with_join_hint(oversized_df)


def _common_affix_lengths(entries_df: DataFrame) -> DataFrame:
    """Return the common prefix (``start``) and suffix (``end``) lengths of ``rest`` per bucket."""

    def common_prefix_length(text: Column) -> Column:
        min_chars = split(F.min(text), "")
        max_chars = split(F.max(text), "")
        char_matches = zip_with(min_chars, max_chars, lambda x, y: x.eqNullSafe(y))
        return (array_position(array_append(char_matches, False), False) - 1).cast(
            "int"
        )

    remainder = col("rest")
    prefix_length = common_prefix_length(remainder)
    max_suffix_length = greatest(F.min(length(remainder)) - prefix_length, lit(0))
    suffix_length = least(common_prefix_length(reverse(remainder)), max_suffix_length)
    return entries_df.groupBy("bucket").agg(
        prefix_length.alias("start"), suffix_length.alias("end")
    )


def _strip_common_affixes(entries_df: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which cannot distinguish its strings."""
    remainder = col("rest")
    prefix_length = col("start")
    suffix_length = col("end")
    stripped = remainder.substr(
        prefix_length + 1, length(remainder) - prefix_length - suffix_length
    )
    return entries_df.withColumn("rest", stripped).drop("start", "end")


def _split_buckets(entries_df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each entry into one bucket per candidate segment, removing that segment from ``rest``.

    A remainder too short to split has a single empty segment, so its bucket stays intact.
    """
    remainder = col("rest")
    anchor_length = col("width")
    excess = col("excess")
    segment_idx = col("piece")
    shift = col("shift")
    last_segment_idx = when(anchor_length > max_distance, max_distance).otherwise(0)

    def segment_start(idx: Column) -> Column:
        return floor(anchor_length * idx / (max_distance + 1)).cast("int")

    # At least one unchanged segment has no more edits on each side than segments on that side.
    segments_after = max_distance - segment_idx
    shifts = when(excess.isNull(), array(lit(0))).otherwise(
        sequence(
            greatest(-segment_idx, excess - segments_after),
            least(segment_idx, excess + segments_after),
        )
    )
    start = segment_start(segment_idx) + shift
    end = segment_start(segment_idx + 1) + shift
    segment = remainder.substr(start + 1, end - start)
    new_remainder = concat(left(remainder, start), substr(remainder, end + 1))
    return (
        entries_df.withColumn("width", _anchor_length())
        .withColumn("piece", explode(sequence(lit(0), last_segment_idx)))
        .withColumn("shift", explode(shifts))
        .filter((start >= 0) & (end <= length(remainder)))
        .withColumns(
            {"bucket": xxhash64("bucket", segment_idx, segment), "rest": new_remainder}
        )
        .select(entries_df.columns)
    )


def _compare_within_buckets(entries_df: DataFrame, max_distance: int) -> DataFrame:
    rename_map = {name: f"anchor_{name}" for name in ("label", "rest")}
    anchors_df = (
        entries_df.filter(col("excess").isNull())
        .drop("excess")
        .withColumnsRenamed(rename_map)
    )
    # Equal-length strings are paired twice, with anchor and probe swapped; keep one ordering.
    is_canonical_pair = (col("excess") > 0) | (col("anchor_label") < col("label"))
    join_keys = [name for name in ("bucket", "block") if name in entries_df.columns]
    # Force a sort-merge join, because Spark's size estimates do not account for the fan-out.
    pairs_df = entries_df.filter(col("excess").isNotNull()).join(
        anchors_df.hint("merge"), join_keys
    )
    return _filter_by_distance(pairs_df.filter(is_canonical_pair), max_distance)


def _filter_by_distance(pairs_df: DataFrame, max_distance: int) -> DataFrame:
    distance = edit_distance(col("anchor_rest"), col("rest"), max_distance)
    return pairs_df.select(
        *{"block"}.intersection(pairs_df.columns),
        least("anchor_label", "label").alias("first"),
        greatest("anchor_label", "label").alias("second"),
        prevent_inlining(distance).alias("distance"),
    ).filter(col("distance") >= 0)
