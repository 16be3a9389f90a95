"""Null-safe joins, and lookup joins that handle large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from obole.session import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
FIELD_OVERHEAD_BYTES = 16
ROWS_PER_TASK = 2_000_000


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner and left outer, semi or anti joins."""
    rename_map = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in rename_map.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(rename_map), condition, how).drop(
        *rename_map.values()
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the smallest ``order_col``, and drop that column.

    Each task keeps one row per key before the shuffle, so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    return (
        df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank", order_col)
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` by scanning its rows rather than using file sizes."""
    row_text = concat_ws("", *[col(name).cast("string") for name in df.columns])
    row_bytes = octet_length(row_text) + FIELD_OVERHEAD_BYTES * len(df.columns)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if ``df`` fits; otherwise Spark shuffles and splits skewed keys."""
    return broadcast(df) if measure_size_bytes(df) <= max_bytes else df


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left join ``facts_df`` to ``lookup_df``, which must have one row per join key.

    A lookup table of at most ``max_bytes`` is broadcast. A larger one uses a shuffle join, salting
    each key with more than ``rows_per_task`` fact rows across as many tasks as it needs.
    """
    if measure_size_bytes(lookup_df) <= max_bytes:
        return join_null_safe(facts_df, broadcast(lookup_df), keys, "left")
    return _salted_join(facts_df, lookup_df, keys, rows_per_task)


def _salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    salt_counts_df = facts_df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_task).alias("_ways")
    )
    hot_keys_df = broadcast_if_small(
        materialize(salt_counts_df.filter(col("_ways") > 1))
    )
    n_salts = coalesce("_ways", lit(1))
    # Hashing the partition ID spreads exact duplicates across salts. Unlike a random salt, it is
    # deterministic when a task is retried.
    salted_df = join_null_safe(facts_df, hot_keys_df, keys, "left").withColumn(
        "_salt", pmod(xxhash64(spark_partition_id(), *facts_df.columns), n_salts)
    )
    replicated_df = join_null_safe(lookup_df, hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined_df = join_null_safe(
        salted_df.drop("_ways"), replicated_df.drop("_ways"), [*keys, "_salt"], "left"
    )
    return joined_df.drop("_salt")
