"""Marginal totals and flow matrices for a weighted origin-destination edge list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, grouping, inline, lit, struct, when


def aggregate_node_flows(
    edges_df: DataFrame,
    group_cols: Sequence[str],
    src_col: str,
    dst_col: str,
    weight_col: str,
) -> DataFrame:
    """Sum ``inflow`` and ``outflow`` per ``group_cols`` and ``node``, defaulting each to 0.

    Exploding each edge into its endpoints needs one aggregation instead of two and a full join.
    """
    weight = col(weight_col)
    zero = lit(0).cast("long")
    endpoints = [
        struct(
            col(node_col).alias("node"),
            inflow.alias("inflow"),
            outflow.alias("outflow"),
        )
        for node_col, inflow, outflow in (
            (dst_col, weight, zero),
            (src_col, zero, weight),
        )
    ]
    return (
        edges_df.select(*group_cols, inline(array(*endpoints)))
        .groupBy(*group_cols, "node")
        .agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    )


def build_flow_matrix(
    edges_df: DataFrame,
    row_col: str,
    pivot_col: str,
    weight_col: str,
    pivot_values: Mapping[str, list[str]],
    total_col: str,
) -> DataFrame:
    """Pivot edges into a zero-filled matrix with row totals in ``total_col``.

    ``pivot_values`` maps each output column to the ``pivot_col`` values it covers. Every output
    column is included, even if no edges match it.
    """
    pivot_exprs = [
        F.sum(when(col(pivot_col).isin(values), col(weight_col)).otherwise(0)).alias(
            name
        )
        for name, values in pivot_values.items()
    ]
    return edges_df.groupBy(row_col).agg(
        *pivot_exprs, F.sum(weight_col).alias(total_col)
    )


def with_total_row(df: DataFrame, key: str) -> DataFrame:
    """Add a row flagged ``is_total`` that sums every column but ``key``, unless ``df`` is empty."""
    sum_exprs = [F.sum(name).alias(name) for name in df.columns if name != key]
    return (
        df.rollup(key)
        .agg(
            *sum_exprs,
            (grouping(key) == 1).alias("is_total"),
            count("*").alias("_rows")
        )
        .filter(col("_rows") > 0)
        .drop("_rows")
    )
