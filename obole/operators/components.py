"""Connected components of one large graph, or of many small graphs partitioned by a block key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    stack,
    when,
)

from obole.operators.joins import broadcast_if_small, join_null_safe
from obole.session import materialize, written

SMALL_BLOCK_EDGES = 256


def connected_components(
    edges_df: DataFrame,
    block_col: str,
    node_cols: tuple[str, str],
    small_block_edges: int = SMALL_BLOCK_EDGES,
) -> DataFrame:
    """Return ``block_col``, ``node`` and ``component``, the smallest node in the node's component.

    ``node_cols`` names each edge's two endpoints, which must differ. Nearly all blocks have few
    edges and are resolved in a single aggregation. Larger blocks use distributed star contraction.
    """
    high = greatest(*node_cols).alias("high")
    low = least(*node_cols).alias("low")
    graph_df = materialize(edges_df.select(col(block_col).alias("block"), high, low))
    large_blocks_df = (
        graph_df.groupBy("block")
        .count()
        .filter(col("count") > small_block_edges)
        .drop("count")
    )
    if large_blocks_df.isEmpty():
        return _small_block_components(graph_df).withColumnRenamed("block", block_col)

    large_blocks_df = broadcast_if_small(large_blocks_df)
    merged_df = _small_block_components(
        graph_df.join(large_blocks_df, "block", "left_anti")
    )
    contracted_df = contract_to_stars(
        graph_df.join(large_blocks_df, "block"), ["block"]
    )
    return merged_df.unionByName(contracted_df).withColumnRenamed("block", block_col)


def _small_block_components(graph_df: DataFrame) -> DataFrame:
    def merge_edge(components: Column, edge: Column) -> Column:
        overlapping = F.filter(
            components, lambda component: arrays_overlap(component, edge)
        )
        disjoint = F.filter(
            components, lambda component: ~arrays_overlap(component, edge)
        )
        return array_append(disjoint, array_union(flatten(overlapping), edge))

    initial_components = array().cast(
        f"array<array<{graph_df.schema['low'].dataType.simpleString()}>>"
    )
    return (
        graph_df.groupBy("block")
        .agg(collect_list(array("high", "low")).alias("edges"))
        .select(
            "block",
            explode(aggregate("edges", initial_components, merge_edge)).alias("nodes"),
        )
        .select(
            "block",
            explode("nodes").alias("node"),
            array_min("nodes").alias("component"),
        )
    )


def contract_to_stars(graph_df: DataFrame, block_cols: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges directed from ``high`` to ``low``.

    Edges are rewired until each component is a star rooted at its smallest node. A node's parent is
    its smallest neighbour. Each iteration redirects the parent edge to the grandparent and moves
    the node's other edges to lower nodes onto its parent. See Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components" (SOSA 2019).

    Each iteration needs one aggregation, and the edge count never grows. Only inner nodes (neither
    leaf nor root) are looked up, and there are usually few enough to broadcast.
    """
    high, low = col("high"), col("low")
    endpoints = stack(lit(2), high, low, low, lit(None)).alias("node", "lower")
    parent = F.min("lower")
    has_child = count("lower") < count("*")
    is_inner = parent.isNotNull() & (has_child | (parent < F.max("lower")))
    is_non_parent_edge = low > col("high_parent")
    rewired_cols = (
        when(is_non_parent_edge, low).otherwise(high).alias("high"),
        coalesce(when(is_non_parent_edge, col("high_parent")), "low_parent", low).alias(
            "low"
        ),
    )
    while True:
        graph_df = written(graph_df)
        nodes_df = written(
            graph_df.select(*block_cols, endpoints)
            .groupBy(*block_cols, "node")
            .agg(parent.alias("parent"), is_inner.alias("is_inner"))
        )
        inner_nodes_df = nodes_df.filter("is_inner").drop("is_inner")
        if inner_nodes_df.isEmpty():
            return nodes_df.select(
                *block_cols, "node", coalesce("parent", "node").alias("component")
            )

        inner_nodes_df = broadcast_if_small(inner_nodes_df)
        for endpoint in ("high", "low"):
            parents_df = inner_nodes_df.withColumnsRenamed(
                {"node": endpoint, "parent": f"{endpoint}_parent"}
            )
            graph_df = join_null_safe(
                graph_df, parents_df, [*block_cols, endpoint], "left"
            )
        graph_df = graph_df.select(*block_cols, *rewired_cols)
