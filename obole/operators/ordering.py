"""Row numbers, running totals and top-N rows, without sorting a large table in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from obole.operators.joins import join_null_safe


def with_running_total(
    df: DataFrame,
    weight: Column,
    *,
    band: Column,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``weight_before``, the total weight of preceding rows, and the total ``group_weight``.

    Rows are ordered within their group by ``band``, ascending with nulls last, then by ``order``.
    Each band is summed in its own window partition and offset by the totals of preceding bands, so
    a group never has to fit in one task.
    """
    banded_df = df.withColumns({"_band": band, "_weight": weight})
    group_window = Window.partitionBy(*groups)
    offset_window = group_window.orderBy(asc_nulls_last("_band"))
    offsets_df = (
        banded_df.groupBy(*groups, "_band")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *groups,
            "_band",
            (F.sum("_weight").over(offset_window) - col("_weight")).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_weight"),
        )
    )
    band_window = (
        Window.partitionBy(*groups, "_band")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = banded_df.withColumn(
        "_before", F.sum("_weight").over(band_window) - col("_weight")
    )
    weight_before = (col("_offset") + col("_before")).alias("weight_before")
    joined_df = join_null_safe(cumulative_df, offsets_df, [*groups, "_band"])
    return joined_df.select(*df.columns, weight_before, "group_weight")


def with_row_number(
    df: DataFrame, *, band: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Prepend a 1-based ``row_no`` column, ordered by ``band`` and then ``order``."""
    counted_df = with_running_total(df, lit(1), band=band, order=order)
    return counted_df.select((col("weight_before") + 1).alias("row_no"), *df.columns)


def rank_small_table(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort and number a table of bounded size, such as one with a row per party."""
    return df.select(F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*")


def top_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows of a table of any size, with row numbers."""
    return rank_small_table(df.orderBy(*order).limit(n), order)


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with row numbers in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so groups may be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
