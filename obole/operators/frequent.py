"""Find each group's frequent values (heavy hitters) without counting every distinct value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, xxhash64

BUCKETS_PER_RESULT = 16


def find_frequent_values(
    df: DataFrame, group_col: str, value_col: str, one_in: int
) -> DataFrame:
    """Return exact counts of the values that make up at least ``1 / one_in`` of their group's rows.

    The first pass counts rows in a fixed number of hash buckets. A frequent value must fall in a
    frequent bucket, and a group has at most ``one_in`` of those. The second pass counts only the
    values in those buckets, so the long tail is never shuffled. ``group_col`` must have low
    cardinality, such as a date column.

    The result includes ``total_rows`` for the group and ``n_rows`` for the value.
    """
    bucketed_df = df.withColumn(
        "_bucket", pmod(xxhash64(value_col), one_in * BUCKETS_PER_RESULT)
    )
    is_frequent = col("n_rows") * one_in >= col("total_rows")
    frequent_buckets_df = (
        bucketed_df.groupBy(group_col, "_bucket")
        .agg(count("*").alias("n_rows"))
        .withColumn("total_rows", F.sum("n_rows").over(Window.partitionBy(group_col)))
        .filter(is_frequent)
        .drop("n_rows")
    )
    return (
        bucketed_df.join(broadcast(frequent_buckets_df), [group_col, "_bucket"])
        .groupBy(group_col, value_col, "total_rows")
        .agg(count("*").alias("n_rows"))
        .filter(is_frequent)
    )
