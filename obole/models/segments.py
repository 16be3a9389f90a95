"""Cluster electoral districts into segments with similar distributions of party support."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    row_number,
    sqrt,
    zip_with,
)

from obole.columns import DISTRICT_CODE, PARTY_NO, POSTAL
from obole.functions.arithmetic import array_sum, category_shares
from obole.plans.geography import load_lookup, with_district
from obole.plans.register import Register
from obole.session import materialize

NUM_SEGMENTS = 4
SEEDS = range(20)
MAX_ITERATIONS = 500
DISTRICTS_PER_TASK = 100_000


def build_district_profiles(snapshot: Register, lookup: DataFrame) -> DataFrame:
    """Return each district's row count (``n_rows``) and each party's share of it (``profile``)."""
    profile = category_shares(PARTY_NO, snapshot.roster.numbers, "count")
    return (
        with_district(snapshot.gifts.groupBy(POSTAL, PARTY_NO).count(), lookup)
        .filter(col(DISTRICT_CODE).isNotNull())
        .groupBy(DISTRICT_CODE)
        .agg(F.sum("count").alias("n_rows"), profile.alias("profile"))
    )


def segment_districts(
    snapshot: Register, lookup: DataFrame, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each district's segment and its Euclidean distance from the segment centroid.

    Segments are numbered in order of their lowest district code.
    """
    clustered_df = _run_kmeans(
        materialize(build_district_profiles(snapshot, lookup)), k
    )
    centroid = array(*[avg(col("profile")[party]) for party in snapshot.roster.numbers])
    segments = (
        clustered_df.groupBy("cluster")
        .agg(
            centroid.cast("array<double>").alias("centre"),
            F.min(DISTRICT_CODE).alias("first"),
        )
        .withColumn("segment", row_number().over(Window.orderBy("first")))
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    return clustered_df.join(broadcast(segments), "cluster").select(
        DISTRICT_CODE,
        "n_rows",
        "segment",
        sqrt(array_sum(squared_diffs)).alias("distance"),
    )


def _run_kmeans(profiles: DataFrame, k: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    n_districts, n_distinct_profiles = profiles.agg(
        count("*"), count_distinct("profile")
    ).first()
    if n_distinct_profiles <= k:
        return profiles.withColumn("cluster", col("profile"))
    # Partition and sort deterministically by district so the seeded clustering is reproducible.
    features_df = materialize(
        profiles.repartition(1 + n_districts // DISTRICTS_PER_TASK, DISTRICT_CODE)
        .sortWithinPartitions(DISTRICT_CODE)
        .withColumn("features", array_to_vector("profile"))
    )
    estimator = KMeans(k=k, tol=0, maxIter=MAX_ITERATIONS, predictionCol="cluster")
    for seed in SEEDS:
        model = estimator.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df)
    raise RuntimeError(f"found no division of the districts into {k} segments")


def query_district_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the electoral districts into four segments by distribution of party support."""
    return segment_districts(
        Register.load(spark, data_dir).latest(), load_lookup(spark, data_dir)
    )
