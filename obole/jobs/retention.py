"""Retention policy for the timeline of published posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from obole.session import new_scratch_folder
from obole.sources.stored import PartitionedTable
from obole.sources.tables import SCHEMAS, read_table

CUTOFF_YEAR = 2023
CREATED_YEAR = "created_year"


class Timeline:
    """Posts partitioned by year, so that a purge neither reads nor rewrites retained posts."""

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, schema: str) -> PartitionedTable:
            return PartitionedTable(spark, f"{folder}/{name}", schema, CREATED_YEAR)

        self.posts = make_table("posts", f"{SCHEMAS['posts']}, {CREATED_YEAR} int")
        self.purged = make_table(
            "purged", f"id_str string, {CREATED_YEAR} int, n_rows bigint"
        )

    def store(self, posts: DataFrame) -> None:
        """Overwrite the timeline with ``posts``, whose timestamps are timezone-naive."""
        posts_with_year = posts.withColumn(CREATED_YEAR, F.year("created_at"))
        self.posts.replace(posts_with_year, self.posts.partitions())

    def purge(self, cutoff_year: int) -> DataFrame:
        """Remove posts created before ``cutoff_year`` and return their IDs.

        The IDs are written first, so none are lost if the purge is interrupted. Purged posts are
        hidden from readers, but their files remain in ``_retired`` until the owner deletes them.
        """
        years = [
            year for year in self.posts.filled_partitions() if int(year) < cutoff_year
        ]
        if years:
            expired = self.posts.read(years).groupBy("id_str", CREATED_YEAR)
            self.purged.replace(expired.agg(count("*").alias("n_rows")))
            self.posts.empty(years)
        self.posts.retire_superseded()
        return self.purged.read(years)


def query_purge_old_posts(
    spark: SparkSession, data_dir: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Write the timeline, purge posts created before the cutoff year, and return their IDs."""
    timeline = Timeline(spark, new_scratch_folder(spark))
    timeline.store(read_table(spark, data_dir, "posts"))
    return timeline.purge(cutoff_year)
