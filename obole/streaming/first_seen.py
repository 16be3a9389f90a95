"""Incrementally track when each donor was first and last published for each party."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from obole.columns import DATE, DONOR_KEY, PARTY, YEAR
from obole.plans.register import Register
from obole.roster import Roster
from obole.session import new_scratch_folder
from obole.sources.tables import read_roster
from obole.streaming.batches import Feed, RunningAggregate

SCHEMA = """
    nom_prenom string, code_postal string, entite_politique string,
    first_seen date, last_seen date, first_year int, last_year int"""


class FirstSeenDonors:
    """Tracks donors in a stored table rather than in streaming state, since they never expire."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.register = RunningAggregate(
            spark, f"{output_dir}/first_seen", SCHEMA, _merge_seen_ranges
        )

    def start(self, source: Feed, roster: Roster) -> StreamingQuery:
        """Start streaming raw contributions. Arrival order and batching do not affect results."""
        sightings = Register(
            source.read(self.spark, "contributions"), roster
        ).gifts.select(
            *DONOR_KEY,
            roster.name(),
            col(DATE).alias("first_seen"),
            col(DATE).alias("last_seen"),
            col(YEAR).alias("first_year"),
            col(YEAR).alias("last_year"),
        )
        return source.start(sightings, self.output_dir, self.register.add)


def _merge_seen_ranges(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*DONOR_KEY, PARTY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def query_stream_first_seen_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive, and return when each donor was first and last seen for each party."""
    job = FirstSeenDonors(spark, new_scratch_folder(spark))
    source = Feed(f"{data_dir}/contributions.parquet")
    job.start(source, read_roster(spark, data_dir)).awaitTermination()
    return job.register.read()
