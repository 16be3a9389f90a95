"""Streaming version of the nightly job, triggered by incoming snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from obole.columns import DATE
from obole.jobs.nightly import process_dates, rebuild_histories
from obole.jobs.outputs import Outputs
from obole.plans.register import Register
from obole.roster import Roster
from obole.sources.tables import SCHEMAS
from obole.streaming.batches import Feed


class NightlyStream:
    """Keeps the four dated outputs and three history tables in sync with a landing folder.

    A large snapshot consists of many files, which may span micro-batches. A batch is therefore only
    used to identify the affected dates, which are then read in full from the landing folder.
    Partition that folder by date, so that other dates are pruned.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.outputs = Outputs(spark, output_dir)

    def start(
        self, source: Feed, roster: Roster, lookup_df: DataFrame
    ) -> StreamingQuery:
        """Start streaming raw snapshots, which may arrive out of date order."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            versions = {
                row[DATE]: f"batch {batch_id}" for row in batch_df.distinct().collect()
            }
            pending = dict(versions.items() - self.outputs.done().items())
            landing_df = self.spark.read.schema(SCHEMAS["contributions"]).parquet(
                source.location
            )
            process_dates(
                Register(landing_df, roster), lookup_df, self.outputs, pending
            )
            rebuild_histories(self.outputs)

        dates_df = source.read(self.spark, "contributions").select(DATE)
        return source.start(dates_df, self.output_dir, process_batch)
