"""Shared streaming utilities: a landing folder source and exactly-once micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from obole.sources.filesystem import Folder, split_path
from obole.sources.stored import PartitionedTable
from obole.sources.tables import SCHEMAS

BATCH_ID = "batch_id"
FILES_PER_BATCH = 20_000
MAX_PARTS = 16


@dataclass(frozen=True)
class Feed:
    """A Parquet landing folder and its trigger settings.

    Without an ``interval``, such as ``"10 minutes"``, a query processes available data and stops.
    """

    location: str
    files_per_batch: int = FILES_PER_BATCH
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the source as a stream, using the declared schema of ``table_name``."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        parent, name = split_path(self.location)
        # The file source accepts a single file only when it is given as a glob pattern.
        is_file = Folder(spark, parent).is_file(name)
        return reader.parquet(f"{parent}/{{{name}}}" if is_file else self.location)

    def start(
        self,
        df: DataFrame,
        output_dir: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch of ``df``. A failure may replay a batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


class RunningAggregate:
    """A persisted aggregate to which each micro-batch adds its partial result exactly once.

    ``merge`` aggregates rows while preserving ``schema``. Partial results are merged on read and
    compacted periodically, so a small batch does not rewrite a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = MAX_PARTS,
    ):
        self._parts = PartitionedTable(
            spark, location, f"{schema}, {BATCH_ID} bigint", BATCH_ID
        )
        self._merge = merge
        self._max_parts = max_parts

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch, skipping it if it was already committed."""
        if batch_id <= self._parts.manifest.read().get("last_batch", -1):
            return
        partitions = self._parts.filled_partitions()
        to_compact = partitions if len(partitions) >= self._max_parts else []
        df = self._merge(
            batch_df.unionByName(self._parts.read(to_compact).drop(BATCH_ID))
        )
        self._parts.replace(
            df.withColumn(BATCH_ID, lit(batch_id)), to_compact, last_batch=batch_id
        )

    def read(self) -> DataFrame:
        """Return the aggregate over all committed batches."""
        df = self._parts.read().drop(BATCH_ID)
        return self._merge(df) if len(self._parts.filled_partitions()) > 1 else df
