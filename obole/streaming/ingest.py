"""Streaming ingestion that decodes, parses and cleans downloaded lines."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from obole.columns import AMOUNT, DATE, EXTRACT_FIELDS
from obole.functions.arithmetic import sum_or_zero
from obole.operators.joins import broadcast_if_small
from obole.operators.records import matches_layout, parse_lines
from obole.plans.downloads import DOWNLOAD_ID, MALFORMED, precheck_downloads
from obole.plans.register import Register, clean_contributions
from obole.roster import Roster
from obole.session import materialize, run_concurrently, new_scratch_folder
from obole.sources.stored import PartitionedTable
from obole.sources.tables import SCHEMAS, read_roster, read_table
from obole.streaming.batches import BATCH_ID, Feed, RunningAggregate

CLEANED_SCHEMA = """
    download_id bigint, line_no bigint, snapshot_date date, nom_prenom string, code_postal string,
    annee_financiere int, entite_politique string, party_code string, montant_total decimal(18,2),
    batch_id bigint"""
LINES_SCHEMA = (
    f"{SCHEMAS['download_lines']}, snapshot_date date, reason string, batch_id bigint"
)
COUNTS_SCHEMA = """
    download_id bigint, snapshot_date date, n_lines bigint, n_malformed bigint, n_kept bigint,
    amount decimal(28,2)"""
COUNT_COLUMNS = ("n_lines", "n_malformed", "n_kept")


class ExtractIngest:
    """Writes cleaned rows, quarantined lines and counts by batch ID, so replays are idempotent."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.cleaned = PartitionedTable(
            spark, f"{output_dir}/cleaned", CLEANED_SCHEMA, BATCH_ID
        )
        self.quarantine = PartitionedTable(
            spark, f"{output_dir}/quarantine", LINES_SCHEMA, BATCH_ID
        )
        self._counts = RunningAggregate(
            spark, f"{output_dir}/counts", COUNTS_SCHEMA, _sum_counts
        )

    def start(
        self, source: Feed, read_downloads: Callable[[], DataFrame], roster: Roster
    ) -> StreamingQuery:
        """Start streaming raw lines. The downloads table is reloaded for every micro-batch.

        A download must be in that table before its lines arrive. If it is missing or has an invalid
        name, status or header, its lines are quarantined as ``unusable_download`` and not counted.
        """

        def process_batch(df: DataFrame, batch_id: int) -> None:
            valid_df = precheck_downloads(read_downloads()).filter(
                col("fault").isNull()
            )
            layouts_df = broadcast_if_small(
                materialize(valid_df.select(DOWNLOAD_ID, DATE, "layout"))
            )
            joined_df = df.join(layouts_df, DOWNLOAD_ID, "left").withColumn(
                BATCH_ID, lit(batch_id)
            )
            self._store(joined_df, roster, batch_id)

        return source.start(
            source.read(self.spark, "download_lines"), self.output_dir, process_batch
        )

    def counts(self) -> DataFrame:
        """Return each download's running line counts by outcome and its total cleaned amount."""
        n_dropped = (col("n_lines") - col("n_malformed") - col("n_kept")).alias(
            "n_dropped"
        )
        return self._counts.read().select(
            DOWNLOAD_ID, DATE, "n_lines", "n_malformed", n_dropped, "n_kept", "amount"
        )

    def _store(self, lines_df: DataFrame, roster: Roster, batch_id: int) -> None:
        is_usable = col(DATE).isNotNull()
        parsed = Register(
            parse_lines(lines_df.filter(is_usable), EXTRACT_FIELDS), roster
        )
        reason = when(is_usable, MALFORMED).otherwise("unusable_download")
        quarantine_df = lines_df.filter(~matches_layout()).withColumn("reason", reason)
        run_concurrently(
            self.spark,
            lambda: self.cleaned.replace(
                clean_contributions(parsed, DOWNLOAD_ID, "line_no", BATCH_ID)
            ),
            lambda: self.quarantine.replace(quarantine_df),
        )
        count_dfs = [
            lines_df.select(DOWNLOAD_ID, DATE, lit(1).alias("n_lines")),
            self.quarantine.read([batch_id]).select(
                DOWNLOAD_ID, DATE, lit(1).alias("n_malformed")
            ),
            self.cleaned.read([batch_id]).select(
                DOWNLOAD_ID, DATE, lit(1).alias("n_kept"), col(AMOUNT).alias("amount")
            ),
        ]
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        self._counts.add(reduce(union_by_name, count_dfs).filter(is_usable), batch_id)


def _sum_counts(counts: DataFrame) -> DataFrame:
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS]
    return counts.groupBy(DOWNLOAD_ID, DATE).agg(
        *sums, sum_or_zero("amount").alias("amount")
    )


def query_stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines through parsing and cleaning, and return the counts per download."""
    job = ExtractIngest(spark, new_scratch_folder(spark))
    source = Feed(f"{data_dir}/download_lines.parquet")
    read_downloads = partial(read_table, spark, data_dir, "downloads")
    job.start(source, read_downloads, read_roster(spark, data_dir)).awaitTermination()
    return job.counts()
