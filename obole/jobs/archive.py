"""Raw snapshot archive: ingest downloads into it and refresh the outputs from it."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from obole.columns import DATE, DONOR_KEY, PARTY, TOTAL, TOTALS_DATE, YEAR
from obole.functions.parsing import missing_to_null
from obole.jobs.nightly import refresh
from obole.jobs.outputs import Outputs
from obole.plans.downloads import DOWNLOAD_ID, Deliveries
from obole.plans.geography import load_lookup
from obole.plans.register import Register
from obole.roster import Roster
from obole.session import run_concurrently, new_scratch_folder
from obole.sources.extract_files import ExtractFiles
from obole.sources.stored import PartitionedTable
from obole.sources.tables import (
    SCHEMAS,
    get_partition_versions,
    read_roster,
    read_table,
)

COMPARISON_COLUMNS = (YEAR, TOTAL, "donateurs", "diff_hier", "diff_semaine")

log = logging.getLogger(__name__)


class Archive:
    """Raw snapshots partitioned by date, with quarantine tables for rejected input.

    Snapshots are stored as the ``contributions`` table in ``folder``, so queries can run on them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, schema: str, partition_col: str) -> PartitionedTable:
            return PartitionedTable(spark, f"{folder}/{name}", schema, partition_col)

        self.spark = spark
        self.folder = folder
        snapshot_schema = f"{SCHEMAS['contributions']}, {DOWNLOAD_ID} bigint"
        self.snapshots = make_table("contributions", snapshot_schema, DATE)
        self.rejected = make_table(
            "quarantine/downloads",
            f"{SCHEMAS['downloads']}, verdict string",
            DOWNLOAD_ID,
        )
        self.unusable = make_table(
            "quarantine/download_lines",
            f"{SCHEMAS['download_lines']}, reason string",
            DOWNLOAD_ID,
        )
        self.malformed = make_table(
            "quarantine/file_lines", f"{DATE} date, line_bytes binary", DATE
        )

    def versions(self) -> dict[date, str | None]:
        """Return the version of each date partition, even if empty (``get_partition_versions``)."""
        return (
            get_partition_versions(self.spark, self.folder)
            if self.snapshots.partitions()
            else {}
        )

    def register(self, roster: Roster) -> Register:
        """Return a ``Register`` over the currently archived snapshots."""
        versions = self.versions()
        return Register(self.snapshots.read(), roster, versions)

    def add_snapshots(self, raw_df: DataFrame, dates: Iterable[date] = ()) -> None:
        """Write parsed rows, overwriting their date partitions and any listed in ``dates``.

        The initial load is recorded as ``originals`` in the manifest, so outputs computed from
        the same rows as a plain table remain valid.
        """
        is_initial_load = not self.snapshots.partitions()
        self.snapshots.replace(raw_df.withColumn(DOWNLOAD_ID, lit(None)), dates)
        if is_initial_load:
            folders = self.snapshots.partitions().values()
            self.snapshots.manifest.update(originals=sorted(filter(None, folders)))

    def file_extracts(self, extracts: ExtractFiles) -> None:
        """Ingest extracts read from disk, quarantining their malformed lines first."""
        if extracts.dates:
            self.malformed.replace(extracts.malformed_lines, extracts.dates)
            self.add_snapshots(extracts.rows, extracts.dates)

    def file_downloads(self, deliveries: Deliveries) -> list[date]:
        """Overwrite each accepted download's date partition, and return the dates written.

        A download is skipped if it, or a more recent one for the same date, is already archived.
        """
        receipts = self._receipts()
        partitions = self.snapshots.partitions()
        new_receipts = {}
        for row in (
            deliveries.accepted().select(DATE, DOWNLOAD_ID, "fetched_at").collect()
        ):
            day = str(row[DATE])
            receipt = {
                DOWNLOAD_ID: row[DOWNLOAD_ID],
                "fetched_at": row.fetched_at.isoformat(),
            }
            if day not in receipts or _recency_key(receipts[day]) < _recency_key(
                receipt
            ):
                new_receipts[day] = receipt | {"replaced": day in partitions}

        def write_snapshots() -> None:
            if new_receipts:
                is_new = col(DOWNLOAD_ID).isin(
                    [receipt[DOWNLOAD_ID] for receipt in new_receipts.values()]
                )
                new_df = deliveries.rows().filter(is_new)
                self.snapshots.replace(
                    new_df, new_receipts, receipts=receipts | new_receipts
                )

        run_concurrently(
            self.spark, write_snapshots, lambda: self.quarantine(deliveries)
        )
        log.info("filed %d downloads", len(new_receipts))
        if not new_receipts and deliveries.are_all_misnamed():
            log.warning("no download is named by a date and then %r", deliveries.suffix)
        return sorted(map(date.fromisoformat, new_receipts))

    def quarantine(self, deliveries: Deliveries) -> None:
        """Quarantine rejected downloads and malformed or rejected lines, partitioned by download."""
        invalid_lines_df = deliveries.malformed_lines().unionByName(
            deliveries.rejected_lines()
        )
        run_concurrently(
            self.spark,
            lambda: self.rejected.replace(deliveries.rejected()),
            lambda: self.unusable.replace(invalid_lines_df),
        )

    def contents(self) -> DataFrame:
        """Return each date's download, row and donor counts, and whether it replaced a snapshot."""
        replacement_ids = [
            receipt[DOWNLOAD_ID]
            for receipt in self._receipts().values()
            if receipt["replaced"]
        ]
        return (
            self.snapshots.read()
            .groupBy(
                DATE, DOWNLOAD_ID, *[missing_to_null(col(name)) for name in DONOR_KEY]
            )
            .count()
            .groupBy(DATE, DOWNLOAD_ID)
            .agg(F.sum("count").alias("n_rows"), count("*").alias("n_donors"))
            .withColumn(
                "replaced", coalesce(col(DOWNLOAD_ID).isin(replacement_ids), lit(False))
            )
        )

    def _receipts(self) -> dict[str, dict]:
        return self.snapshots.manifest.read().get("receipts", {})


def _recency_key(receipt: dict) -> tuple[str, int]:
    return receipt["fetched_at"], receipt[DOWNLOAD_ID]


def refresh_from_archive(
    archive: Archive, roster: Roster, lookup_df: DataFrame, outputs: Outputs
) -> list[date]:
    """Process the archived dates that are new or were overwritten since they were processed."""
    return refresh(archive.register(roster), lookup_df, outputs)


def compare_histories(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the updated party history with a ``row_state`` of added, changed or same."""
    join_keys = [TOTALS_DATE, PARTY]
    values = struct(*COMPARISON_COLUMNS)
    row_state = (
        when(col("earlier").isNull(), "added")
        .when(values.eqNullSafe(col("earlier")), "same")
        .otherwise("changed")
    )
    joined_df = after_df.join(
        before_df.select(*join_keys, values.alias("earlier")), join_keys, "left"
    )
    return joined_df.select(
        *join_keys, *COMPARISON_COLUMNS, row_state.alias("row_state")
    )


def query_parse_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted downloads into one dated table of strings, quarantining malformed lines."""
    deliveries = Deliveries.load(spark, data_dir)
    Archive(spark, new_scratch_folder(spark)).unusable.replace(
        deliveries.malformed_lines()
    )
    return deliveries.rows()


def query_archive_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive, ingest the downloads, and return row and donor counts per date."""
    archive = Archive(spark, new_scratch_folder(spark))
    archive.add_snapshots(read_table(spark, data_dir, "contributions"))
    archive.file_downloads(Deliveries.load(spark, data_dir))
    return archive.contents()


def query_refresh_after_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job before and after ingesting the downloads, and diff the party history."""
    outputs = Outputs(spark, new_scratch_folder(spark))
    archive = Archive(spark, new_scratch_folder(spark))
    roster = read_roster(spark, data_dir)
    lookup_df = load_lookup(spark, data_dir)
    archive.add_snapshots(read_table(spark, data_dir, "contributions"))
    refresh_from_archive(archive, roster, lookup_df, outputs)
    before_df = outputs.party_history.read()

    archive.file_downloads(Deliveries.load(spark, data_dir))
    refresh_from_archive(archive, roster, lookup_df, outputs)
    return compare_histories(before_df, outputs.party_history.read())
