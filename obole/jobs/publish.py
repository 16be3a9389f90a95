"""Keep the public CSV folder up to date: four files per date and three full histories.

Progress is inferred from the folder's contents, so the job can take over from a legacy pipeline.
"""

import hashlib
import logging
from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from obole.columns import TOTAL
from obole.jobs.nightly import batch_dates
from obole.jobs.outputs import HISTORIES, History
from obole.jobs.published import METRIC_TYPE
from obole.layouts import DATED_OUTPUTS, published_name
from obole.plans.published_files import PublishedFiles
from obole.plans.register import Register
from obole.plans.tallies import build_dated_outputs
from obole.session import run_concurrently
from obole.sources.csv_files import list_csv_files, read_csv_by_name
from obole.sources.extract_files import parse_dated_names
from obole.sources.public_folder import PublicFolder
from obole.sources.text_lines import FILE

log = logging.getLogger(__name__)


class Publication:
    """Manages the public folder at ``location``, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = PublicFolder(spark, location)
        self._last_read: tuple[str, PublishedFiles] | None = None

    def finished_dates(self) -> set[date]:
        """Return the dates that have all four files."""
        return set.intersection(*map(set, self._dated_files().values()))

    def update(self, register: Register, lookup: DataFrame) -> list[date]:
        """Write all four files for each snapshot that is missing any, and return those dates.

        The histories are then rebuilt from the valid rows of all dated files, including dates
        without an extract, unless no dated file has changed since the last build.
        """
        snapshots = register.without(self.finished_dates()).prepared()
        pending = sorted(snapshots.versions)
        for dates in batch_dates(pending):
            log.info(
                "publishing %d nights from %s to %s", len(dates), dates[0], dates[-1]
            )
            self.folder.write_dated(
                build_dated_outputs(snapshots.on(dates), lookup), dates
            )

        fingerprint = self._state()
        if stale := [
            spec for spec in HISTORIES if not self._is_current(spec, fingerprint)
        ]:
            files = self._read(fingerprint)
            writes = [
                partial(self._rebuild, spec, files.rows(spec.source), fingerprint)
                for spec in stale
            ]
            run_concurrently(self.spark, *writes)
        return pending

    def figures(self, written_dates: list[date]) -> DataFrame:
        """Read back each dated file and history, and return its row count and totals."""
        written = {
            published_name(day, name) for day in written_dates for name in DATED_OUTPUTS
        }
        written |= {spec.published_name for spec in HISTORIES}
        names = sorted(
            written.union(*(files.values() for files in self._dated_files().values()))
        )

        dfs = [self._read(self._state()).good_rows]
        for spec in HISTORIES:
            part_files = list_csv_files(self.spark, self._history_folder(spec).location)
            history_df = read_csv_by_name(
                self.spark, part_files, StructType.fromDDL(spec.schema)
            )
            dfs.append(history_df.withColumn(FILE, lit(spec.published_name)))
        # Add a placeholder row per file so that empty files are reported with zeros.
        files_df = self.spark.createDataFrame(pa.table({FILE: names}))
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs, files_df
        )

        def sum_or_zero(name: str) -> Column:
            return coalesce(F.sum(name), lit(0)).cast(METRIC_TYPE)

        count_col = coalesce("donateurs", "n", "transfuges_entrants")
        sum_cols = {
            "amount": TOTAL,
            "day_changes": "diff_hier",
            "week_changes": "diff_semaine",
        }
        return union_df.groupBy(
            FILE, col(FILE).isin(sorted(written)).alias("written")
        ).agg(
            count(count_col).alias("n_rows"),
            coalesce(F.sum(count_col), lit(0)).alias("n_counted"),
            *[sum_or_zero(column).alias(name) for name, column in sum_cols.items()],
        )

    def _dated_files(self) -> dict[str, dict[date, str]]:
        names = self.folder.files.names()
        return {
            output: parse_dated_names(names, f"_{output}.csv")
            for output in DATED_OUTPUTS
        }

    def _state(self) -> str:
        """Return a fingerprint that changes when a dated file is added, removed or rewritten."""
        stamps = self.folder.files.stamps()
        names = [
            parse_dated_names(stamps, f"_{output}.csv").values()
            for output in DATED_OUTPUTS
        ]
        listing = sorted((name, stamps[name]) for files in names for name in files)
        return hashlib.sha256(repr(listing).encode()).hexdigest()

    def _read(self, fingerprint: str) -> PublishedFiles:
        if self._last_read is None or self._last_read[0] != fingerprint:
            self._last_read = fingerprint, PublishedFiles.in_folder(
                self.spark, self.folder.location
            )
        return self._last_read[1]

    def _history_folder(self, spec: History) -> PublicFolder:
        return PublicFolder(self.spark, f"{self.folder.location}/{spec.published_name}")

    def _is_current(self, spec: History, fingerprint: str) -> bool:
        is_single_file = self.folder.files.is_file(spec.published_name)
        return not is_single_file and self._history_folder(spec).has_parts(
            built_from=fingerprint
        )

    def _rebuild(self, spec: History, source_df: DataFrame, fingerprint: str) -> None:
        if self.folder.files.is_file(spec.published_name):
            self.folder.retire([spec.published_name])
        self._history_folder(spec).write_parts(
            spec.build(source_df), built_from=fingerprint
        )
