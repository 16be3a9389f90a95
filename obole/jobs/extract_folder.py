"""Jobs that read from a folder of dated extract files and the postal code file."""

from collections.abc import Container, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from obole.jobs.archive import Archive
from obole.jobs.nightly import batch_dates, get_pending_dates
from obole.jobs.publish import Publication
from obole.operators.ordering import with_row_number
from obole.plans.geography import aggregate_district_activity, district_lookup
from obole.plans.register import Register
from obole.roster import Roster
from obole.session import materialize
from obole.sources.extract_files import (
    EXTRACT_SUFFIX,
    ExtractFiles,
    list_extracts,
    read_extracts,
    read_postal_file,
)
from obole.sources.stored import store
from obole.sources.tables import store_roster, store_table


@dataclass(frozen=True)
class ExtractFolder:
    """A folder of extracts named ``<date><suffix>``, with its postal code file and party roster."""

    spark: SparkSession
    folder: str
    postal_file: str
    roster: Roster
    suffix: str = EXTRACT_SUFFIX
    multiline: bool = False

    def activity(self) -> DataFrame:
        """Clean and enrich all extracts, and aggregate them by snapshot, party and district."""
        return aggregate_district_activity(
            Register(self._read().rows, self.roster), self._lookup()
        )

    def publish(self, publication: Publication) -> list[date]:
        """Update a public folder incrementally, reading only the extracts for missing dates."""
        available_extracts = list_extracts(self.spark, self.folder, self.suffix)
        extracts = self._read(available_extracts.keys() - publication.finished_dates())
        register = Register(extracts.rows, self.roster, dict.fromkeys(extracts.dates))
        return publication.update(register, self._lookup())

    def file_in(self, data_dir: str, redo: Iterable[date] = ()) -> list[date]:
        """Update the input tables in ``data_dir``, and return the dates ingested.

        Each extract is parsed once, unless its date is in ``redo``. A rejected file stays pending
        until a valid one replaces it. Malformed lines from all files are quarantined.
        """
        store_roster(self.spark, self.roster, data_dir)
        postal_df = materialize(self._numbered_postal_lines())
        store_table(postal_df, data_dir, "postal_districts")
        malformed_df = postal_df.select("line_no", "malformed_line").dropna()
        store(malformed_df, f"{data_dir}/quarantine/postal_lines")

        archive = Archive(self.spark, data_dir)
        ingested_dates = []
        available_extracts = list_extracts(self.spark, self.folder, self.suffix)
        for dates in batch_dates(
            get_pending_dates(available_extracts, archive.versions(), redo)
        ):
            extracts = self._read(dates)
            archive.file_extracts(extracts)
            ingested_dates += extracts.dates
        return ingested_dates

    def _read(self, dates: Container[date] | None = None) -> ExtractFiles:
        return read_extracts(
            self.spark, self.folder, self.suffix, self.multiline, dates
        )

    def _lookup(self) -> DataFrame:
        return district_lookup(
            read_postal_file(self.spark, self.postal_file, self.multiline)
        )

    def _numbered_postal_lines(self) -> DataFrame:
        postal_df = read_postal_file(self.spark, self.postal_file, self.multiline)
        numbered_df = with_row_number(
            postal_df, band=col("line_no.split"), order=["line_no"]
        )
        return numbered_df.withColumn("line_no", col("row_no"))
