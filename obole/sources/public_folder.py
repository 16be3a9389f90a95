"""A folder of CSV files with stable names, for consumers outside this library.

Spark writes to ``_staging``, and completed files are then renamed into place. The files they
replace are first moved to ``_retired``, so a reader never sees two versions and nothing is deleted.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from obole.layouts import DATED_OUTPUTS, published_name
from obole.session import run_concurrently
from obole.sources.csv_files import csv_writer
from obole.sources.filesystem import Folder
from obole.sources.stored import (
    RETIRED_FOLDER,
    STAGING_FOLDER,
    Manifest,
    generate_timestamped_name,
)

WRITERS = 8


class PublicFolder:
    """Publishes CSV files to a folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.files = Folder(spark, location)
        self.manifest = Manifest(spark, location)

    def write_parts(self, df: DataFrame, **metadata) -> None:
        """Replace the previous part files with ``df``, preserving row order across and within files.

        ``metadata`` is committed to the manifest once all parts are in place. Other files are kept.
        """
        staging_dir = f"{STAGING_FOLDER}/{generate_timestamped_name()}"
        csv_writer(df).save(f"{self.location}/{staging_dir}")
        old_parts = self.manifest.read().get("parts", [])
        parts = self._parts_in(staging_dir)
        self.retire(old_parts)
        self.manifest.update(parts=parts, **dict.fromkeys(metadata))
        for part in parts:
            self.files.move(f"{staging_dir}/{part}", part)
        if metadata:
            self.manifest.update(**metadata)

    def has_parts(self, **metadata) -> bool:
        """Return whether ``write_parts`` completed with this metadata and its part files exist."""
        manifest = self.manifest.read()
        metadata_matches = "parts" in manifest and metadata.items() <= manifest.items()
        return metadata_matches and all(map(self.files.has, manifest["parts"]))

    def write_dated(
        self, outputs: Mapping[str, DataFrame], dates: Sequence[date]
    ) -> None:
        """Write one file per output for each of ``dates``. Empty outputs get a header-only file.

        All old files for a date are retired before any new one is published. After an interruption,
        a date may therefore be missing files, but never mixes files from different runs.
        """
        staging_dir = f"{STAGING_FOLDER}/{generate_timestamped_name()}"
        writes = [
            partial(self._stage_dated, staging_dir, *item, dates)
            for item in outputs.items()
        ]
        staged_paths = dict(zip(outputs, run_concurrently(self.spark, *writes)))
        for day in dates:
            self.retire(published_name(day, name) for name in outputs)
            for name in outputs:
                self.files.move(staged_paths[name][day], published_name(day, name))

    def retire(self, names: Iterable[str]) -> None:
        """Move the named files to ``_retired``, skipping any that do not exist."""
        retired_dir = f"{RETIRED_FOLDER}/{generate_timestamped_name()}"
        for name in filter(self.files.has, names):
            self.files.move(name, f"{retired_dir}/{name}")

    def _stage_dated(
        self, staging_dir: str, name: str, df: DataFrame, dates: Sequence[date]
    ) -> dict[date, str]:
        output = DATED_OUTPUTS[name]
        by_date_df = df.select(
            *output.columns, col(output.date).alias("night")
        ).repartitionById(WRITERS, unix_date("night"))
        writer = csv_writer(by_date_df, records_per_file=0).partitionBy("night")
        writer.save(f"{self.location}/{staging_dir}/{name}")

        def get_or_create_file(folder: str) -> str:
            if parts := self._parts_in(folder):
                (part,) = parts
                return f"{folder}/{part}"
            self.files.create(
                f"{folder}/header.csv", ",".join(output.columns).encode() + b"\n"
            )
            return f"{folder}/header.csv"

        return {
            day: get_or_create_file(f"{staging_dir}/{name}/night={day}")
            for day in dates
        }

    def _parts_in(self, folder: str) -> list[str]:
        names = Folder(self.spark, f"{self.location}/{folder}").names()
        return [name for name in names if name.endswith(".csv")]
