"""Manifest-backed tables with atomic overwrites.

Spark writes each result to a new folder, which is then committed to a small manifest. A job that
fails at any point leaves the previous version readable, and no job deletes a file. ``superseded``
lists the folders that are no longer referenced, so that the storage owner can clean them up.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from obole.session import limit_split_size
from obole.sources.csv_files import (
    list_csv_files,
    csv_writer,
    empty_dataframe,
    read_csv_by_name,
)
from obole.sources.filesystem import Folder

MANIFEST_FOLDER = "_manifest"
WRITE_PREFIX = "write="
# Spark and other readers ignore folders whose names start with an underscore.
RETIRED_FOLDER = "_retired"
STAGING_FOLDER = "_staging"


def generate_timestamped_name() -> str:
    """Return a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class Manifest:
    """A small JSON document, versioned as numbered files. The latest valid version is current.

    Concurrent writers are not supported, and earlier versions must not be removed.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._folder = Folder(spark, f"{location}/{MANIFEST_FOLDER}")

    def read(self) -> dict:
        for version in reversed(range(self._length())):
            # A file truncated by an interrupted job was never committed.
            with suppress(json.JSONDecodeError):
                return json.loads(self._folder.read(self._name(version)))
        return {}

    def update(self, **changes) -> None:
        self._folder.create(
            self._name(self._length()), json.dumps(self.read() | changes).encode()
        )

    def _length(self) -> int:
        """Count the versions by binary search, since a stream adds one with every micro-batch."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(self._name(version))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        if upper_bound == 0 and self._folder.names():
            # Continuing would treat the table as empty and all its data as unreferenced.
            raise FileNotFoundError(
                f"the first manifest file of {self._location} is missing"
            )
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"


def _current_folders(manifest: Manifest) -> set[str]:
    content = manifest.read()
    return {content.get("folder"), *content.get("partitions", {}).values()} - {None}


class Parquet:
    """The internal storage format. Supports partition pruning."""

    @staticmethod
    def write(rows: DataFrame, folder: str, partition_by: list[str]) -> None:
        rows.write.partitionBy(partition_by).parquet(folder)

    @staticmethod
    def read(
        spark: SparkSession, schema: StructType, base: str, folders: list[str]
    ) -> DataFrame:
        reader = spark.read.schema(schema).option("basePath", base)
        return reader.parquet(*folders).select(*schema.names)


class CsvFormat:
    """The published format. Each file includes the partition columns, so it is self-contained."""

    @staticmethod
    def write(rows: DataFrame, folder: str, partition_by: list[str]) -> None:
        partition_cols = {f"for_{column}": col(column) for column in partition_by}
        csv_writer(rows.withColumns(partition_cols)).partitionBy(
            list(partition_cols)
        ).save(folder)

    @staticmethod
    def read(
        spark: SparkSession, schema: StructType, base: str, folders: list[str]
    ) -> DataFrame:
        files = [file for folder in folders for file in list_csv_files(spark, folder)]
        return read_csv_by_name(spark, files, schema)


class _BaseTable:
    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        file_format: type[Parquet | CsvFormat] = Parquet,
    ):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.manifest = Manifest(spark, location)

    def retire_superseded(self) -> None:
        """Move superseded data to ``_retired``, so that a direct read of the folder ignores it.

        Nothing is deleted, but DataFrames read before the last commit are invalidated.
        """
        folder = Folder(self.spark, self.location)
        for name in _find_unreferenced_writes(self.spark, self.location):
            folder.move(name, f"{RETIRED_FOLDER}/{generate_timestamped_name()}")

    def _write(self, rows: DataFrame, partition_by: list[str]) -> str:
        """Cast ``rows`` to the table schema, write them to a new folder, and return its name."""
        name = WRITE_PREFIX + generate_timestamped_name()
        typed_df = rows.selectExpr(
            *[
                f"cast(`{f.name}` as {f.dataType.simpleString()}) `{f.name}`"
                for f in self.schema
            ]
        )
        self.file_format.write(typed_df, f"{self.location}/{name}", partition_by)
        return name

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return empty_dataframe(self.spark, self.schema)
        folders = [f"{self.location}/{name}" for name in names]
        return self.file_format.read(self.spark, self.schema, self.location, folders)


class StoredTable(_BaseTable):
    """An unpartitioned table that is overwritten in full."""

    def replace(self, rows: DataFrame, **metadata) -> None:
        """Overwrite the table with ``rows``, recording ``metadata`` in the same manifest commit."""
        self.manifest.update(folder=self._write(rows, []), **metadata)

    def read(self) -> DataFrame:
        """Read the current version, isolated from later overwrites. Empty if never written."""
        return self._read(sorted(_current_folders(self.manifest)))

    def current_folder(self) -> str:
        """Return the path of the current version, for readers outside this library."""
        return f"{self.location}/{self.manifest.read()['folder']}"


class PartitionedTable(_BaseTable):
    """A table partitioned by a date or integer column, with per-partition overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition_column: str,
        file_format: type[Parquet | CsvFormat] = Parquet,
    ):
        super().__init__(spark, location, schema, file_format)
        self.column = partition_column

    def partitions(self) -> dict[str, str | None]:
        """Map each partition value, as a string, to its folder, or to None if it is empty."""
        return self.manifest.read().get("partitions", {})

    def filled_partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as sorted strings."""
        return sorted(value for value, folder in self.partitions().items() if folder)

    def replace(self, rows: DataFrame, values: Iterable = (), **metadata) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others in ``values``."""
        # Each task sorts all its rows by partition before it starts writing.
        with limit_split_size(rows.sparkSession):
            name = self._write(rows, [self.column])
        written = {
            child.partition("=")[2]: f"{name}/{child}"
            for child in Folder(self.spark, f"{self.location}/{name}").names()
            if "=" in child
        }
        truncated = dict.fromkeys(map(str, values))
        self.manifest.update(
            partitions=self.partitions() | truncated | written, **metadata
        )

    def empty(self, values: Iterable) -> None:
        """Truncate the partitions in ``values`` without rewriting any others."""
        self.manifest.update(
            partitions=self.partitions() | dict.fromkeys(map(str, values))
        )

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read the current version of the table, or only the partitions in ``values``."""
        folders = self.partitions()
        selected = folders if values is None else set(map(str, values))
        return self._read(
            [folders[value] for value in sorted(selected) if folders.get(value)]
        )


def store(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows``, and read it back."""
    table = StoredTable(rows.sparkSession, location, rows.schema)
    table.replace(rows)
    return table.read()


def superseded(spark: SparkSession, location: str) -> list[str]:
    """List the data folders no longer referenced by any table at or below ``location``.

    In-progress writes are also listed, so call this only while no job is running.
    """
    folder = Folder(spark, location)
    names = [name for name in folder.names() if not folder.is_file(name)]
    unreferenced = (
        _find_unreferenced_writes(spark, location) if MANIFEST_FOLDER in names else []
    )
    unreferenced += [name for name in names if name in (RETIRED_FOLDER, STAGING_FOLDER)]
    subfolders = [name for name in names if not name.startswith((WRITE_PREFIX, "_"))]
    nested_paths = [
        path for name in subfolders for path in superseded(spark, f"{location}/{name}")
    ]
    return [f"{location}/{name}" for name in unreferenced] + nested_paths


def _find_unreferenced_writes(spark: SparkSession, location: str) -> list[str]:
    current = _current_folders(Manifest(spark, location))
    unreferenced = []
    for name in Folder(spark, location).names():
        if name.startswith(WRITE_PREFIX) and name not in current:
            children = Folder(spark, f"{location}/{name}").names()
            partitions = {f"{name}/{child}" for child in children if "=" in child}
            unreferenced += (
                sorted(partitions - current) if partitions & current else [name]
            )
    return unreferenced
