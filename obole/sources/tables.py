"""The input tables and their declared schemas.

A table is a Parquet file or folder named ``<table>.parquet``. If a job such as extract ingestion
has written a stored table under ``<table>``, that table takes precedence.
"""

import re
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obole.columns import DATE
from obole.functions.parsing import DATE_PATTERN
from obole.roster import Roster
from obole.sources.filesystem import Folder
from obole.sources.stored import MANIFEST_FOLDER, Manifest, StoredTable

_SNAPSHOT_SCHEMA = """
    snapshot_date date, nom_prenom string, code_postal string, annee_financiere string,
    entite_politique string, type_dentite_politique string, montant_total string"""
SCHEMAS = {
    "contributions": _SNAPSHOT_SCHEMA,
    "monthly_contributions": _SNAPSHOT_SCHEMA,
    "postal_districts": """
        line_no bigint, co_postl string, co_circ string, nm_circ string, nm_mun string,
        nm_ra string""",
    "parties": "entite_politique string, party_code string",
    "party_aliases": "alias_name string, entite_politique string",
    "downloads": """
        download_id bigint, file_name string, fetched_at timestamp_ntz, http_status int,
        header_line binary""",
    "download_lines": "download_id bigint, line_no bigint, line_bytes binary",
    "output_files": "file_name string, modified_at timestamp_ntz",
    "published_lines": "line_no bigint, file_name string, line_text string",
    "posts": "id_str string, created_at timestamp_ntz, full_text string",
}
EMPTY = "empty"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema, avoiding a schema inference job."""
    if Folder(spark, f"{data_dir}/{name}").has(MANIFEST_FOLDER):
        return StoredTable(spark, f"{data_dir}/{name}", SCHEMAS[name]).read()
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_partition_versions(
    spark: SparkSession, data_dir: str
) -> dict[date, str | None] | None:
    """Return the version of each ``contributions`` date partition, if known from metadata alone.

    A version is a string that changes whenever the partition is overwritten. It is None for an
    archive's initial partitions and for a plain Parquet table, and ``EMPTY`` for empty partitions.
    """
    manifest = Manifest(spark, f"{data_dir}/contributions").read()
    if "partitions" in manifest:
        original_folders = set(manifest.get("originals", ()))
        return {
            date.fromisoformat(day): (
                None if folder in original_folders else folder or EMPTY
            )
            for day, folder in manifest["partitions"].items()
        }
    names = (
        [] if manifest else Folder(spark, f"{data_dir}/contributions.parquet").names()
    )
    matches = [re.fullmatch(f"{DATE}=({DATE_PATTERN})", name) for name in names]
    return {date.fromisoformat(match[1]): None for match in matches if match} or None


def store_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Overwrite the input table ``name`` with ``df``."""
    StoredTable(df.sparkSession, f"{data_dir}/{name}", SCHEMAS[name]).replace(df)


def read_roster(spark: SparkSession, data_dir: str) -> Roster:
    """Load the tracked parties from the two configuration tables."""
    return Roster.from_tables(
        read_table(spark, data_dir, "parties"),
        read_table(spark, data_dir, "party_aliases"),
    )


def store_roster(spark: SparkSession, roster: Roster, data_dir: str) -> None:
    """Write ``roster`` as the two configuration tables."""
    for name, mapping in (("parties", roster.codes), ("party_aliases", roster.aliases)):
        columns = [
            pa.array(list(values), pa.string())
            for values in (mapping, mapping.values())
        ]
        df = spark.createDataFrame(
            pa.table(columns, StructType.fromDDL(SCHEMAS[name]).names)
        )
        store_table(df.coalesce(1), data_dir, name)
