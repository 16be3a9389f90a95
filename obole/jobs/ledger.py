"""A persisted ledger with one up-to-date row for every entry that has appeared in the register."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by

from obole.columns import DATE, DONOR_KEY, PARTY, YEAR
from obole.plans.changes import aggregate_states
from obole.plans.register import Register
from obole.session import new_scratch_folder
from obole.sources.stored import StoredTable

LEDGER_SCHEMA = """
    nom_prenom string, code_postal string, annee_financiere int, entite_politique string,
    first_seen date, last_seen date, n_snapshots bigint, first_amount decimal(28,2),
    n_rows bigint, amount decimal(28,2), is_current boolean"""


def merge_into_ledger(
    register: Register, ledger_dir: str, redo: Iterable[date] = ()
) -> DataFrame:
    """Upsert new snapshots, which may arrive in any order, and return the updated ledger.

    The ledger and its snapshot versions are committed atomically, so a failed merge leaves the
    previous ledger readable and no date is counted twice. A merged date cannot be rolled back,
    so the ledger is fully rebuilt if one has since changed or is listed in ``redo``.
    """
    ledger = StoredTable(register.raw.sparkSession, ledger_dir, LEDGER_SCHEMA)
    metadata = ledger.manifest.read()
    existing_df = ledger.read().drop("is_current")
    versions = metadata.get("versions", {})
    merged = {
        date.fromisoformat(day): versions.get(day) for day in metadata.get("dates", [])
    }
    if corrected_dates := register.changed_since(merged) | (merged.keys() & set(redo)):
        if missing_dates := sorted(map(str, merged.keys() - register.versions.keys())):
            raise ValueError(
                f"a correction needs all merged snapshots again, also {missing_dates}"
            )
        merged, existing_df = {}, existing_df.limit(0)

    pending = {
        day: register.versions[day] for day in register.dates if day not in merged
    }
    if pending or corrected_dates:
        merged = dict(sorted((merged | pending).items()))
        df = _aggregate_ledger_rows(
            existing_df.unionByName(_to_ledger_rows(register.on(pending)))
        )
        ledger.replace(
            df.withColumn("is_current", col("last_seen") == max(merged, default=None)),
            dates=list(map(str, merged)),
            versions={str(day): version for day, version in merged.items() if version},
        )
    return ledger.read()


def _to_ledger_rows(snapshots: Register) -> DataFrame:
    """Convert snapshots to the ledger schema, with one row per entry and snapshot."""
    return aggregate_states(snapshots.gifts).select(
        *DONOR_KEY,
        YEAR,
        snapshots.roster.name(),
        col(DATE).alias("first_seen"),
        col(DATE).alias("last_seen"),
        lit(1).alias("n_snapshots"),
        col("amount").alias("first_amount"),
        "n_rows",
        "amount",
    )


def _aggregate_ledger_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*DONOR_KEY, YEAR, PARTY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_snapshots").alias("n_snapshots"),
        min_by("first_amount", "first_seen").alias("first_amount"),
        max_by("n_rows", "last_seen").alias("n_rows"),
        max_by("amount", "last_seen").alias("amount"),
    )


def query_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger from the earlier snapshots, upsert the latest, and return the result."""
    register = Register.load(spark, data_dir)
    ledger_dir = new_scratch_folder(spark)
    merge_into_ledger(register.on(register.dates[:-1]), ledger_dir)
    return merge_into_ledger(register, ledger_dir)
