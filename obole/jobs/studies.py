"""Analysis jobs that persist their result tables for later use."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from obole.plans import estimates, multi_party, quality
from obole.plans.changes import build_contribution_versions
from obole.plans.register import Register
from obole.session import fine_tasks, materialize, run_concurrently, new_scratch_folder
from obole.sources.stored import store


def analyse_multi_party(
    register: Register,
    output_dir: str,
    min_amount: int = multi_party.MIN_AMOUNT,
    min_parties: int = multi_party.MIN_PARTIES,
) -> DataFrame:
    """Write six analysis tables for the latest snapshot and return the top party combinations."""
    snapshot = register.latest()
    donor_years = multi_party.MultiPartyYears.find(snapshot, min_amount, min_parties)
    qualifying = multi_party.MultiPartyYears(
        materialize(donor_years.rows), register.roster
    )
    tables = {
        "rows_per_year": multi_party.rows_per_year(snapshot),
        "distinct_donors": multi_party.distinct_donors(snapshot),
        "multi_party_years": qualifying.years(),
        "multi_party_donors": qualifying.donors(),
        "multi_party_amounts": qualifying.amounts(),
        "party_combinations": qualifying.labels(),
    }
    writes = [partial(store, df, f"{output_dir}/{name}") for name, df in tables.items()]
    run_concurrently(register.raw.sparkSession, *writes)
    return qualifying.top_combinations()


def audit_defects(register: Register, output_dir: str) -> DataFrame:
    """Quarantine the rows that cleaning drops or leaves incomplete, and return their counts."""
    return quality.count_defects(
        store(quality.find_defective_rows(register), f"{output_dir}/defects")
    )


def write_versioned_table(register: Register, output_dir: str) -> DataFrame:
    """Write the snapshot archive as a versioned table and return it."""
    # Use smaller tasks: the aggregation and then the sort hold every state of every snapshot.
    with fine_tasks(register.raw):
        return store(build_contribution_versions(register), f"{output_dir}/versions")


def estimate_reach(register: Register, output_dir: str) -> DataFrame:
    """Write a donor sketch per party and year, then estimate distinct donors per year range."""
    sketches = store(estimates.donor_sketches(register), f"{output_dir}/donor_sketches")
    return estimates.estimate_donor_reach(sketches)


def query_multi_party_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse multi-party donors and return the first 100 counts by year and party combination."""
    return analyse_multi_party(
        Register.load(spark, data_dir), new_scratch_folder(spark)
    )


def query_contribution_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops or leaves incomplete, by reason and value."""
    return audit_defects(Register.load(spark, data_dir), new_scratch_folder(spark))


def query_contribution_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshots into a versioned table for point-in-time queries of the register."""
    return write_versioned_table(
        Register.load(spark, data_dir), new_scratch_folder(spark)
    )


def query_approx_donor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each party's distinct donors over any range of years, from stored sketches."""
    return estimate_reach(Register.load(spark, data_dir), new_scratch_folder(spark))
