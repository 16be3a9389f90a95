"""Donors who switch party between consecutive fiscal years, and the resulting flows.

A switcher has exactly one row in each of the two years, for different parties. The check counts
rows rather than distinct parties, so even a duplicate row excludes a donor.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, when

from obole.columns import (
    DATE,
    DISTRICT_KEY,
    DONOR_KEY,
    FLOWS_DATE,
    OPEN_YEAR,
    ORIGIN,
    PARTY,
    PARTY_CODE,
    PARTY_NO,
    POSTAL,
    YEAR,
)
from obole.functions.arithmetic import single_value_or_null
from obole.operators.flows import (
    aggregate_node_flows,
    build_flow_matrix,
    with_total_row,
)
from obole.operators.ordering import rank_small_table
from obole.operators.series import filter_latest
from obole.plans.geography import load_lookup, with_district
from obole.plans.register import Register
from obole.roster import Roster


def switchers(register: Register) -> DataFrame:
    """Return the donors who switched party between the previous and open years, per snapshot."""
    years_back = col(OPEN_YEAR) - col(YEAR)
    party_columns = [
        register.roster.name("now"),
        register.roster.name("before").alias(ORIGIN),
    ]
    return (
        register.gifts_with_open_year.filter(years_back <= 1)
        .groupBy(DATE, OPEN_YEAR, *DONOR_KEY)
        .agg(
            single_value_or_null(when(years_back == 0, col(PARTY_NO))).alias("now"),
            single_value_or_null(when(years_back == 1, col(PARTY_NO))).alias("before"),
        )
        .filter(col("now") != col("before"))
        .select(DATE, *DONOR_KEY, col(OPEN_YEAR).alias(YEAR), *party_columns)
    )


def switch_flows(register: Register) -> DataFrame:
    """Count switchers per snapshot, destination party and origin party."""
    return (
        switchers(register)
        .groupBy(PARTY, ORIGIN, col(DATE).alias(FLOWS_DATE))
        .agg(count("*").alias("n"))
        .select(PARTY, ORIGIN, "n", FLOWS_DATE)
    )


def switch_summary(flows: DataFrame) -> DataFrame:
    """Sum inflow and outflow per party and date. Parties with neither are omitted."""
    return aggregate_node_flows(flows, [FLOWS_DATE], ORIGIN, PARTY, "n").select(
        col("node").alias(PARTY),
        col("inflow").alias("transfuges_entrants"),
        col("outflow").alias("transfuges_sortants"),
        FLOWS_DATE,
    )


def compute_net_flows(summary: DataFrame) -> DataFrame:
    """Return inflow, outflow and net flow as the report's ``arrivees``, ``departs``, ``solde``."""
    inflow = col("transfuges_entrants")
    outflow = col("transfuges_sortants")
    return summary.select(
        FLOWS_DATE,
        PARTY,
        inflow.alias("arrivees"),
        outflow.alias("departs"),
        (inflow - outflow).alias("solde"),
    )


def get_latest_net_flows(summary: DataFrame) -> DataFrame:
    """Return each party's net flow on the latest date that has switchers."""
    return compute_net_flows(filter_latest(summary, FLOWS_DATE)).drop(FLOWS_DATE)


def net_migration(summary: DataFrame, roster: Roster) -> DataFrame:
    """Rank parties by descending net flow on the latest date and append a total row."""
    net_flows = with_total_row(get_latest_net_flows(summary), PARTY)
    label = when(col("is_total"), "Total").otherwise(roster.code())
    ranked = rank_small_table(net_flows, ["is_total", desc("solde"), PARTY])
    return ranked.select(
        "row_no", label.alias(PARTY_CODE), "arrivees", "departs", "solde"
    )


def switch_matrix(flows: DataFrame, roster: Roster) -> DataFrame:
    """Pivot the latest flows to destination rows and a column for every origin, with totals."""
    origins = {
        code.lower(): [roster.names[number] for number in numbers]
        for code, numbers in roster.numbers_by_code.items()
    }
    matrix = build_flow_matrix(
        filter_latest(flows, FLOWS_DATE), PARTY, ORIGIN, "n", origins, "total_arrivees"
    )
    label = when(col("is_total"), "Total départs").otherwise(roster.code())
    labeled = with_total_row(matrix, PARTY).withColumn("destination", label)
    ranked = rank_small_table(labeled, ["is_total", "destination"])
    return ranked.select("destination", *origins, "total_arrivees")


def compute_district_net_migration(register: Register, lookup: DataFrame) -> DataFrame:
    """Compute inflow, outflow and net flow per snapshot, district and party."""
    postal_counts = switchers(register).groupBy(DATE, POSTAL, PARTY, ORIGIN).count()
    edges = with_district(postal_counts, lookup)
    return aggregate_node_flows(
        edges, [DATE, *DISTRICT_KEY], ORIGIN, PARTY, "count"
    ).select(
        DATE,
        *DISTRICT_KEY,
        col("node").alias(PARTY),
        col("inflow").alias("arrivees"),
        col("outflow").alias("departs"),
        (col("inflow") - col("outflow")).alias("solde"),
    )


def query_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donors who gave to one party last year and another this year, per snapshot."""
    return switchers(Register.load(spark, data_dir))


def query_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return switcher counts per snapshot, origin party and destination party."""
    return switch_flows(Register.load(spark, data_dir))


def query_switch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's inflow and outflow of switchers per snapshot."""
    return switch_summary(switch_flows(Register.load(spark, data_dir)))


def query_net_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parties by net donor flow in the latest snapshot that has switchers."""
    register = Register.load(spark, data_dir)
    return net_migration(
        switch_summary(register.newest_result(switch_flows)), register.roster
    )


def query_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix for the latest snapshot that has switchers."""
    register = Register.load(spark, data_dir)
    return switch_matrix(register.newest_result(switch_flows), register.roster)


def query_district_net_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's inflow, outflow and net flow of switchers per snapshot and district."""
    return compute_district_net_migration(
        Register.load(spark, data_dir), load_lookup(spark, data_dir)
    )
