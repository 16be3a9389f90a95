"""Entity resolution for donor name variants that exact matching counts as different donors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, sha1, stack, when

from obole.columns import DONOR_KEY, NAME, OPEN_YEAR, PARTY_NO, POSTAL, YEAR
from obole.functions.parsing import normalise_name
from obole.operators.components import connected_components
from obole.operators.joins import lookup_join
from obole.operators.similarity import find_similar_pairs
from obole.plans.multi_party import distinct_donors
from obole.plans.register import Register
from obole.session import materialize

MAX_EDIT_DISTANCE = 2


def _get_complete_donors(snapshot: Register) -> DataFrame:
    donors = distinct_donors(snapshot).dropna()
    return materialize(donors.withColumn("folded", normalise_name(col(NAME))))


def find_name_variant_pairs(
    snapshot: Register, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Find name pairs that share a postal code and are within edit distance ``max_edits``.

    Case and surrounding whitespace are ignored.
    """
    pairs = find_similar_pairs(
        _get_complete_donors(snapshot), POSTAL, NAME, col("folded"), max_edits
    )
    return pairs.withColumnsRenamed({"first": "name_a", "second": "name_b"})


def cluster_identities(
    snapshot: Register, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return each donor with the canonical name and size of their cluster of name variants.

    Clusters are connected components, and the canonical name is the lexicographically smallest.
    Names that differ only in case or surrounding whitespace share a node, so they are never paired.
    Node IDs are hashes, which keeps the edges small regardless of name length.
    """
    donors = _get_complete_donors(snapshot).withColumn("node", sha1("folded"))
    nodes = donors.select(POSTAL, "node", "folded").distinct()
    edges = find_similar_pairs(nodes, POSTAL, "node", col("folded"), max_edits)
    components = connected_components(edges, POSTAL, ("first", "second"))
    labelled = donors.join(components, [POSTAL, "node"], "left")
    members = materialize(
        labelled.select(*DONOR_KEY, coalesce("component", "node").alias("chain"))
    )
    variant_clusters = (
        members.groupBy(POSTAL, "chain")
        .agg(F.min(NAME).alias("smallest"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return lookup_join(members, variant_clusters, [POSTAL, "chain"]).select(
        *DONOR_KEY,
        coalesce("smallest", NAME).alias("identity_name"),
        coalesce("size", lit(1)).alias("n_variants"),
    )


def count_linked_donors(
    snapshot: Register, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Count each party's new donors and incoming switchers, before and after entity resolution."""
    clusters = cluster_identities(snapshot, max_edits)
    donor_mapping = clusters.filter(col("identity_name") != col(NAME)).select(
        *DONOR_KEY,
        col("identity_name").alias("linked_name"),
        col(POSTAL).alias("linked_code"),
    )
    return count_after_linking(snapshot, donor_mapping)


def count_after_linking(snapshot: Register, donor_mapping: DataFrame) -> DataFrame:
    """Compute each party's open-year counts, both as published and with ``donor_mapping`` applied.

    ``donor_mapping`` maps a subset of donors to a ``linked_name`` and ``linked_code``. Contributions
    are pre-aggregated by donor and party before the join, so no donor is a hot key.
    """
    years_back = col(OPEN_YEAR) - col(YEAR)
    donor_counts = snapshot.gifts_with_open_year.groupBy(*DONOR_KEY, PARTY_NO).agg(
        count_if(years_back == 0).alias("now"),
        count_if(years_back == 1).alias("last_year"),
        count_if(years_back > 0).alias("earlier"),
    )
    resolved_name = coalesce("linked_name", NAME)
    resolved_code = coalesce("linked_code", POSTAL)
    stacked_keys = stack(
        lit(2), lit(False), NAME, POSTAL, lit(True), resolved_name, resolved_code
    )
    open_year_count = col("now")
    is_linked = col("linked")
    donor_window = Window.partitionBy(is_linked, *DONOR_KEY)
    is_new = col("earlier") == 0
    switched_in = (
        (F.sum("now").over(donor_window) == 1)
        & (F.sum("last_year").over(donor_window) == 1)
        & (col("last_year") == 0)
    )

    def count_open_year_rows(condition: Column) -> Column:
        return F.sum(when(condition, open_year_count).otherwise(0))

    return (
        donor_counts.join(donor_mapping, list(DONOR_KEY), "left")
        .select(
            stacked_keys.alias("linked", *DONOR_KEY),
            PARTY_NO,
            "now",
            "last_year",
            "earlier",
        )
        .groupBy(is_linked, *DONOR_KEY, PARTY_NO)
        .agg(
            *[
                F.sum(count_col).alias(count_col)
                for count_col in ("now", "last_year", "earlier")
            ]
        )
        .filter(open_year_count + col("last_year") > 0)
        .withColumn("switched_in", switched_in)
        .filter(open_year_count > 0)
        .groupBy(snapshot.roster.name())
        .agg(
            count_open_year_rows(~is_linked).alias("donateurs"),
            count_open_year_rows(~is_linked & is_new).alias("nouveaux_donateurs"),
            count_open_year_rows(is_linked & is_new).alias("linked_new"),
            count_open_year_rows(~is_linked & col("switched_in")).alias("arrivees"),
            count_open_year_rows(is_linked & col("switched_in")).alias(
                "linked_arrivals"
            ),
        )
    )


def query_name_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name pairs that share a postal code and likely refer to the same donor."""
    return find_name_variant_pairs(Register.load(spark, data_dir).latest())


def query_donor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name variants clustered into donor identities, each with a canonical name."""
    return cluster_identities(Register.load(spark, data_dir).latest())


def query_linked_donor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new donor and switcher counts before and after entity resolution."""
    return count_linked_donors(Register.load(spark, data_dir).latest())
