"""Record linkage for donors who changed postal code and so appear as one lapsed and one new donor.

The only evidence of a move is the name and the timing: gifts stop at one address and start at
another, in the same year or later. Such a transition is a candidate if no other donor with that
name stops or starts in the same way at that time. Candidates come from each name's timeline, which
avoids pairwise comparison. Two addresses seen only in the same year cannot be ordered or linked.

Some candidates are still false matches. Movers mostly keep their party while unrelated donors agree
only by chance, so party agreement among similar candidates estimates their true match rate. That
rate and a candidate's own agreement give its confidence, as in Fellegi-Sunter record linkage.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    reverse,
    struct,
    try_divide,
    when,
    zip_with,
)

from obole.columns import DISTRICT_CODE, DONOR_KEY, NAME, ORIGIN, PARTY, POSTAL, YEAR
from obole.functions.parsing import normalise_postal_code
from obole.operators.joins import lookup_join
from obole.plans.geography import load_lookup
from obole.plans.identity import count_after_linking
from obole.plans.loyalty import compute_yearly_switch_flows
from obole.plans.register import Register
from obole.session import materialize, run_concurrently

MIN_CONFIDENCE = 0.5

# Candidates are pooled by address count and year gap, capped at these values.
POOLED_ADDRESSES = 4
POOLED_GAP = 3
# Priors for sparse data: the yearly loyalty rate, the true move rate,
# and their weight as a number of pseudo-observations.
PRIOR_LOYALTY = 0.85
PRIOR_TRUE_MOVE_RATE = 0.75
PRIOR_WEIGHT = 10
MAX_SHARE = 0.99


def detect_moves(
    snapshot: Register, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return one row per likely move, from ``old_code`` to ``new_code``.

    ``first_code`` is the donor's earliest address along a chain of moves. With the name, it
    identifies the person at every address. ``kind`` is ``retyped`` if the codes differ only in
    case, spaces or hyphens, and otherwise ``moved``.
    """
    candidates, (loyalty, chance_rate) = run_concurrently(
        snapshot.raw.sparkSession,
        lambda: materialize(_find_candidate_moves(_build_address_periods(snapshot))),
        lambda: _estimate_party_match_rates(snapshot),
    )
    is_retyped = normalise_postal_code(col("old_code")) == normalise_postal_code(
        col("new_code")
    )
    likely_moves = (
        _with_confidence(candidates, loyalty, chance_rate)
        .withColumn("kind", when(is_retyped, "retyped").otherwise("moved"))
        .withColumn("confidence", when(is_retyped, 1.0).otherwise(col("confidence")))
        .filter(col("confidence") >= min_confidence)
    )
    return _with_first_postal_code(likely_moves).select(
        NAME,
        "first_code",
        "old_code",
        "new_code",
        "last_year_before",
        "first_year_after",
        "kind",
        "same_party",
        "confidence",
    )


def _build_address_periods(snapshot: Register) -> DataFrame:
    """Return each donor's first and last year, overall and by party."""

    def build_boundary(agg_func: Callable[[Column], Column]) -> Column:
        years = snapshot.roster.per_party(agg_func, col(YEAR))
        return struct(agg_func(col(YEAR)).alias(YEAR), POSTAL, years.alias("by_party"))

    return (
        snapshot.gifts_with_year.dropna(subset=list(DONOR_KEY))
        .groupBy(*DONOR_KEY)
        .agg(
            build_boundary(F.min).alias("arrival"),
            build_boundary(F.max).alias("departure"),
        )
    )


def _find_candidate_moves(periods: DataFrame) -> DataFrame:
    """Pair each address period with the one that directly follows it for the same name.

    Within a year, periods are ordered as ``ending`` (began earlier), ``brief`` (that year only),
    then ``starting`` (continues later). A year with two periods of the same kind is skipped.
    """
    start = col("arrival")[YEAR]
    end = col("departure")[YEAR]
    kind = (
        when(start == end, "brief")
        .when(end == col(YEAR), "ending")
        .otherwise("starting")
    )
    period = struct("arrival", "departure").alias("stay")
    events = periods.withColumn(YEAR, explode(array_distinct(array(start, end))))

    def get_period(kind_name: str) -> Column:
        return F.max(when(col("kind") == kind_name, col("stay"))).alias(kind_name)

    kinds = ("ending", "brief", "starting")
    is_unambiguous = greatest(*[count_if(col("kind") == name) for name in kinds]) == 1
    has_no_successor = col("is_clear") & col("starting").isNull()
    unmatched_period = when(has_no_successor, coalesce("brief", "ending"))
    name_window = Window.partitionBy(
        NAME
    )  # One row per year, so common names cause no skew.
    previous_period = coalesce(
        "ending", lag(unmatched_period).over(name_window.orderBy(YEAR))
    )
    old = col("earlier.departure")
    new = get("in_turn", col("step") + 1)["arrival"]

    def spans_move(last_year: Column, first_year: Column) -> Column:
        return last_year.eqNullSafe(col("old")[YEAR]) & first_year.eqNullSafe(
            col("new")[YEAR]
        )

    same_party = array_contains(
        zip_with("old.by_party", "new.by_party", spans_move), True
    )
    return (
        events.select(NAME, YEAR, kind.alias("kind"), period)
        .groupBy(NAME, YEAR)
        .agg(
            *map(get_period, kinds),
            is_unambiguous.alias("is_clear"),
            count_if(col("kind") != "ending").alias("arrivals"),
        )
        .withColumn(
            "in_turn", array_compact(array(previous_period, "brief", "starting"))
        )
        .withColumn("addresses", F.sum("arrivals").over(name_window))
        .filter("is_clear")
        .select("*", posexplode("in_turn").alias("step", "earlier"))
        .withColumns({"old": old, "new": new})
        .dropna(subset=["new"])
        .select(
            NAME,
            "addresses",
            "step",
            col("old")[POSTAL].alias("old_code"),
            col("new")[POSTAL].alias("new_code"),
            col("old")[YEAR].alias("last_year_before"),
            col("new")[YEAR].alias("first_year_after"),
            same_party.alias("same_party"),
        )
    )


def _estimate_party_match_rates(snapshot: Register) -> tuple[float, float]:
    """Estimate the yearly party loyalty rate and the chance agreement rate of unrelated donors."""
    retained = when(col(ORIGIN) == col(PARTY), col("n")).otherwise(0)
    per_party = (
        compute_yearly_switch_flows(snapshot)
        .groupBy(PARTY)
        .agg(F.sum("n").cast("double").alias("n"), F.sum(retained).alias("stayed"))
    )
    overall = per_party.agg(F.sum("n"), F.sum("stayed"), F.sum(col("n") ** 2))
    total, n_retained, sum_of_squares = overall.first()
    if not total:
        return PRIOR_LOYALTY, 1 / max(len(snapshot.roster.names), 1)
    loyalty = (n_retained + PRIOR_LOYALTY * PRIOR_WEIGHT) / (total + PRIOR_WEIGHT)
    return loyalty, sum_of_squares / total**2


def _with_confidence(
    candidates: DataFrame, loyalty: float, chance_rate: float
) -> DataFrame:
    gap = col("first_year_after") - col("last_year_before")
    # Loyalty decays towards the chance rate each year. The lift is the remaining excess.
    decay_factor = (
        (loyalty - chance_rate) / (1 - chance_rate) if loyalty > chance_rate else 0.0
    )
    lift = (1 - chance_rate) * F.pow(lit(decay_factor), greatest(gap, lit(1)))
    pool_keys = [least("addresses", lit(POOLED_ADDRESSES)), least(gap, lit(POOLED_GAP))]
    pooled = candidates.withColumn("class", array(*pool_keys))
    excess_agreement = count_if("same_party") - chance_rate * count("*")
    rate = (excess_agreement + PRIOR_TRUE_MOVE_RATE * PRIOR_WEIGHT) / (
        F.sum(lift) + PRIOR_WEIGHT
    )
    true_move_rates = pooled.groupBy("class").agg(
        greatest(least(rate, lit(MAX_SHARE)), lit(1 - MAX_SHARE)).alias("real")
    )

    def likelihood(agreement_rate: Column) -> Column:
        return when(col("same_party"), agreement_rate).otherwise(1 - agreement_rate)

    p_match = col("real") * likelihood(chance_rate + lift)
    p_non_match = (1 - col("real")) * likelihood(lit(chance_rate))
    confidence = F.round(
        coalesce(try_divide(p_match, p_match + p_non_match), "real"), 4
    )
    return pooled.join(broadcast(true_move_rates), "class").withColumn(
        "confidence", confidence
    )


def _with_first_postal_code(links: DataFrame) -> DataFrame:
    """Add ``first_code`` by tracing back through the name's moves (at most two per year)."""
    history_window = Window.partitionBy(NAME).orderBy("first_year_after", "step")
    moves_desc = reverse(
        collect_list(struct("old_code", "new_code")).over(history_window)
    )

    def get_previous_code(code: Column, move: Column) -> Column:
        return when(move["new_code"] == code, move["old_code"]).otherwise(code)

    first_code = aggregate("earlier_moves", col("old_code"), get_previous_code)
    return links.withColumn("earlier_moves", moves_desc).withColumn(
        "first_code", first_code
    )


def with_districts(links: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the origin and destination districts of each move."""
    for side in ("old", "new"):
        districts = lookup.select(
            col(POSTAL).alias(f"{side}_code"),
            col(DISTRICT_CODE).alias(f"{side}_district"),
        )
        links = lookup_join(links, districts, [f"{side}_code"])
    return links


def count_moved_donors(
    snapshot: Register, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Count each party's new donors and incoming switchers, before and after linking moves."""
    links = detect_moves(snapshot, min_confidence).select(
        NAME,
        col("new_code").alias(POSTAL),
        col(NAME).alias("linked_name"),
        col("first_code").alias("linked_code"),
    )
    return count_after_linking(snapshot, links)


def query_link_moved_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely postal code changes in the latest snapshot, with confidence scores."""
    links = materialize(detect_moves(Register.load(spark, data_dir).latest()))
    return with_districts(links, materialize(load_lookup(spark, data_dir)))


def query_moved_donor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new donors and switchers before and after linking donors across addresses."""
    return count_moved_donors(Register.load(spark, data_dir).latest())
