"""Predict which party a returning donor supports the following year.

Every party is a candidate for every donor. A single logistic model scores the candidates, and each
donor's scores are normalised to sum to 1. The test year is the year before the open year. The model
and its rate features are fitted only on transitions into earlier years.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    lag,
    lit,
    log,
    when,
)

from obole.columns import (
    DISTRICT_CODE,
    DONOR_KEY,
    OPEN_YEAR,
    ORIGIN,
    PARTY_NO,
    POSTAL,
    YEAR,
)
from obole.functions.arithmetic import single_value_or_null
from obole.models import logistic
from obole.operators.joins import lookup_join
from obole.plans.geography import load_lookup
from obole.plans.register import Register
from obole.roster import Roster
from obole.session import materialize, new_scratch_folder

# Additive smoothing: pseudocounts per party that shrink rates towards a uniform distribution.
TRANSITION_SMOOTHING = 2
DISTRICT_SMOOTHING = 10
# Log ratios are rounded to the nearest 0.25 to keep feature cardinality low.
STEPS_PER_UNIT = 4


def build_donor_transitions(snapshot: Register, lookup: DataFrame) -> DataFrame:
    """Return transitions up to the test year for donors with one row in both consecutive years."""
    donor_window = Window.partitionBy(*DONOR_KEY).orderBy(YEAR)
    pre_origin_window = donor_window.rowsBetween(Window.unboundedPreceding, -2)
    is_consecutive = lag(YEAR).over(donor_window) == col(YEAR) - 1
    parties = snapshot.roster.parties_present()
    transitions = (
        snapshot.gifts_with_open_year.filter(col(YEAR) < col(OPEN_YEAR))
        .groupBy(*DONOR_KEY, YEAR, OPEN_YEAR)
        .agg(single_value_or_null(PARTY_NO).alias("choice"), parties.alias("parties"))
        .select(
            *DONOR_KEY,
            "choice",
            when(is_consecutive, lag("choice").over(donor_window)).alias("origin"),
            flatten(collect_list("parties").over(pre_origin_window)).alias(
                "backed_earlier"
            ),
            (col(YEAR) == col(OPEN_YEAR) - 1).alias("is_test"),
        )
        .dropna(subset=["choice", "origin"])
    )
    return lookup_join(transitions, lookup.select(POSTAL, DISTRICT_CODE), [POSTAL])


def _smoothed_log_ratios(
    df: DataFrame, key: str, roster: Roster, smoothing: int, output_col: str
) -> DataFrame:
    """Return an array per ``key`` of each party's smoothed log lift over a uniform distribution."""
    expected = count("*") / len(roster.numbers) + smoothing
    lifts = [
        (count_if(col("choice") == party) + smoothing) / expected
        for party in roster.numbers
    ]
    rounded_log_lifts = [
        F.round(log(lift) * STEPS_PER_UNIT) / STEPS_PER_UNIT for lift in lifts
    ]
    return df.groupBy(key).agg(
        array(*rounded_log_lifts).cast("array<double>").alias(output_col)
    )


def _build_candidates(transitions: DataFrame, roster: Roster) -> DataFrame:
    train_df = transitions.filter(~col("is_test"))
    switches = train_df.filter(col("choice") != col("origin"))
    transition_lifts = _smoothed_log_ratios(
        switches, "origin", roster, TRANSITION_SMOOTHING, "routes"
    )
    district_lifts = _smoothed_log_ratios(
        switches, DISTRICT_CODE, roster, DISTRICT_SMOOTHING, "leanings"
    )
    return (
        lookup_join(transitions, district_lifts, [DISTRICT_CODE])
        .join(
            broadcast(transition_lifts), "origin", "left"
        )  # Small: one row per party.
        .withColumn(PARTY_NO, explode(lit(list(roster.numbers)).cast("array<int>")))
    )


def _feature_columns() -> list[Column]:
    party = col(PARTY_NO)
    prior_parties = col("backed_earlier")
    is_same_party = party == col("origin")
    is_prior_party = array_contains(prior_parties, party)

    def get_switch_lift(lifts_col: str) -> Column:
        return coalesce(when(~is_same_party, get(lifts_col, party)), lit(0.0))

    history_features = [
        is_same_party,
        is_same_party & is_prior_party,
        ~is_same_party & is_prior_party,
    ]
    return [*history_features, get_switch_lift("routes"), get_switch_lift("leanings")]


def score_next_party(
    snapshot: Register, lookup: DataFrame, model_dir: str
) -> DataFrame:
    """Fit and save the model, then return a probability for each test donor and party."""
    roster = snapshot.roster
    candidates = _build_candidates(
        materialize(build_donor_transitions(snapshot, lookup)), roster
    )
    label = col(PARTY_NO) == col("choice")
    model = logistic.fit(candidates.filter(~col("is_test")), _feature_columns(), label)
    model.save(model_dir)
    scored_df = candidates.withColumn(
        "score", logistic.probability(model, _feature_columns())
    )
    return scored_df.filter("is_test").select(
        *DONOR_KEY,
        roster.name(),
        roster.name("origin").alias(ORIGIN),
        label.alias("chosen"),
        (col("score") / F.sum("score").over(Window.partitionBy(*DONOR_KEY))).alias(
            "probability"
        ),
    )


def query_next_party_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next-party model and score the last complete year as the test set."""
    snapshot = Register.load(spark, data_dir).latest()
    return score_next_party(
        snapshot, load_lookup(spark, data_dir), new_scratch_folder(spark)
    )
