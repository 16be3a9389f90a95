"""Donor acquisition, retention, churn and party switching across the fiscal years of one snapshot.

Arrays and windows over a donor's history hold at most one entry per year and party, regardless of
how many rows the donor has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    get,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    transform,
    when,
)

from obole.columns import AMOUNT, DONOR_KEY, OPEN_YEAR, ORIGIN, PARTY, PARTY_NO, YEAR
from obole.functions.arithmetic import (
    category_shares,
    single_value_or_null,
    safe_divide,
    sum_or_zero,
    vector_matrix_product,
)
from obole.plans.register import Register

LIFECYCLE_STAGES = ("new", "retained", "regained", "lapsed")
PROJECTED_YEARS = 20


def _streak_length(years: Column, end_year: Column) -> Column:
    """Count the consecutive years ending at ``end_year`` in an array of distinct years."""
    years_desc = sort_array(F.filter(years, lambda year: year <= end_year), asc=False)
    return size(F.filter(years_desc, lambda year, index: year == end_year - index))


def compute_donor_lifecycle(snapshot: Register) -> DataFrame:
    """Count distinct new, retained, regained and newly lapsed donors per party and year."""
    year, years = col("given"), col("years")
    stage = (
        when(year == array_min(years), "new")
        .when(array_contains(years, year - 1), "retained")
        .otherwise("regained")
    )
    lapses_next_year = (year < col(OPEN_YEAR)) & ~array_contains(years, year + 1)
    events = stack(lit(2), year, stage, year + 1, when(lapses_next_year, "lapsed"))
    return (
        snapshot.gifts_with_open_year.groupBy(*DONOR_KEY, PARTY_NO, OPEN_YEAR)
        .agg(collect_set(YEAR).alias("years"))
        .withColumn("given", explode(years))
        .select(PARTY_NO, events.alias(YEAR, "stage"))
        .filter(col("stage").isNotNull())
        .groupBy(snapshot.roster.name(), YEAR)
        .agg(
            *[
                count_if(col("stage") == name).alias(f"n_{name}")
                for name in LIFECYCLE_STAGES
            ]
        )
    )


def compute_cohort_retention(snapshot: Register) -> DataFrame:
    """Compute yearly retention for each party's annual cohorts of first-time donors."""
    first_year = F.min(YEAR).over(Window.partitionBy(*DONOR_KEY, PARTY_NO))
    # Every member donates in the cohort year, so the maximum count is the cohort size.
    cohort_size = F.max("n_donors").over(Window.partitionBy(PARTY_NO, "cohort_year"))
    return (
        snapshot.gifts_with_year.groupBy(*DONOR_KEY, PARTY_NO, YEAR)
        .agg(F.sum(AMOUNT).alias("amount"))
        .withColumn("cohort_year", first_year)
        .groupBy(PARTY_NO, "cohort_year", YEAR)
        .agg(count("*").alias("n_donors"), sum_or_zero("amount").alias("amount"))
        .select(
            snapshot.roster.name(),
            "cohort_year",
            YEAR,
            "n_donors",
            cohort_size.alias("cohort_size"),
            safe_divide(col("n_donors"), cohort_size).alias("retention"),
            "amount",
        )
    )


def find_lapsed_donors(snapshot: Register) -> DataFrame:
    """Return donors who gave to a party last year but not in the open year, with their history."""
    last_year = col(OPEN_YEAR) - 1
    is_active = col("latest_year") == col(OPEN_YEAR)
    return (
        snapshot.gifts_with_open_year.groupBy(*DONOR_KEY, PARTY_NO, OPEN_YEAR)
        .agg(
            collect_set(YEAR).alias("years"),
            F.max(YEAR).alias("latest_year"),
            sum_or_zero(when(col(YEAR) == last_year, col(AMOUNT))).alias("last_amount"),
        )
        .filter(col("latest_year") >= last_year)
        .withColumn(
            "gives_elsewhere", bool_or(is_active).over(Window.partitionBy(*DONOR_KEY))
        )
        .filter(~is_active)
        .select(
            *DONOR_KEY,
            snapshot.roster.name(),
            "last_amount",
            size("years").alias("years_given"),
            _streak_length(col("years"), last_year).alias("streak_years"),
            "gives_elsewhere",
        )
    )


def compute_yearly_switch_flows(snapshot: Register) -> DataFrame:
    """Count stayers and switchers between consecutive years, among donors with one row in each."""
    donor_window = Window.partitionBy(*DONOR_KEY).orderBy(YEAR)
    is_consecutive = lag(YEAR).over(donor_window) == col(YEAR) - 1
    origin_total = F.sum("n").over(Window.partitionBy(YEAR, ORIGIN))
    party_name = snapshot.roster.name
    return (
        snapshot.gifts_with_year.groupBy(*DONOR_KEY, YEAR)
        .agg(single_value_or_null(PARTY_NO).alias("now"))
        .filter(col("now").isNotNull())
        .withColumn("before", when(is_consecutive, lag("now").over(donor_window)))
        .filter(col("before").isNotNull())
        .groupBy(YEAR, party_name("before").alias(ORIGIN), party_name("now"))
        .agg(count("*").alias("n"))
        .withColumn("origin_share", safe_divide(col("n"), origin_total))
    )


def project_party_shares(snapshot: Register, years: int = PROJECTED_YEARS) -> DataFrame:
    """Project each party's share of donors, assuming the historical transition rates hold."""

    def append_next_year(acc: Column, _: Column) -> Column:
        return array_append(
            acc, vector_matrix_product(element_at(acc, -1), col("rates"))
        )

    projection = aggregate(
        array_repeat(lit(0), years), array("today"), append_next_year
    )
    return (
        _shares_and_transition_matrix(snapshot)
        .select(posexplode(projection).alias("years_ahead", "shares"))
        .select("years_ahead", posexplode("shares").alias(PARTY_NO, "donor_share"))
        .select(snapshot.roster.name(), "years_ahead", "donor_share")
    )


def _shares_and_transition_matrix(snapshot: Register) -> DataFrame:
    """Return one row with current shares (``today``) and the yearly transition matrix (``rates``).

    A party that has never been an origin is an absorbing state: it retains all its donors.
    """
    parties = snapshot.roster.names
    current_counts = (
        snapshot.gifts_with_open_year.filter(col(YEAR) == col(OPEN_YEAR))
        .groupBy(snapshot.roster.name())
        .agg(count("*").alias("n"))
    )
    # Add the current counts as flows with a null origin, so their rates are the current shares.
    flows = compute_yearly_switch_flows(snapshot).unionByName(
        current_counts, allowMissingColumns=True
    )
    per_origin = flows.groupBy(ORIGIN).agg(
        category_shares(PARTY, parties, "n").alias("rates")
    )

    def get_rates(origin: str | None) -> Column:
        return F.max(when(col(ORIGIN).eqNullSafe(origin), col("rates")))

    matrix = [
        coalesce(get_rates(origin), lit([float(party == origin) for party in parties]))
        for origin in parties
    ]
    return per_origin.agg(
        get_rates(None).alias("today"),
        array(*matrix).cast("array<array<double>>").alias("rates"),
    )


def donor_paths(snapshot: Register) -> DataFrame:
    """Aggregate donor counts and amounts by party sequence, such as ``PRO>ABO+PRO>ABO``."""
    roster, history = snapshot.roster, col("record")
    # A year and a party are packed into one integer, since sets of structs are slower.
    n_parties = max(len(roster.names), 1)
    packed_key = col(YEAR) * n_parties + col(PARTY_NO)
    year_offsets = array_distinct(transform(history, lambda key: key - key % n_parties))

    def format_step(offset: Column) -> Column:
        year_keys = F.filter(
            history, lambda key: key.between(offset, offset + n_parties - 1)
        )
        codes = transform(year_keys, lambda key: roster.code(roster.name(key - offset)))
        return array_join(sort_array(array_distinct(codes)), "+")

    def differs_from_previous(step: Column, index: Column) -> Column:
        return ~step.eqNullSafe(get("steps", index - 1))

    return (
        snapshot.gifts_with_year.groupBy(*DONOR_KEY)
        .agg(
            sort_array(collect_set(packed_key)).alias("record"),
            F.sum(AMOUNT).alias("amount"),
        )
        .groupBy(
            "record"
        )  # Many donors share a history, so format each distinct one only once.
        .agg(count("*").alias("n_donors"), F.sum("amount").alias("amount"))
        .withColumn("steps", transform(year_offsets, format_step))
        .withColumn("turns", F.filter("steps", differs_from_previous))
        .groupBy(
            array_join("turns", ">").alias("party_path"), size("turns").alias("n_steps")
        )
        .agg(F.sum("n_donors").alias("n_donors"), sum_or_zero("amount").alias("amount"))
    )


def query_donor_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, regained and lapsed donors per party and year."""
    return compute_donor_lifecycle(Register.load(spark, data_dir).latest())


def query_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly retention for each party's annual cohorts of first-time donors."""
    return compute_cohort_retention(Register.load(spark, data_dir).latest())


def query_lapsed_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's newly lapsed donors, flagging those who now give to another party."""
    return find_lapsed_donors(Register.load(spark, data_dir).latest())


def query_yearly_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the donors who stay or switch parties between consecutive fiscal years."""
    return compute_yearly_switch_flows(Register.load(spark, data_dir).latest())


def query_party_share_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each party's share of donors over twenty years from historical transition rates."""
    return project_party_shares(Register.load(spark, data_dir).latest())


def query_donor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequences of parties that donors support over the years."""
    return donor_paths(Register.load(spark, data_dir).latest())
