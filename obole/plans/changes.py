"""Change detection between consecutive snapshots.

The register has no primary key, so contributions are aggregated into entries for comparison. An
entry is keyed by donor, year and party; its state in a snapshot is its row count and the sum of its
valid amounts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    stack,
    struct,
    when,
)

from obole.columns import (
    AMOUNT,
    DATE,
    DISTRICT_KEY,
    DONOR_KEY,
    NAME,
    OPEN_YEAR,
    PARTY,
    PARTY_NO,
    POSTAL,
    YEAR,
)
from obole.functions.arithmetic import sum_or_zero
from obole.plans.geography import load_lookup, with_district
from obole.plans.register import Register
from obole.session import fine_tasks, written

ENTRY_KEYS = (*DONOR_KEY, YEAR, PARTY_NO)
CHANGE_COLUMNS = ("old_rows", "old_amount", "new_rows", "new_amount")


def aggregate_states(
    contributions_df: DataFrame, keys: Sequence[str] = ENTRY_KEYS
) -> DataFrame:
    """Aggregate ``n_rows`` and ``amount`` by snapshot date and ``keys``."""
    return contributions_df.groupBy(DATE, *keys).agg(
        count("*").alias("n_rows"), sum_or_zero(AMOUNT).alias("amount")
    )


def _explode_comparison_dates(rows: DataFrame, register: Register) -> DataFrame:
    """Replicate each row for its comparisons with the previous and next snapshots.

    A comparison is keyed by its later date and carries that date's calendar columns. ``is_new``
    flags rows from the later snapshot. One aggregation can then compare all consecutive snapshots
    without a self-join.
    """
    comparisons_df = register.calendar.filter(
        col("previous_date").isNotNull()
    ).withColumn("side_date", explode(array("previous_date", DATE)))
    return (
        rows.withColumnRenamed(DATE, "side_date")
        .join(broadcast(comparisons_df), "side_date")
        .withColumn("is_new", col("side_date") == col(DATE))
    )


def attribute_jumps(register: Register) -> DataFrame:
    """Break down the nightly change in each party's open-year total by type of donor change."""
    return _attribute_changes(register)


def attribute_district_jumps(register: Register, lookup: DataFrame) -> DataFrame:
    """Compute the ``attribute_jumps`` breakdown by district, omitting unchanged districts.

    This distinguishes a fundraising event, with many added donors, from a single large contribution
    or a correction.
    """
    postal_changes_df = _attribute_changes(register, POSTAL)
    keys = [DATE, PARTY, YEAR]
    measure_cols = postal_changes_df.drop(*keys, POSTAL).columns
    changed_df = postal_changes_df.filter(
        greatest(*[col(name) != 0 for name in measure_cols])
    )
    sum_exprs = [
        F.sum(name).cast(postal_changes_df.schema[name].dataType).alias(name)
        for name in measure_cols
    ]
    return (
        with_district(changed_df, lookup).groupBy(*keys, *DISTRICT_KEY).agg(*sum_exprs)
    )


def _attribute_changes(register: Register, *location_cols: str) -> DataFrame:
    is_new = col("is_new")
    amount = col(AMOUNT)
    delta = col("gain")
    is_added = col("added")
    is_removed = col("removed")
    is_retained = ~is_added & ~is_removed

    def sum_if(name: str, condition: Column, value: Column) -> Column:
        return sum_or_zero(when(condition, value)).alias(name)

    return (
        _explode_comparison_dates(register.gifts, register)
        .filter(col(YEAR) == col(OPEN_YEAR))
        .groupBy(DATE, *ENTRY_KEYS)
        .agg(
            bool_and(is_new).alias("added"),
            bool_and(~is_new).alias("removed"),
            F.sum(when(is_new, amount).otherwise(-amount)).alias("gain"),
        )
        .groupBy(DATE, register.roster.name(), YEAR, *location_cols)
        .agg(
            count_if(is_added).alias("n_added"),
            sum_if("added_amount", is_added, delta),
            sum_if("raised_amount", is_retained & (delta > 0), delta),
            sum_if("lowered_amount", is_retained & (delta < 0), -delta),
            count_if(is_removed).alias("n_removed"),
            sum_if("removed_amount", is_removed, -delta),
            sum_or_zero(delta).alias("net_change"),
        )
    )


def find_closed_year_restatements(register: Register) -> DataFrame:
    """Find changes to a party's totals for years already closed in the previous snapshot."""
    sign = when(col("is_new"), 1).otherwise(-1)
    return (
        _explode_comparison_dates(
            aggregate_states(register.gifts, [PARTY_NO, YEAR]), register
        )
        .filter(col(YEAR) < col("previous_open_year"))
        .groupBy(DATE, register.roster.name(), YEAR, "previous_date")
        .agg(
            sum_or_zero(when(col("is_new"), col("amount"))).alias("amount"),
            F.sum(sign * col("n_rows")).alias("row_change"),
            sum_or_zero(sign * col("amount")).alias("amount_change"),
        )
        .filter((col("row_change") != 0) | (col("amount_change") != 0))
    )


def _build_change_events(register: Register) -> DataFrame:
    """Emit an event with the old and new state whenever an entry is added, changed or removed.

    Contributions are aggregated first, so an entry's window holds at most one row per date.
    """
    entry_window = Window.partitionBy(*ENTRY_KEYS).orderBy(DATE)
    in_previous_snapshot = lag(DATE).over(entry_window) == col("previous_date")
    window_cols = {
        "rows_before": when(in_previous_snapshot, lag("n_rows").over(entry_window)),
        "amount_before": when(in_previous_snapshot, lag("amount").over(entry_window)),
        "vanishes": ~lead(DATE).over(entry_window).eqNullSafe(col("next_date")),
    }
    previous_state = ["rows_before", "amount_before"]
    current_state = ["n_rows", "amount"]
    has_changed = ~struct(*previous_state).eqNullSafe(struct(*current_state))
    null_state = [lit(None), lit(None)]
    # A state can emit two events: an upsert on its own snapshot date and a delete on the next.
    event_cols = ["happens", DATE, "previous_date", *CHANGE_COLUMNS]
    upsert_event = [has_changed, DATE, "previous_date", *previous_state, *current_state]
    delete_event = ["vanishes", "next_date", DATE, *current_state, *null_state]
    return (
        aggregate_states(register.gifts)
        .join(broadcast(register.calendar), DATE)
        .withColumns(window_cols)
        .filter(has_changed | col("vanishes"))
        .select(
            *ENTRY_KEYS, stack(lit(2), *upsert_event, *delete_event).alias(*event_cols)
        )
        .filter("happens")
    )


def diff_snapshots(register: Register) -> DataFrame:
    """Return the entries added, removed or changed in each snapshot after the first.

    The comparison holds the states of all snapshots, so it runs eagerly in small tasks and only the
    change feed is persisted.
    """
    change_kind = (
        when(col("old_rows").isNull(), "added")
        .when(col("new_rows").isNull(), "removed")
        .otherwise("changed")
    )
    entry_cols = [*DONOR_KEY, YEAR, register.roster.name()]
    change_feed_df = (
        _build_change_events(register)
        .filter(col("previous_date").isNotNull())
        .select(
            DATE,
            *entry_cols,
            "previous_date",
            change_kind.alias("change_kind"),
            *CHANGE_COLUMNS,
        )
    )
    with fine_tasks(register.raw):
        return written(change_feed_df)


def find_postal_code_corrections(register: Register) -> DataFrame:
    """Find the snapshots in which a donor's entries changed postal code but kept their state.

    A correction appears in the change feed as one removed and one added entry. The two are matched
    only if no other entry with that name, year, party and state was added or removed on that date.
    """
    is_removed = col("new_rows").isNull()
    is_added = col("old_rows").isNull()
    state_cols = [
        coalesce(f"old_{name}", f"new_{name}").alias(name)
        for name in ("rows", "amount")
    ]
    return (
        _build_change_events(register)
        .filter(
            (is_removed | is_added)
            & col("previous_date").isNotNull()
            & col(NAME).isNotNull()
        )
        .groupBy(DATE, NAME, YEAR, PARTY_NO, *state_cols)
        .agg(
            ((count_if(is_removed) == 1) & (count_if(is_added) == 1)).alias("matched"),
            F.max(when(is_removed, col(POSTAL))).alias("old_code"),
            F.max(when(is_added, col(POSTAL))).alias("new_code"),
        )
        .filter("matched")
        .groupBy(DATE, NAME, "old_code", "new_code")
        .agg(count("*").alias("n_entries"), sum_or_zero("amount").alias("amount"))
    )


def build_contribution_versions(register: Register) -> DataFrame:
    """Build an SCD Type 2 table with one row per run of snapshots in which an entry is unchanged.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null
    for the current version.
    """
    entry_window = Window.partitionBy(*ENTRY_KEYS).orderBy(DATE)
    versions = _build_change_events(register).select(
        *DONOR_KEY,
        YEAR,
        register.roster.name(),
        col(DATE).alias("valid_from"),
        lead(DATE).over(entry_window).alias("valid_to"),
        count("new_rows").over(entry_window).cast("int").alias("version_no"),
        col("new_rows").alias("n_rows"),
        col("new_amount").alias("amount"),
    )
    return versions.filter(col("n_rows").isNotNull())


def get_versions_as_of(versions: DataFrame, as_of_date: Column) -> DataFrame:
    """Return the register's state on ``as_of_date``, using only the versioned table."""
    not_expired = col("valid_to").isNull() | (as_of_date < col("valid_to"))
    return versions.filter((col("valid_from") <= as_of_date) & not_expired)


def query_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly change feed of added, removed and changed entries."""
    return diff_snapshots(Register.load(spark, data_dir))


def query_jump_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down nightly changes in party totals into added, raised, lowered and removed amounts."""
    return attribute_jumps(Register.load(spark, data_dir))


def query_closed_year_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the snapshots that restated a party's totals for a closed fiscal year."""
    return find_closed_year_restatements(Register.load(spark, data_dir))


def query_district_jump_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the nightly change in each party's district totals by type of donor change."""
    return attribute_district_jumps(
        Register.load(spark, data_dir), load_lookup(spark, data_dir)
    )


def query_postal_code_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the postal codes corrected in a later snapshot, with the amounts affected."""
    return find_postal_code_corrections(Register.load(spark, data_dir))
