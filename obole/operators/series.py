"""Time series with gaps. Each series has about one row per date, which bounds window sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    sequence,
    unix_date,
    when,
)

from obole.operators.joins import join_null_safe


def filter_latest(df: DataFrame, order_col: str) -> DataFrame:
    """Return the rows where ``order_col`` has its maximum value."""
    return df.filter(col(order_col) == df.agg(F.max(order_col)).scalar())


def lag_diff(value_col: str, window: WindowSpec, offset: int = 1) -> Column:
    """Return the change in ``value_col`` over ``offset`` rows of ``window``, ignoring date gaps."""
    return col(value_col) - lag(value_col, offset).over(window)


def contiguous_lag_diff(
    value_col: str, date_col: str, window: WindowSpec, days: int
) -> Column:
    """Return the change over ``days`` rows, or null unless they span exactly that many days."""
    elapsed_days = datediff(date_col, lag(date_col, days).over(window))
    return when(elapsed_days == days, lag_diff(value_col, window, days))


def get_baseline_dates(df: DataFrame, date_col: str, lookback_days: int) -> DataFrame:
    """Return the two baseline dates to compare each distinct date against.

    ``previous_date`` is the nearest earlier date. ``lookback_date`` is the latest date at least
    ``lookback_days`` earlier, falling back to the earliest date.
    """
    date_window = Window.orderBy(unix_date(date_col))
    lookback_window = date_window.rangeBetween(
        Window.unboundedPreceding, -lookback_days
    )
    lookback_date = coalesce(
        F.max(date_col).over(lookback_window), F.min(date_col).over(date_window)
    )
    dates_df = df.select(date_col).distinct()
    return dates_df.withColumns(
        {
            "previous_date": lag(date_col).over(date_window),
            "lookback_date": lookback_date,
        }
    )


def with_baselines(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    lookback_days: int,
) -> DataFrame:
    """Add baseline values with an as-of self-join, using the same baseline dates for all series.

    Adds the columns from ``get_baseline_dates``, plus ``previous_value`` and ``lookback_value``,
    which are null for a series that has no row on that date.
    """
    result_df = df.join(
        broadcast(get_baseline_dates(df, date_col, lookback_days)), date_col
    )
    for baseline in ("previous", "lookback"):
        baseline_df = df.select(
            *keys,
            col(date_col).alias(f"{baseline}_date"),
            col(value_col).alias(f"{baseline}_value"),
        )
        result_df = join_null_safe(
            result_df, baseline_df, [*keys, f"{baseline}_date"], "left"
        )
    return result_df


def forward_fill_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Forward-fill each row to every ``calendar_date`` before the next. Expects one row per date."""
    last_day = coalesce(
        date_sub(lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    return (
        df.withColumn("_last_day", last_day)
        .withColumn("calendar_date", explode(sequence(date_col, "_last_day")))
        .drop("_last_day")
    )
