"""Forecast each party's total at the end of the open fiscal year, assumed to be 31 December.

The forecast is the amount raised to date plus a daily rate times the days remaining. The rate is a
weighted average of two estimates: the current rate, measured between this year's snapshots, and the
historical rate, which is the last closed year's total plus the average yearly growth, divided by
the days in a year. A few weeks of data say little about the months ahead, so the current rate is
weighted by days observed / (days observed + days remaining).

The remaining amount cannot be negative, so its prediction interval is log-normal, with
multiplicative bounds. Both bounds cover daily noise and the uncertainty of the rates. When the
rates disagree, each widens only its own side of the interval, so a fast start raises the upper
bound without increasing the downside risk.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofyear,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    make_date,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from obole.columns import DATE, OPEN_YEAR, PARTY_NO, YEAR
from obole.functions.arithmetic import MONEY_TYPE, safe_divide, sum_or_zero
from obole.operators.series import lag_diff
from obole.plans.changes import aggregate_states
from obole.plans.register import Register
from obole.session import materialize

CONFIDENCE_LEVEL = 0.9
DAYS_PER_YEAR = 365.25
# Lower bound on the ratio of a rate to the blended rate, since log(0) is undefined.
MIN_RATIO = 0.1


def forecast_year_end(register: Register, level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """Forecast year-end totals with a prediction interval at confidence ``level``.

    Returns one row per party with contributions in the latest snapshot. Unparseable amounts are
    skipped. ``daily_pace``, ``usual_daily_rate`` and ``pace_weight`` expose the forecast's inputs;
    a rate is null if there is no data to estimate it from.
    """
    daily_rate = _weighted_average(col("daily_pace"), col("usual_daily_rate"))
    remaining_amount = col("days_left") * col("rate")

    def interval_bound(side: int) -> Column:
        log_margin = NormalDist().inv_cdf((1 + level) / 2) * sqrt(_log_variance(side))
        return remaining_amount * exp(side * log_margin)

    def add_to_raised(amount: Column) -> Column:
        return (col("raised") + greatest(amount, lit(0)).cast(MONEY_TYPE)).cast(
            MONEY_TYPE
        )

    inputs_df = _build_forecast_inputs(register).withColumn(
        "rate", when(daily_rate > 0, daily_rate)
    )
    return inputs_df.select(
        register.roster.name(),
        col(OPEN_YEAR).alias(YEAR),
        "as_of",
        "days_left",
        "raised",
        add_to_raised(remaining_amount).alias("forecast_amount"),
        add_to_raised(interval_bound(-1)).alias("lower_amount"),
        add_to_raised(interval_bound(1)).alias("upper_amount"),
        lit(level).alias("level"),
        "daily_pace",
        "usual_daily_rate",
        "pace_weight",
    )


def _weighted_average(current: Column, historical: Column) -> Column:
    weight = col("pace_weight")
    return coalesce(weight * current + (1 - weight) * historical, current, historical)


def _log_variance(side: int) -> Column:
    """Return the log-scale variance of the remaining amount for the lower (-1) or upper (1) bound."""
    current = col("daily_pace")
    historical = col("usual_daily_rate")
    blended = col("rate")
    # If a rate's variance cannot be estimated, assume its standard error equals the rate itself.
    current_var = coalesce(col("daily_variance") / col("days_observed"), current**2)
    historical_var = coalesce(col("yearly_variance") / DAYS_PER_YEAR**2, historical**2)
    rate_var = _weighted_average(
        col("pace_weight") * current_var, (1 - col("pace_weight")) * historical_var
    )
    noise_var = coalesce(try_divide("daily_variance", "days_left"), lit(0))

    def semivariance(rate: Column) -> Column:
        ratio = rate / blended
        deviation = side * log(when(ratio < MIN_RATIO, MIN_RATIO).otherwise(ratio))
        return when(deviation < 0, 0).otherwise(deviation**2)

    return log1p((rate_var + noise_var) / blended**2) + _weighted_average(
        semivariance(current), semivariance(historical)
    )


def _build_forecast_inputs(register: Register) -> DataFrame:
    """Compute each party's amount raised, current and historical rates, and current-rate weight."""
    totals_df = materialize(aggregate_states(register.gifts, [PARTY_NO, YEAR]).dropna())
    latest = totals_df.agg(F.max(struct(DATE, YEAR))).scalar()
    totals_df = totals_df.withColumns({"as_of": latest[DATE], OPEN_YEAR: latest[YEAR]})
    is_open = col(YEAR) == col(OPEN_YEAR)
    latest_df = totals_df.filter(col(DATE) == col("as_of"))

    year_end = make_date(OPEN_YEAR, lit(12), lit(31))
    days_left = least(
        greatest(datediff(year_end, "as_of"), lit(0)), dayofyear(year_end)
    )
    observed_fraction = col("days_observed") / (col("days_observed") + days_left)
    # With neither a second snapshot nor a closed year, fall back to the year-to-date rate.
    no_history = col("usual_daily_rate").isNull()
    ytd_rate = safe_divide(
        col("raised"), greatest(dayofyear(year_end) - days_left, lit(1))
    )
    derived_cols = {
        "days_left": days_left,
        "daily_pace": coalesce("daily_pace", when(no_history, ytd_rate)),
        "pace_weight": when(no_history, 1.0).otherwise(
            coalesce(observed_fraction, lit(0.0))
        ),
    }
    return (
        latest_df.groupBy(PARTY_NO, OPEN_YEAR, "as_of")
        .agg(sum_or_zero(when(is_open, col("amount"))).alias("raised"))
        .join(_estimate_current_rate(totals_df.filter(is_open)), PARTY_NO, "left")
        .join(_estimate_historical_rate(latest_df.filter(~is_open)), PARTY_NO, "left")
        .withColumns(derived_cols)
    )


def _estimate_current_rate(open_totals_df: DataFrame) -> DataFrame:
    """Estimate the mean and variance of the daily change from snapshots that may be days apart."""
    date_window = Window.partitionBy(PARTY_NO).orderBy(DATE)
    deltas_df = open_totals_df.select(
        PARTY_NO,
        lag_diff("amount", date_window).cast("double").alias("gain"),
        datediff(DATE, lag(DATE).over(date_window)).alias("days"),
    ).dropna()
    gain, days = F.sum("gain"), F.sum("days")
    residual_ss = greatest(
        F.sum(col("gain") ** 2 / col("days")) - gain**2 / days, lit(0)
    )
    return deltas_df.groupBy(PARTY_NO).agg(
        (gain / days).alias("daily_pace"),
        try_divide(residual_ss, count("*") - 1).alias("daily_variance"),
        days.alias("days_observed"),
    )


def _estimate_historical_rate(closed_totals_df: DataFrame) -> DataFrame:
    """Extrapolate closed-year growth to estimate the daily rate and the yearly total's variance."""
    growth = lag_diff("amount", Window.partitionBy(PARTY_NO).orderBy(YEAR)).cast(
        "double"
    )
    expected_total = max_by("amount", YEAR).cast("double") + coalesce(
        avg("growth"), lit(0)
    )
    variance = var_samp("growth") * (1 + try_divide(lit(1), count("growth")))
    return (
        closed_totals_df.withColumn("growth", growth)
        .groupBy(PARTY_NO)
        .agg(
            (expected_total / DAYS_PER_YEAR).alias("usual_daily_rate"),
            variance.alias("yearly_variance"),
        )
    )


def query_year_end_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each party's total at the end of the open fiscal year, with a 90% interval."""
    return forecast_year_end(Register.load(spark, data_dir))
