"""Time series analysis of district totals, with one series per party and district."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    datediff,
    explode,
    get,
    inline,
    lag,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from obole.columns import DISTRICT_KEY, PARTY, TOTAL, TOTALS_DATE, YEAR
from obole.functions.arithmetic import MONEY_TYPE, array_median, safe_divide
from obole.operators.joins import join_null_safe
from obole.operators.series import lag_diff, forward_fill_dates, contiguous_lag_diff
from obole.plans.history import WEEK_DAYS
from obole.plans.totals import load_district_totals
from obole.session import materialize

SERIES_KEYS = (PARTY, *DISTRICT_KEY)


def detect_jumps(
    totals: DataFrame,
    min_changes: int = 5,
    min_jump: int = 200,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Return the daily changes that are outliers within their series and fiscal year.

    An outlier differs from the median change by at least ``min_jump`` and by more than
    ``mad_multiplier`` times the median absolute deviation (MAD). Medians are used because outliers
    would inflate a mean and go undetected.
    """
    series_window = Window.partitionBy(*SERIES_KEYS, YEAR).orderBy(TOTALS_DATE)
    day_change = contiguous_lag_diff(TOTAL, TOTALS_DATE, series_window, 1).cast(
        MONEY_TYPE
    )

    def abs_deviation(value: Column) -> Column:
        return F.abs(value - col("median_change"))

    changes = col("days.day_change")
    series_stats = (
        totals.withColumn("day_change", day_change)
        .filter(col("day_change").isNotNull())
        .groupBy(*SERIES_KEYS, YEAR)
        .agg(collect_list(struct(TOTALS_DATE, "day_change")).alias("days"))
        .filter(size("days") >= min_changes)
        .withColumn("median_change", array_median(changes))
        .withColumn("median_deviation", array_median(transform(changes, abs_deviation)))
    )
    deviation = abs_deviation(col("day_change"))
    medians = [
        col(name).cast("double") for name in ("median_change", "median_deviation")
    ]
    return (
        series_stats.select("*", inline("days"))
        .filter(
            (deviation >= min_jump)
            & (deviation > mad_multiplier * col("median_deviation"))
        )
        .select(TOTALS_DATE, *SERIES_KEYS, YEAR, "day_change", *medians)
    )


def build_daily_series(totals: DataFrame) -> DataFrame:
    """Resample each series to daily frequency from its first date and add the weekly change.

    Missing dates are forward-filled from the previous snapshot. A series absent from that snapshot
    is set to 0, since every snapshot is a full extract. ``totals`` is read several times, so it
    should be materialized.
    """
    snapshot_dates = totals.select(
        col(TOTALS_DATE).alias("source_date"), YEAR
    ).distinct()
    calendar = broadcast(
        forward_fill_dates(snapshot_dates, "source_date")
    )  # One row per day.
    date_spine = (
        totals.groupBy(*SERIES_KEYS)
        .agg(F.min(TOTALS_DATE).alias("first_date"))
        .withColumn("last_date", totals.agg(F.max(TOTALS_DATE)).scalar())
        .select(
            *SERIES_KEYS,
            explode(sequence("first_date", "last_date")).alias("calendar_date"),
        )
        .join(calendar, "calendar_date")
    )
    values = totals.select(
        *SERIES_KEYS, col(TOTALS_DATE).alias("source_date"), TOTAL, "donateurs"
    )
    is_missing = col("donateurs").isNull()
    filled = join_null_safe(
        date_spine, values, [*SERIES_KEYS, "source_date"], "left"
    ).withColumns(
        {
            name: when(is_missing, 0).otherwise(col(name))
            for name in (TOTAL, "donateurs")
        }
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("calendar_date")
    is_same_year = lag_diff(YEAR, series_window, WEEK_DAYS) == 0
    week_change = when(is_same_year, lag_diff(TOTAL, series_window, WEEK_DAYS)).cast(
        MONEY_TYPE
    )
    return filled.withColumn("week_change", week_change)


def find_district_leaders(totals: DataFrame) -> DataFrame:
    """Return the top two parties by amount per date and district, and flag changes of leader."""
    ranking_entry = struct((-col(TOTAL)).alias("order"), PARTY, TOTAL)
    leader = get("standings", 0)
    runner_up = get("standings", 1)
    district_window = Window.partitionBy(*DISTRICT_KEY).orderBy(TOTALS_DATE)
    return (
        totals.filter(col(TOTAL).isNotNull())
        .repartition(
            *DISTRICT_KEY
        )  # One shuffle for both the aggregation and the window.
        .groupBy(TOTALS_DATE, *DISTRICT_KEY)
        .agg(sort_array(collect_list(ranking_entry)).alias("standings"))
        .select(
            TOTALS_DATE,
            *DISTRICT_KEY,
            leader[PARTY].alias("leader"),
            leader[TOTAL].alias("leader_amount"),
            runner_up[PARTY].alias("runner_up"),
            (leader[TOTAL] - runner_up[TOTAL]).cast(MONEY_TYPE).alias("margin"),
        )
        .withColumn(
            "lead_changed", col("leader") != lag("leader").over(district_window)
        )
    )


def forecast_trend(
    totals: DataFrame, days_ahead: int = WEEK_DAYS, min_points: int = 3
) -> DataFrame:
    """Fit a least-squares line to each series in the open fiscal year.

    Returns the fitted value at the latest date and the forecast ``days_ahead`` days later. The
    regression sums use exact arithmetic, so a constant series yields exactly that constant.
    ``totals`` is read twice, so it should be materialized.
    """
    latest = totals.agg(F.max(struct(TOTALS_DATE, YEAR))).scalar()
    day_offset = datediff(TOTALS_DATE, col("latest")[TOTALS_DATE]).cast("long")
    cents = (col(TOTAL) * 100).cast("decimal(30,0)")
    n = count("*")
    sx = F.sum(day_offset)
    sxx = F.sum(day_offset * day_offset)
    sy, sxy = F.sum(cents), F.sum(day_offset * cents)

    def predict(x: int) -> Column:
        return safe_divide(
            sy * (sxx - x * sx) + sxy * (x * n - sx), 100 * (n * sxx - sx * sx)
        )

    return (
        totals.withColumn("latest", latest)
        .filter((col(YEAR) == col("latest")[YEAR]) & col(TOTAL).isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            n.cast("int").alias("n_points"),
            predict(0).alias("fitted_amount"),
            predict(days_ahead).alias("forecast_amount"),
        )
        .filter(col("n_points") >= min_points)
    )


def query_district_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier daily changes for each party and district."""
    return detect_jumps(load_district_totals(spark, data_dir))


def query_district_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily district totals and weekly changes, with missing dates forward-filled."""
    return build_daily_series(materialize(load_district_totals(spark, data_dir)))


def query_district_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top party by amount raised, and its margin, per snapshot and district."""
    return find_district_leaders(load_district_totals(spark, data_dir))


def query_district_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week forecast per party and district from the open fiscal year's trend."""
    return forecast_trend(materialize(load_district_totals(spark, data_dir)))
