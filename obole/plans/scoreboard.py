"""The report's main table and the time series for its two charts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from obole.columns import PARTY, TOTAL, TOTALS_DATE
from obole.functions.display import (
    as_text,
    format_dollars,
    format_thousands,
    format_percentage,
)
from obole.operators.ordering import rank_small_table
from obole.operators.series import filter_latest
from obole.plans.history import WEEK_DAYS, party_history
from obole.plans.register import Register
from obole.plans.switching import get_latest_net_flows, switch_flows, switch_summary
from obole.plans.totals import party_totals
from obole.session import materialize, run_concurrently

TOTAL_COLUMNS = (TOTAL, "diff_hier", "diff_semaine")
DONOR_COLUMNS = ("donateurs", "nouveaux_donateurs", "anciens_donateurs")
SHARE_COLUMN = "pct_nouveaux_donateurs"
SPLIT_COLUMNS = ("cumulatif_nouveaux", "cumulatif_anciens")
FLOW_COLUMNS = ("arrivees", "departs", "solde")
CHART_COLUMNS = (TOTAL, "donateurs")


def scoreboard(history: DataFrame, summary: DataFrame) -> DataFrame:
    """Rank parties by latest total, including their changes, donor counts and switcher flows.

    Totals and flows each use their own latest date. Flow columns are null for a party with no flows.
    """
    joined = filter_latest(history, TOTALS_DATE).join(
        get_latest_net_flows(summary), PARTY, "left"
    )
    columns = [
        *TOTAL_COLUMNS,
        *DONOR_COLUMNS,
        SHARE_COLUMN,
        *SPLIT_COLUMNS,
        *FLOW_COLUMNS,
    ]
    return rank_small_table(
        joined.select(PARTY, *columns), [desc_nulls_last(TOTAL), PARTY]
    )


def format_scoreboard(df: DataFrame) -> DataFrame:
    """Format the scoreboard for display: whole dollars, thousands separators and a percentage."""
    formatted = {
        **{name: format_dollars(col(name)) for name in TOTAL_COLUMNS + SPLIT_COLUMNS},
        **{name: format_thousands(col(name)) for name in DONOR_COLUMNS},
        **{name: col(name) for name in FLOW_COLUMNS},
        SHARE_COLUMN: format_percentage(col("nouveaux_donateurs"), col("donateurs")),
    }
    return df.withColumns({name: as_text(column) for name, column in formatted.items()})


def trend_series(totals: DataFrame) -> DataFrame:
    """Unpivot amount and donor count per date and party, adding each metric's axis maximum."""
    metrics = [col(name).cast("double").alias(name) for name in CHART_COLUMNS]
    points = totals.unpivot([TOTALS_DATE, PARTY], metrics, "metric", "metric_value")
    return points.withColumn(
        "metric_max", F.max("metric_value").over(Window.partitionBy("metric"))
    )


def build_current_scoreboard(register: Register) -> DataFrame:
    """Build the scoreboard directly from the archive, computing only the last week's totals."""
    week_dates = [
        latest_date - timedelta(days)
        for latest_date in register.latest_dates_with_gifts(1)
        for days in range(WEEK_DAYS + 1)
    ]
    history, summary = run_concurrently(
        register.raw.sparkSession,
        lambda: materialize(party_history(party_totals(register.on(week_dates)))),
        lambda: switch_summary(register.newest_result(switch_flows)),
    )
    return scoreboard(history, summary)


def query_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest totals, changes, donor counts and switcher flows as one ranked table."""
    return build_current_scoreboard(Register.load(spark, data_dir))


def query_scoreboard_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoreboard formatted for display."""
    return format_scoreboard(query_scoreboard(spark, data_dir))


def query_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format time series for the amount and donor count charts."""
    return trend_series(party_totals(Register.load(spark, data_dir)))
