"""Build the daily report, CSV exports and district drill-down from the stored outputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, split, substring_index

from obole.columns import FLOWS_DATE, TOTALS_DATE, YEAR
from obole.jobs import nightly
from obole.jobs.outputs import PARTY_HISTORY, SWITCH_HISTORY, History, Outputs
from obole.operators.series import filter_latest
from obole.plans import digests, history
from obole.plans.geography import load_lookup
from obole.plans.register import Register
from obole.plans.scoreboard import format_scoreboard, scoreboard, trend_series
from obole.plans.switching import net_migration, switch_matrix
from obole.plans.tallies import build_dated_outputs
from obole.plans.totals import district_totals
from obole.roster import Roster
from obole.session import run_concurrently, new_scratch_folder
from obole.sources.csv_files import read_written_records
from obole.sources.public_folder import PublicFolder
from obole.sources.stored import StoredTable, store


def daily_report(
    outputs: Outputs,
    roster: Roster,
    report_dir: str,
    templates: digests.DigestTemplates = digests.FRENCH_TEMPLATES,
) -> DataFrame:
    """Write the report's tables, chart series and texts to ``report_dir``, and return the texts."""
    totals = outputs.party_history.read()
    summary = outputs.switch_history.read()
    flow_dates = outputs.switch_flows.filled_partitions()[-1:]
    flows = outputs.switch_flows.read(flow_dates)

    def write(name: str, df: DataFrame) -> DataFrame:
        return store(df, f"{report_dir}/{name}")

    def write_scoreboards() -> None:
        scoreboard_df = write("scoreboard", scoreboard(totals, summary))
        write("scoreboard_formatted", format_scoreboard(scoreboard_df))

    texts, *_ = run_concurrently(
        outputs.spark,
        lambda: write(
            "texts", _render_latest_report(totals, summary, roster, templates)
        ),
        write_scoreboards,
        lambda: write("switch_matrix", switch_matrix(flows, roster)),
        lambda: write("net_migration", net_migration(summary, roster)),
        lambda: write("trend_series", trend_series(totals)),
    )
    return texts


def _render_latest_report(
    totals: DataFrame,
    summary: DataFrame,
    roster: Roster,
    templates: digests.DigestTemplates,
) -> DataFrame:
    """Render the latest date's digests. The most recent switch data may be from an earlier date."""
    latest = filter_latest(totals, TOTALS_DATE)
    report = (
        latest.select(col(TOTALS_DATE).alias(digests.REPORT_DATE), YEAR)
        .distinct()
        .withColumn(FLOWS_DATE, summary.agg(F.max(FLOWS_DATE)).scalar())
    )
    return digests.union_digests(
        amounts=digests.build_amounts_digest(
            history.get_latest_comparison(totals), templates
        ),
        donors=digests.build_donors_digest(latest, templates),
        switchers=digests.build_switchers_digest(report, summary, roster, templates),
    )


def export_history(
    table: StoredTable, order: history.HistoryOrder, export_dir: str
) -> str:
    """Export a history as CSV files, overwriting the previous export, and return ``export_dir``.

    Rows are sorted within and across files, so reading in file name order preserves the sort.
    """
    PublicFolder(table.spark, export_dir).write_parts(order.sort(table.read()))
    return export_dir


def export_dated_outputs(outputs: Outputs, export_dir: str) -> None:
    """Export each output partition as ``<date>_<output>.csv``, overwriting any existing file."""
    folder = PublicFolder(outputs.spark, export_dir)
    for name, table in outputs.dated.items():
        dates = sorted(map(date.fromisoformat, table.partitions()))
        folder.write_dated({name: table.read()}, dates)


def compare_district_totals(outputs: Outputs, *dates: date | str) -> DataFrame:
    """Compare the stored district totals of two dates, reading only those partitions.

    Dates may be ``yyyy-MM-dd`` or ``yyyyMMdd`` strings. Defaults to the latest two with data.
    """
    table = outputs.district_totals
    days = sorted({str(date.fromisoformat(str(day))) for day in dates})
    if dates and (len(days) != 2 or days - table.partitions().keys()):
        raise ValueError(
            f"name two different dates that have been processed, not {dates}"
        )
    days = days or table.filled_partitions()[-2:]
    return history.rank_district_changes(table.read(days[:-1]), table.read(days[-1:]))


def query_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the party and switch histories, write the report from them, and return its texts."""
    outputs = Outputs(spark, new_scratch_folder(spark))
    register = Register.load(spark, data_dir)
    output_dfs = build_dated_outputs(register, lookup=None)

    def write_history(spec: History) -> None:
        outputs.histories[spec.name].replace(spec.build(output_dfs[spec.source]))

    run_concurrently(
        spark,
        lambda: write_history(PARTY_HISTORY),
        lambda: write_history(SWITCH_HISTORY),
        lambda: nightly.store_dated(outputs.switch_flows, output_dfs["transfuges_od"]),
    )
    return daily_report(outputs, register.roster, new_scratch_folder(spark))


def query_export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the district history as sorted CSV, and return each record as it was written."""
    outputs = nightly.build_district_history(spark, data_dir, new_scratch_folder(spark))
    folder = export_history(
        outputs.district_history, history.DISTRICT_ORDER, new_scratch_folder(spark)
    )
    # The last five fields are numbers and a date, so they contain no embedded commas.
    record = col("record")
    tail = substring_index(record, ",", -5)
    tail_fields = split(tail, ",")
    return read_written_records(spark, folder).select(
        "row_no",
        left(record, length(record) - length(tail) - 1).alias("leading_fields"),
        tail_fields[0].try_cast("double").alias("pct_nouveaux_donateurs"),
        tail_fields[1].try_cast("double").alias("pct_cumulatif_nouveaux"),
        substring_index(record, ",", -3).alias("trailing_fields"),
    )


def query_district_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write district totals for the two latest dates and rank the districts by their change."""
    outputs = Outputs(spark, new_scratch_folder(spark))
    register = Register.load(spark, data_dir)
    latest_snapshots = register.on(register.latest_dates_with_gifts(2))
    totals = district_totals(latest_snapshots, load_lookup(spark, data_dir))
    nightly.store_dated(outputs.district_totals, totals)
    return compare_district_totals(outputs)
