"""Build the three text digests that summarize each nightly snapshot, with one line per party."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, length, lit, substring

from obole.columns import DATE, FLOWS_DATE, OPEN_YEAR, PARTY, TOTAL, TOTALS_DATE, YEAR
from obole.functions.arithmetic import divide_half_even, round_half_even
from obole.functions.display import fill_template, concat_ordered, pad_text
from obole.plans.history import build_asof_comparison
from obole.plans.register import Register
from obole.plans.switching import compute_net_flows, switch_flows, switch_summary
from obole.plans.totals import party_totals
from obole.roster import Roster
from obole.session import materialize

REPORT_DATE = "report_date"


@dataclass(frozen=True)
class DigestTemplates:
    """Digest templates and formatting settings. Digests are truncated to ``max_length``."""

    amounts: str = (
        "Cumulatif {report_date} (différence {jours_hier} jour/{jours_lastweek}jours)\n\n{lines}"
    )
    amounts_line: str = (
        "{entite_politique}  {montant_cumulatif}$ ({diff_hier} / {diff_lastweek})"
    )
    donors: str = (
        "Nombre de donateurs au {report_date} (première fois à ce parti/% première fois)\n\n{lines}"
    )
    donors_line: str = (
        "{entite_politique}  {donateurs} ({nouveaux_donateurs} / {percent} %)"
    )
    switchers: str = (
        "Nombre de transfuges {last_year}-{year} au {report_date}\n"
        "Parti Entrants Sortants Solde\n"
        "{lines}"
        "(un transfuge donne à un parti par année en {last_year} et {year}"
        " et a changé entre {last_year} et {year})"
    )
    switchers_line: str = "{code} {arrivees}-{departs}={solde}\n"
    column_width: int = 3
    max_length: int = 276


FRENCH_TEMPLATES = DigestTemplates()


def build_amounts_digest(
    comparison: DataFrame, templates: DigestTemplates = FRENCH_TEMPLATES
) -> DataFrame:
    """Build a digest of party totals and their daily and weekly as-of changes for each date."""
    lines = concat_ordered(
        fill_template(templates.amounts_line), _order_by_total_desc(), "\n"
    )
    per_date = comparison.groupBy(
        col(TOTALS_DATE).alias(REPORT_DATE), "jours_hier", "jours_lastweek"
    ).agg(lines.alias("lines"))
    return _select_digest(per_date, fill_template(templates.amounts), templates)


def build_donors_digest(
    totals: DataFrame, templates: DigestTemplates = FRENCH_TEMPLATES
) -> DataFrame:
    """Build a digest of donor counts and first-time donor percentages for each date."""
    percent = divide_half_even(100 * col("nouveaux_donateurs"), col("donateurs"))
    line = fill_template(templates.donors_line, percent=percent)
    per_date = totals.groupBy(col(TOTALS_DATE).alias(REPORT_DATE)).agg(
        concat_ordered(line, _order_by_total_desc(), "\n").alias("lines")
    )
    return _select_digest(per_date, fill_template(templates.donors), templates)


def build_switchers_digest(
    reports: DataFrame,
    summary: DataFrame,
    roster: Roster,
    templates: DigestTemplates = FRENCH_TEMPLATES,
) -> DataFrame:
    """Build a digest of each party's incoming, outgoing and net switchers, in aligned columns.

    ``reports`` has one row per digest: its ``report_date``, its fiscal year, and the ``date`` used
    to join to ``summary``. A date with no switchers produces a digest with no party lines.
    """
    width = templates.column_width
    counts = {
        name: pad_text(col(name), width) for name in ("arrivees", "departs", "solde")
    }
    code = pad_text(roster.code(), width, align_left=True)
    line = fill_template(templates.switchers_line, code=code, **counts)
    lines = concat_ordered(line, [-col("solde"), col(PARTY)], "")
    per_date = compute_net_flows(summary).groupBy(FLOWS_DATE).agg(lines.alias("lines"))
    text = fill_template(
        templates.switchers,
        year=col(YEAR),
        last_year=col(YEAR) - 1,
        lines=coalesce("lines", lit("")),
    )
    return _select_digest(
        reports.join(broadcast(per_date), FLOWS_DATE, "left"), text, templates
    )


def union_digests(**digests: DataFrame) -> DataFrame:
    """Union the digest DataFrames, adding each digest's kind and character count."""
    labelled = [df.select(lit(kind).alias("kind"), "*") for kind, df in digests.items()]
    return reduce(DataFrame.unionByName, labelled).withColumn(
        "n_chars", length("digest")
    )


def _order_by_total_desc() -> list[Column]:
    return [col(TOTAL).isNull(), -round_half_even(col(TOTAL)), col(PARTY)]


def _select_digest(
    per_date: DataFrame, text: Column, templates: DigestTemplates
) -> DataFrame:
    return per_date.select(
        REPORT_DATE, substring(text, 1, templates.max_length).alias("digest")
    )


def _same_date_reports(df: DataFrame, date_col: str, year_col: str) -> DataFrame:
    """Build report rows that use ``date_col`` as both the report date and the switch flows date."""
    day = col(date_col)
    return df.select(
        day.alias(REPORT_DATE), col(year_col).alias(YEAR), day.alias(FLOWS_DATE)
    )


def query_amounts_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's digest of party totals and their daily and weekly as-of changes."""
    totals = materialize(party_totals(Register.load(spark, data_dir)))
    return build_amounts_digest(build_asof_comparison(totals))


def query_donors_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's digest of donor and first-time donor counts per party."""
    return build_donors_digest(party_totals(Register.load(spark, data_dir)))


def query_switchers_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's digest of incoming, outgoing and net switchers per party."""
    register = Register.load(spark, data_dir)
    reports = _same_date_reports(register.open_years.dropna(), DATE, OPEN_YEAR)
    return build_switchers_digest(
        reports, switch_summary(switch_flows(register)), register.roster
    )


def query_snapshot_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three digests for every snapshot, for backfilling missed nightly publications."""
    register = Register.load(spark, data_dir).prepared()
    totals = materialize(party_totals(register))
    summary = switch_summary(switch_flows(register))
    reports = _same_date_reports(totals, TOTALS_DATE, YEAR).distinct()
    return union_digests(
        amounts=build_amounts_digest(build_asof_comparison(totals)),
        donors=build_donors_digest(totals),
        switchers=build_switchers_digest(reports, summary, register.roster),
    )
