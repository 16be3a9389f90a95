"""Import previously published CSV outputs and reconcile the stored outputs."""

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, when, xxhash64

from obole.columns import PARTY, TOTAL, TOTALS_DATE
from obole.jobs.nightly import rebuild_histories, store_dated
from obole.jobs.outputs import Outputs
from obole.plans.published_files import OUTPUT_DATE, PublishedFiles
from obole.plans.register import Register
from obole.plans.switching import switch_summary
from obole.session import materialize, run_concurrently, new_scratch_folder
from obole.sources.stored import PartitionedTable, StoredTable

METRIC_TYPE = "decimal(38,2)"
ADDITIVE_COLUMNS = (
    TOTAL,
    "donateurs",
    "anciens_donateurs",
    "nouveaux_donateurs",
    "cumulatif_anciens",
    "cumulatif_nouveaux",
)

log = logging.getLogger(__name__)


def quarantine_bad_lines(files: PublishedFiles, output_dir: str) -> StoredTable:
    """Write invalid lines to the quarantine table, unless it already holds the same lines."""
    lines = materialize(files.bad_lines())
    location = f"{output_dir}/quarantine/published_lines"
    table = StoredTable(lines.sparkSession, location, lines.schema)
    checksum = bit_xor(xxhash64(*lines.columns))
    fingerprint = list(lines.agg(count("*"), checksum).first())
    if fingerprint != table.manifest.read().get("content"):
        table.replace(lines, content=fingerprint)
    return table


def import_published_outputs(
    files: PublishedFiles, outputs: Outputs, extract_dates: Iterable[date] = ()
) -> int:
    """Import valid rows as is from published files, whose source extracts may no longer exist.

    Skips ``extract_dates`` and outputs that are already stored. An imported date is included in
    the histories but not marked done, so it is overwritten if its extract arrives later.
    Returns the number of files imported.
    """
    excluded_dates = outputs.done().keys() | set(extract_dates)

    def get_new_dates(name: str, days: set[date]) -> list[date]:
        partitions = outputs.dated[name].partitions()
        return sorted(
            day for day in days - excluded_dates if str(day) not in partitions
        )

    def import_output(name: str, days: list[date]) -> None:
        table = outputs.dated[name]
        store_dated(table, files.rows(name).filter(col(table.column).isin(days)), days)

    quarantine_bad_lines(files, outputs.folder)
    new_dates = {
        name: get_new_dates(name, days) for name, days in files.accepted_dates().items()
    }
    if writes := [
        partial(import_output, name, days) for name, days in new_dates.items() if days
    ]:
        outputs.mark_histories_stale()
        run_concurrently(outputs.spark, *writes)
    else:
        log.warning("no published file could be adopted")
    rebuild_histories(outputs)
    return sum(map(len, new_dates.values()))


def find_reconciliation_mismatches(outputs: Outputs) -> DataFrame:
    """Return summary metrics that differ from their aggregated detail; empty if all reconcile.

    Party totals are checked against district totals, and switch summaries against flows, for
    dates present in both. A party missing from one side counts as 0, and equality is null-safe.
    """
    agg_exprs = [
        when(count(name) == count("*"), F.sum(col(name).cast(METRIC_TYPE))).alias(name)
        for name in ADDITIVE_COLUMNS
    ]
    district_sums = (
        outputs.district_totals.read().groupBy(TOTALS_DATE, PARTY).agg(*agg_exprs)
    )
    flow_sums = switch_summary(
        outputs.switch_flows.read().withColumn("n", col("n").cast(METRIC_TYPE))
    )
    mismatches = _reconcile_totals(
        outputs.party_totals, outputs.district_totals, district_sums
    )
    return mismatches.union(
        _reconcile_totals(outputs.switch_summary, outputs.switch_flows, flow_sums)
    )


def _reconcile_totals(
    summary: PartitionedTable, detail: PartitionedTable, detail_sums: DataFrame
) -> DataFrame:
    dates = sorted(summary.partitions().keys() & detail.partitions().keys())
    measures = detail_sums.drop(summary.column, PARTY).columns

    def unpivot(df: DataFrame, side: str) -> DataFrame:
        return (
            df.filter(col(summary.column).isin(list(map(date.fromisoformat, dates))))
            .unpivot(
                [col(summary.column).alias(OUTPUT_DATE), PARTY],
                [col(measure).cast(METRIC_TYPE).alias(measure) for measure in measures],
                "measure",
                f"{side}_value",
            )
            .withColumn(f"in_{side}", lit(True))
        )

    join_keys = [OUTPUT_DATE, PARTY, "measure"]
    joined = unpivot(summary.read(), "summary").join(
        unpivot(detail_sums, "detail"), join_keys, "full"
    )
    value_cols = [
        when(col(f"in_{side}"), col(f"{side}_value"))
        .otherwise(0)
        .alias(f"{side}_value")
        for side in ("summary", "detail")
    ]
    comparison = joined.select(
        *join_keys, *value_cols, col("in_summary").isNotNull().alias("in_summary")
    )
    return comparison.filter(~col("summary_value").eqNullSafe(col("detail_value")))


def query_validate_published_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published files are dated outputs and how many valid rows each contains."""
    files = PublishedFiles.load(spark, data_dir)
    quarantine_bad_lines(files, new_scratch_folder(spark))
    return files.validate()


def query_adopt_published_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import published dates that have no extract, and return reconciliation mismatches."""
    outputs = Outputs(spark, new_scratch_folder(spark))
    extract_dates = Register.load(spark, data_dir).versions
    import_published_outputs(
        PublishedFiles.load(spark, data_dir), outputs, extract_dates
    )
    return find_reconciliation_mismatches(outputs)
