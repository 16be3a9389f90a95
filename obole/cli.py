"""Command-line interface: ``python -m obole <command>``. Paths may use any Spark file system."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from obole import catalog
from obole.jobs import (
    archive,
    ledger,
    nightly,
    published,
    report,
    resume,
    retention,
    studies,
)
from obole.jobs.extract_folder import ExtractFolder
from obole.jobs.outputs import HISTORIES, Outputs
from obole.jobs.publish import Publication
from obole.plans import multi_party
from obole.plans.downloads import Deliveries
from obole.plans.geography import load_lookup
from obole.plans.published_files import PublishedFiles
from obole.plans.register import Register
from obole.roster import QUEBEC_ROSTER
from obole.session import build_session
from obole.sources.extract_files import EXTRACT_SUFFIX
from obole.sources.stored import superseded
from obole.sources.tables import read_roster, read_table
from obole.streaming.batches import FILES_PER_BATCH, Feed
from obole.streaming.first_seen import FirstSeenDonors
from obole.streaming.ingest import ExtractIngest
from obole.streaming.nightly import NightlyStream
from obole.streaming.weekly_totals import WeeklyDistrictTotals

MAX_DISPLAY_ROWS = 100

# Argument definitions shared by all commands. A command's function signature selects its arguments:
# parameters without a default become positional, and those with a default become options.
ARGUMENTS = {
    "name": {
        "help": "see the list command",
        "choices": catalog.discover_queries(),
        "metavar": "name",
    },
    "job": {"choices": ["nightly", "ingest", "first-seen", "weekly"]},
    "data": {"help": "folder of the input tables"},
    "output": {"help": "folder of the job's stored tables"},
    "extracts": {"help": "folder of dated extract files"},
    "postal_file": {"help": "the postal code file"},
    "archive_dir": {"help": "folder of the stored archive"},
    "published_dir": {"help": "folder of files named <date>_<output>.csv"},
    "landing": {"help": "Parquet folder in which new rows land"},
    "to": {"help": "folder to write to"},
    "parties": {
        "help": "folder of the two party tables (default: the parties of Québec)"
    },
    "suffix": {
        "help": "what follows the date in an extract's name (default: %(default)s)"
    },
    "multiline": {
        "help": "allow line breaks inside quoted fields",
        "action": "store_true",
    },
    "dated": {
        "help": "also publish the four outputs of each date",
        "action": "store_true",
    },
    "redo": {
        "help": "dates to process again",
        "nargs": "+",
        "type": date.fromisoformat,
    },
    "dates": {"help": "yyyy-MM-dd or yyyyMMdd (default: the two latest)", "nargs": 2},
    "cutoff_year": {"help": "the first year to keep", "type": int},
    "min_amount": {
        "help": "the smallest gift that counts (default: %(default)s)",
        "type": int,
    },
    "min_parties": {
        "help": "how many parties it takes (default: %(default)s)",
        "type": int,
    },
    "interval": {"help": "keep running and look this often, as in '10 minutes'"},
    "files_per_batch": {"help": "the most files to take at once", "type": int},
}


def query(spark: SparkSession, name: str, data: str, to: str | None = None) -> None:
    """Run a query, and show its first rows or write the full result to a new Parquet folder."""
    result_df = catalog.discover_queries()[name](spark, data)
    if to:
        result_df.write.parquet(to)
    else:
        _show(result_df)


def refresh(
    spark: SparkSession, data: str, output: str, redo: Sequence[date] = ()
) -> None:
    """Run the nightly job on the input tables."""
    nightly.run_nightly(spark, data, output, redo)


def finish(spark: SparkSession, data: str, output: str) -> None:
    """Process the dates that are incomplete according to the output_files table."""
    outputs = Outputs(spark, output)
    register = Register.load(spark, data)
    output_files_df = read_table(spark, data, "output_files")
    dates = resume.resume(register, load_lookup(spark, data), output_files_df, outputs)
    _show(resume.count_outputs(outputs, dates).orderBy("snapshot_date", "output_name"))
    try:
        resume.rebuild_histories_if_complete(register, outputs)
    except resume.MissingDates as error:
        raise SystemExit(
            f"the histories were not rebuilt: {error}; run refresh"
        ) from error


def file_snapshots(spark: SparkSession, data: str, archive_dir: str) -> None:
    """Ingest the contributions table into the archive."""
    archive.Archive(spark, archive_dir).add_snapshots(
        read_table(spark, data, "contributions")
    )


def file_downloads(
    spark: SparkSession,
    data: str,
    archive_dir: str,
    output: str | None = None,
    suffix: str = EXTRACT_SUFFIX,
) -> None:
    """Ingest the downloads into the archive, and refresh the output folder if one is given."""
    archive.Archive(spark, archive_dir).file_downloads(
        Deliveries.load(spark, data, suffix)
    )
    if output:
        _refresh_from_archive(spark, data, archive_dir, output)


def file_extracts(
    spark: SparkSession,
    extracts: str,
    postal_file: str,
    data: str,
    output: str | None = None,
    parties: str | None = None,
    suffix: str = EXTRACT_SUFFIX,
    multiline: bool = False,
    redo: Sequence[date] = (),
) -> None:
    """Ingest new extracts into the input tables, and refresh the output folder if one is given."""
    roster = read_roster(spark, parties) if parties else QUEBEC_ROSTER
    ExtractFolder(spark, extracts, postal_file, roster, suffix, multiline).file_in(
        data, redo
    )
    if output:
        _refresh_from_archive(spark, data, data, output)


def adopt(
    spark: SparkSession, published_dir: str, output: str, data: str | None = None
) -> None:
    """Import externally produced per-date CSV outputs, skipping dates in the input tables."""
    files = PublishedFiles.in_folder(spark, published_dir)
    extract_dates = Register.load(spark, data).versions if data else ()
    print(
        f"adopted {published.import_published_outputs(files, Outputs(spark, output), extract_dates)} files"
    )


def publish(spark: SparkSession, data: str, published_dir: str) -> None:
    """Write the missing dates and the three full history tables to the public CSV folder."""
    Publication(spark, published_dir).update(
        Register.load(spark, data), load_lookup(spark, data)
    )


def publish_extracts(
    spark: SparkSession,
    extracts: str,
    postal_file: str,
    published_dir: str,
    parties: str | None = None,
    suffix: str = EXTRACT_SUFFIX,
    multiline: bool = False,
) -> None:
    """Run publish directly from a folder of extract files."""
    roster = read_roster(spark, parties) if parties else QUEBEC_ROSTER
    folder = ExtractFolder(spark, extracts, postal_file, roster, suffix, multiline)
    folder.publish(Publication(spark, published_dir))


def verify(spark: SparkSession, output: str) -> None:
    """Reconcile the stored totals and summaries with their detail rows; fail on any mismatch."""
    mismatches_df = published.find_reconciliation_mismatches(Outputs(spark, output))
    if not mismatches_df.isEmpty():
        _show(mismatches_df)
        raise SystemExit("the stored outputs disagree")


def daily_report(spark: SparkSession, data: str, output: str, to: str) -> None:
    """Write the report for the latest date, and print its three digests."""
    digests_df = report.daily_report(
        Outputs(spark, output), read_roster(spark, data), to
    )
    print("\n\n".join(row.digest for row in digests_df.orderBy("kind").collect()))


def export(spark: SparkSession, output: str, to: str, dated: bool = False) -> None:
    """Export the three history tables as sorted CSV, and print their paths."""
    outputs = Outputs(spark, output)
    for history in HISTORIES:
        table = outputs.histories[history.name]
        folder = f"{to}/{history.published_name}"
        print(report.export_history(table, history.order, folder))
    if dated:
        report.export_dated_outputs(outputs, to)


def movers(spark: SparkSession, output: str, dates: Sequence[str] = ()) -> None:
    """Show the districts whose totals increased the most between two dates."""
    _show(
        report.compare_district_totals(Outputs(spark, output), *dates).orderBy("row_no")
    )


def multi_party_donors(
    spark: SparkSession,
    data: str,
    output: str,
    min_amount: int = multi_party.MIN_AMOUNT,
    min_parties: int = multi_party.MIN_PARTIES,
) -> None:
    """Analyse the latest snapshot for donors who contribute to multiple parties in one year."""
    register = Register.load(spark, data)
    _show(studies.analyse_multi_party(register, output, min_amount, min_parties))


def merge_ledger(
    spark: SparkSession, data: str, output: str, redo: Sequence[date] = ()
) -> None:
    """Merge new or corrected snapshots into the ledger."""
    ledger.merge_into_ledger(Register.load(spark, data), output, redo)


def purge_posts(
    spark: SparkSession, output: str, cutoff_year: int, data: str | None = None
) -> None:
    """Purge old posts from the stored timeline, first storing the posts table if one is given."""
    timeline = retention.Timeline(spark, output)
    if data:
        timeline.store(read_table(spark, data, "posts"))
    _show(timeline.purge(cutoff_year))


def stream(
    spark: SparkSession,
    job: str,
    landing: str,
    data: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Run a streaming job over a landing folder, resuming from its checkpoint."""
    source = Feed(landing, files_per_batch, interval)
    roster = read_roster(spark, data)
    match job:
        case "nightly":
            streaming_query = NightlyStream(spark, output).start(
                source, roster, load_lookup(spark, data)
            )
        case "ingest":
            read_downloads = partial(read_table, spark, data, "downloads")
            streaming_query = ExtractIngest(spark, output).start(
                source, read_downloads, roster
            )
        case "first-seen":
            streaming_query = FirstSeenDonors(spark, output).start(source, roster)
        case "weekly":
            lookup_df = load_lookup(spark, data)
            streaming_query = WeeklyDistrictTotals(spark, output).start(
                source, roster, lookup_df
            )
    streaming_query.awaitTermination()


def unused_folders(spark: SparkSession, output: str) -> None:
    """List the data folders that are no longer referenced by any table and can be deleted."""
    for folder in superseded(spark, output):
        print(folder)


COMMANDS = (
    query,
    refresh,
    finish,
    file_snapshots,
    file_downloads,
    file_extracts,
    adopt,
    publish,
    publish_extracts,
    verify,
    daily_report,
    export,
    movers,
    multi_party_donors,
    merge_ledger,
    purge_posts,
    stream,
    unused_folders,
)


def _refresh_from_archive(
    spark: SparkSession, data: str, archive_dir: str, output: str
) -> None:
    snapshot_archive = archive.Archive(spark, archive_dir)
    outputs = Outputs(spark, output)
    roster = read_roster(spark, data)
    lookup_df = load_lookup(spark, data)
    archive.refresh_from_archive(snapshot_archive, roster, lookup_df, outputs)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, **ARGUMENTS[parameter.name]
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="obole", description="Analyse political contributions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        _add_command_arguments(
            subparsers.add_parser(name, help=summary, description=summary), command
        )

    arguments = vars(parser.parse_args(argv))
    if command := arguments.pop("command"):
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("obole").setLevel(logging.INFO)
        command(build_session(), **arguments)
    else:
        for name, function in catalog.discover_queries().items():
            print(f"{name:31}{function.__doc__.splitlines()[0]}")
