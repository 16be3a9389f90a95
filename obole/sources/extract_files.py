"""Readers for the raw extracts and postal code file, both semicolon-separated Windows-1252.

Files are read line by line, so a large file can be split across many tasks.
"""

import logging
import re
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, lit, replace, split

from obole.columns import DATE, EXTRACT_FIELDS, LOOKUP_POSTAL, POSTAL_FIELDS
from obole.functions.delimited import QUOTE, SEPARATOR, decode_windows_1252
from obole.functions.parsing import DATE_PATTERN, parse_filename_date, missing_to_null
from obole.operators.records import matches_layout, has_fields, parse_lines, with_layout
from obole.sources.filesystem import Folder, split_path
from obole.sources.text_lines import read_lines, read_records, strip_carriage_return

EXTRACT_SUFFIX = "contributions.csv"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractFiles:
    """The result of reading a folder of extracts."""

    rows: DataFrame
    malformed_lines: DataFrame
    dates: list[date]
    rejected_files: list[str]


def list_dated_files(spark: SparkSession, folder: str, suffix: str) -> dict[date, str]:
    """List files named with a valid date plus ``suffix``, keyed by date. Others are ignored."""
    parent, folder_name = split_path(folder)
    names = Folder(spark, folder).names()
    if not names and not Folder(spark, parent).has(folder_name):
        raise FileNotFoundError(f"there is no folder {folder}")
    return parse_dated_names(names, suffix)


def parse_dated_names(names: Iterable[str], suffix: str) -> dict[date, str]:
    """Return the ``names`` that consist of a valid date plus ``suffix``, keyed by date."""
    files_by_date = {}
    for name in names:
        if match := re.fullmatch(f"({DATE_PATTERN}){re.escape(suffix)}", name):
            try:
                files_by_date[date.fromisoformat(match[1])] = name
            except ValueError:
                log.warning("ignoring %s: there is no such day", name)
    return files_by_date


def list_extracts(spark: SparkSession, folder: str, suffix: str) -> dict[date, str]:
    """List a folder's extracts by date, logging a warning if no file matches ``suffix``."""
    files_by_date = list_dated_files(spark, folder, suffix)
    if not files_by_date:
        log.warning("no file in %s is named by a date and then %r", folder, suffix)
    return files_by_date


def read_extracts(
    spark: SparkSession,
    folder: str,
    suffix: str = EXTRACT_SUFFIX,
    multiline: bool = False,
    dates: Container[date] | None = None,
) -> ExtractFiles:
    """Read the extracts in ``folder`` as one table of strings, optionally filtered to ``dates``.

    Columns may be in any order; a file missing a required column is rejected. ``multiline`` allows
    line breaks inside quotes at the cost of an extra pass. In both modes, an unmatched quote makes
    only its own line malformed.
    """
    files_by_date = list_extracts(spark, folder, suffix)
    names = [
        name for day, name in files_by_date.items() if dates is None or day in dates
    ]
    headers = _read_file_headers(spark, folder, names, EXTRACT_FIELDS)
    valid_files = [
        row.file_name for row in headers.filter(has_fields(EXTRACT_FIELDS)).collect()
    ]
    rejected_files = sorted(set(names) - set(valid_files))
    for name in rejected_files:
        log.warning(
            "rejecting %s: it lacks one of the columns %s", name, EXTRACT_FIELDS
        )

    dated_headers = headers.withColumn(
        DATE, parse_filename_date(col("file_name"), suffix)
    )
    lines = _read_lines(spark, folder, valid_files, dated_headers, multiline)
    return ExtractFiles(
        rows=parse_lines(lines, EXTRACT_FIELDS).select(DATE, *EXTRACT_FIELDS),
        malformed_lines=lines.filter(~matches_layout()).select(DATE, "line_bytes"),
        dates=[day for day, name in files_by_date.items() if name in valid_files],
        rejected_files=rejected_files,
    )


def read_postal_file(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the postal code file. ``line_no`` preserves file order regardless of input splits.

    The postal code and district columns are required; a missing municipality or region is null.
    Malformed lines trigger a warning and are kept in ``malformed_line``. Each gets a best-effort
    postal code and a null district, so that a later line for the same code cannot replace it.
    """
    folder, name = split_path(path)
    header = _read_file_headers(spark, folder, [name], POSTAL_FIELDS)
    required = POSTAL_FIELDS[:3]
    if header.filter(has_fields(required)).isEmpty():
        raise ValueError(f"{path} lacks one of the columns {required}")
    lines = _read_lines(spark, folder, [name], header, multiline)
    fields = split(
        replace(decode_windows_1252(col("line_bytes")), lit(QUOTE)), SEPARATOR
    )
    malformed = lines.filter(~matches_layout()).select(
        "line_no",
        missing_to_null(get(fields, col("layout")[LOOKUP_POSTAL] - 1)).alias(
            LOOKUP_POSTAL
        ),
        col("line_bytes").alias("malformed_line"),
    )
    if count := malformed.count():
        log.warning(
            "%s has %d malformed lines, which give their codes no district", path, count
        )
    parsed = parse_lines(lines, POSTAL_FIELDS).select("line_no", *POSTAL_FIELDS)
    return parsed.unionByName(malformed, allowMissingColumns=True)


def _read_file_headers(
    spark: SparkSession, folder: str, names: list[str], fields: Sequence[str]
) -> DataFrame:
    """Return the name, header and column layout of each file."""
    read_first_line = Folder(spark, folder).first_line
    headers = {
        "file_name": pa.array(names, pa.string()),
        "header_line": pa.array(map(read_first_line, names), pa.binary()),
    }
    return with_layout(spark.createDataFrame(pa.table(headers)), fields)


def _read_lines(
    spark: SparkSession,
    folder: str,
    names: list[str],
    headers: DataFrame,
    multiline: bool,
) -> DataFrame:
    """Read the data lines of the named files, joined to their file metadata in ``headers``."""

    def read_files(file_names: list[str]) -> DataFrame:
        # There is at most one file per date, so the file metadata is small enough to broadcast.
        return read_lines(spark, folder, file_names).join(
            broadcast(headers), "file_name"
        )

    def is_valid(line: Column) -> Column:
        return matches_layout(strip_carriage_return(line))

    lines = (
        read_records(read_files, names, SEPARATOR, is_valid)
        if multiline
        else read_files(names)
    )
    return (
        lines.withColumn("line_bytes", strip_carriage_return(col("line_bytes")))
        .filter(col("line_bytes") != col("header_line"))
        .drop("header_line")
    )
