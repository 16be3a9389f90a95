"""Parsers for the register's string fields. Invalid input becomes null and never fails a job."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    replace,
    translate,
    trim,
    when,
)

# Strings that represent null in the published files.
NULL_MARKERS = ("", "NA")

YEAR_PATTERN = r"\A *[0-9]{4} *\z"
AMOUNT_PATTERN = r"\A *[+-]?[0-9]{1,15}(?:[.,][0-9]+)? *\z"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def missing_to_null(text: Column) -> Column:
    """Convert empty strings and the exact string ``NA`` to null, leaving other values unchanged."""
    return when(~text.isin(*NULL_MARKERS), text)


def parse_year(text: Column) -> Column:
    """Parse a four-digit year as an integer, ignoring surrounding spaces."""
    return when(text.rlike(YEAR_PATTERN), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma or point, rounding to cents (half away from zero)."""
    normalised = replace(text, lit(","), lit("."))
    return when(text.rlike(AMOUNT_PATTERN), normalised.try_cast("decimal(18,2)"))


def parse_filename_date(file_name: Column, suffix: str) -> Column:
    """Parse the date from a name of exactly ``yyyy-MM-dd`` plus ``suffix``; null if invalid."""
    pattern = rf"\A({DATE_PATTERN}){re.escape(suffix)}\z"
    return regexp_extract(file_name, pattern, 1).try_cast("date")


def normalise_postal_code(code: Column) -> Column:
    """Upper-case the ASCII letters of a postal code and remove spaces and hyphens."""
    return translate(code, "abcdefghijklmnopqrstuvwxyz -", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def normalise_name(name: Column) -> Column:
    """Trim and lower-case a name for comparison."""
    return lower(trim(name))
