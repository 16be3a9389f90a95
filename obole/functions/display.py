"""Locale-independent text formatting for reports."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    struct,
)

from obole.functions.arithmetic import divide_half_even, round_half_even

NULL_TEXT = "NA"


def as_text(value: Column) -> Column:
    """Cast a value to a string, using ``NA`` for null."""
    return coalesce(value.cast("string"), lit(NULL_TEXT))


def format_thousands(integer: Column) -> Column:
    """Format an integer with spaces as thousands separators: ``12345`` becomes ``12 345``."""
    return regexp_replace(integer.cast("string"), r"(?<=\d)(?=(?:\d{3})+$)", " ")


def format_dollars(amount: Column) -> Column:
    """Format an amount in whole dollars: ``12345.40`` becomes ``12 345$``."""
    return concat(format_thousands(round_half_even(amount)), lit("$"))


def format_percentage(numerator: Column, denominator: Column) -> Column:
    """Format the ratio of two counts as a percentage with one decimal place, e.g. ``25.0%``."""
    tenths = divide_half_even(numerator * 1000, denominator)
    return format_string("%s.%s%%", floor(tenths / 10), tenths % 10)


def pad_text(value: Column, width: int, align_left: bool = False) -> Column:
    """Pad a value with spaces to ``width``. Unlike ``lpad``, this never truncates."""
    return format_string(f"%{'-' if align_left else ''}{width}s", as_text(value))


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{field}`` with the given value, falling back to the column of that name."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field:
            parts.append(as_text(values[field] if field in values else col(field)))
    return concat(*parts)


def concat_ordered(text: Column, order_by: Sequence[Column], separator: str) -> Column:
    """Aggregate: concatenate a small group's non-null strings, sorted ascending by ``order_by``."""
    items = sort_array(collect_list(struct(*order_by, text.alias("text"))))
    return array_join(items["text"], separator)
