"""Helpers to avoid repeated expression evaluation, and Spark's maximum string size."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform

MAX_STRING_BYTES = 2**31 - 16


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer does not inline it into downstream filters."""
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return transform(array(value), lambda x: func(x))[0]
