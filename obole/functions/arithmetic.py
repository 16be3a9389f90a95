"""Sums, ratios and rounding. Monetary amounts use exact decimals; only ratios are doubles."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bround,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    shiftright,
    sort_array,
    transform,
    try_divide,
    when,
    zip_with,
)

MONEY_TYPE = "decimal(28,2)"


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate: sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)


def sum_strict(amount: Column, where: Column | None = None) -> Column:
    """Aggregate: sum the amounts in rows matching ``where``, returning null if any is null.

    Silently skipping an unparseable amount would look like a real decrease in the total.
    """
    is_included = lit(True) if where is None else where
    null_count = count_if(is_included & amount.isNull())
    return when(null_count == 0, sum_or_zero(when(is_included, amount)))


def single_value_or_null(value: Column | str) -> Column:
    """Aggregate: return the non-null value if exactly one row has one, otherwise null."""
    return when(count(value) == 1, F.max(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def category_shares(category_col: str, categories: Iterable, weight_col: str) -> Column:
    """Aggregate: return an array of each category's share of the total weight."""
    category_weights = [
        when(col(category_col) == value, col(weight_col)).otherwise(0)
        for value in categories
    ]
    return array(
        *[safe_divide(F.sum(weight), F.sum(weight_col)) for weight in category_weights]
    ).cast("array<double>")


def round_half_even(amount: Column) -> Column:
    """Round a decimal to a whole number using half-even (banker's) rounding."""
    return bround(amount, 0)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two counts and round half-even to an integer, without floating-point error."""
    quotient = call_function("div", dividend, divisor)
    should_round_up = 2 * (dividend % divisor) + quotient % 2 > divisor
    return quotient + should_round_up.cast("long")


def array_median(values: Column) -> Column:
    """Return the exact median of a non-empty array of decimals."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower = get(sorted_values, shiftright(size - 1, 1))
    upper = get(sorted_values, shiftright(size, 1))
    return (lower + upper) * lit(Decimal("0.5"))


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def vector_matrix_product(vector: Column, matrix: Column) -> Column:
    """Multiply a vector of doubles by a square matrix given as an array of rows."""

    def dot_with_column(_: Column, index: Column) -> Column:
        return array_sum(
            zip_with(vector, matrix, lambda value, row: value * get(row, index))
        )

    return transform(vector, dot_with_column)
