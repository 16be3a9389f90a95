"""Bounded edit distance that runs in linear time on long strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    encode,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log2,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from obole.functions.evaluation import let

LONG_TEXT_BYTES = 120
CODE_POINT_BYTES = 4


def edit_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Return the Levenshtein distance in code points, or -1 if it exceeds ``max_distance``.

    Spark's built-in function is faster for short strings, but quadratic even with a threshold.
    """
    is_short = octet_length(left) <= LONG_TEXT_BYTES
    utf32_pair = struct(
        encode(left, "UTF-32").alias("one"), encode(right, "UTF-32").alias("other")
    )
    long_text_distance = let(
        utf32_pair,
        lambda pair: _landau_vishkin_distance(pair["one"], pair["other"], max_distance),
    )
    return when(is_short, levenshtein(left, right, max_distance)).otherwise(
        long_text_distance
    )


def _landau_vishkin_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Compute the edit distance of fixed-width encoded strings using Landau-Vishkin (1989).

    For each edit count and diagonal (the offset between the strings), only the furthest position
    reached in ``left`` is stored. Matching runs are skipped by comparing whole blocks of bytes.
    """
    left_length, right_length = (
        (length(x) / CODE_POINT_BYTES).cast("int") for x in (left, right)
    )

    def get_block(text: Column, start: Column, size: Column) -> Column:
        return substring(text, start * CODE_POINT_BYTES + 1, size * CODE_POINT_BYTES)

    def extend_match(start: Column, diagonal: Column, end: Column) -> Column:
        def advance(pos: Column, size: Column) -> Column:
            is_equal = get_block(left, pos, size) == get_block(
                right, pos + diagonal, size
            )
            return when((pos + size <= end) & is_equal, pos + size).otherwise(pos)

        exponents = sequence(log2(left_length + 1).cast("int"), lit(0))
        return aggregate(
            transform(exponents, lambda n: F.pow(2, n).cast("int")), start, advance
        )

    def update_state(state: Column, edits: Column) -> Column:
        def extend_diagonal(reach: Column, index: Column) -> Column:
            diagonal = index - max_distance
            end = least(left_length, right_length - diagonal)
            insert_reach = get(state["reach"], index - 1)
            delete_reach = get(state["reach"], index + 1)
            start = least(greatest(reach + 1, insert_reach, delete_reach + 1), end)
            is_reachable = (F.abs(diagonal) <= edits) & (
                end >= greatest(-diagonal, lit(0))
            )
            return when(is_reachable, extend_match(start, diagonal, end))

        next_state = _state(transform(state["reach"], extend_diagonal), edits)
        return when(is_complete(state), state).otherwise(next_state)

    def is_complete(state: Column) -> Column:
        return (
            get(state["reach"], right_length - left_length + max_distance)
            == left_length
        )

    initial_state = _state(array_repeat(lit(-1), 2 * max_distance + 1), lit(0))
    return aggregate(
        sequence(lit(0), lit(max_distance)),
        initial_state,
        update_state,
        lambda state: when(is_complete(state), state["edits"]).otherwise(-1),
    )


def _state(reach: Column, edits: Column) -> Column:
    return struct(reach, edits).cast("struct<reach: array<int>, edits: int>")
