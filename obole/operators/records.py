"""Parse raw delimited lines into named string columns using each file's header layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    struct,
    transform,
)

from obole.functions import delimited
from obole.functions.evaluation import prevent_inlining
from obole.functions.parsing import missing_to_null


def with_layout(files_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a ``layout`` struct parsed from each file's ``header_line``.

    The struct holds the column count as ``width`` and, for each of ``fields``, the 1-based position
    of the first header column whose normalized name matches, or 0 if none does.
    """
    names = col("_names")
    positions = [
        array_position(names, field).cast("int").alias(field) for field in fields
    ]
    normalized_names = transform(
        delimited.parse_header(col("header_line")), delimited.snake_case
    )
    return (
        files_df.withColumn("_names", prevent_inlining(normalized_names))
        .withColumn("layout", struct(array_size(names).alias("width"), *positions))
        .drop("_names")
    )


def has_fields(fields: Sequence[str]) -> Column:
    """Check whether ``layout`` has a column position for each of ``fields``."""
    positions = array(*[col("layout")[field] for field in fields])
    return coalesce(array_min(positions) > 0, lit(False))


def matches_layout(line: Column | None = None) -> Column:
    """Check that a line (default ``line_bytes``) has valid quoting and ``layout.width`` fields."""
    n_fields = delimited.count_fields(col("line_bytes") if line is None else line)
    return coalesce(n_fields == col("layout.width"), lit(False))


def parse_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``line_bytes`` and ``layout`` with the parsed ``fields``, dropping malformed lines."""
    field_cols = {
        field: missing_to_null(get("_values", col("layout")[field] - 1))
        for field in fields
    }
    return (
        lines_df.withColumn("_text", delimited.decode_windows_1252(col("line_bytes")))
        .withColumn("_values", prevent_inlining(delimited.split_fields(col("_text"))))
        .filter(array_size("_values") == col("layout.width"))
        .withColumns(field_cols)
        .drop("line_bytes", "layout", "_text", "_values")
    )
