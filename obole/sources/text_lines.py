"""Read text files as ordered lines, and reassemble multiline records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    decode,
    explode,
    floor,
    inline,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    url_decode,
    when,
)

from obole.functions.delimited import QUOTE, count_byte
from obole.functions.evaluation import MAX_STRING_BYTES
from obole.operators.joins import broadcast_if_small
from obole.session import materialize

FILE = "file_name"
LINE_NO = "line_no"
LINE = "line_bytes"
LINES_PER_BLOCK = 64


def read_lines(spark: SparkSession, folder: str, file_names: list[str]) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_bytes``. ``line_no`` sorts in file order."""
    position = struct(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    return spark.read.text(
        [f"{folder}/{name}" for name in file_names], lineSep="\n"
    ).select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(FILE),
        position.alias(LINE_NO),
        col("value").cast("binary").alias(LINE),
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return that a CRLF line ending leaves on a binary line."""
    carriage_return = (substring(line, -1, 1) == lit(b"\r")).cast("int")
    return substring(line, 1, length(line) - carriage_return)


def read_records(
    reader: Callable[[list[str]], DataFrame],
    file_names: list[str],
    separator: str,
    is_valid: Callable[[Column], Column],
) -> DataFrame:
    """Read ``file_names`` with ``reader``, merging lines split by a newline in a quoted field.

    A line with an unclosed quoted field starts a record if the next line with an odd quote count
    closes it. Stray quotes can look the same, so lines are merged only if the merged record passes
    ``is_valid`` and at most half of the individual lines do. ``is_valid`` may use any extra columns
    from ``reader``, which must be constant within a file.

    Only the positions of lines with an odd quote count and the lines of multiline records are
    shuffled. Files with no such lines are read as is.
    """
    odd_quote_rows = (
        reader(file_names)
        .filter(_has_odd_quote_count())
        .select(FILE)
        .distinct()
        .collect()
    )
    odd_quote_files = {row[FILE] for row in odd_quote_rows}
    balanced_df = reader([name for name in file_names if name not in odd_quote_files])
    if not odd_quote_files:
        return balanced_df

    lines_df = _with_line_numbers(materialize(reader(sorted(odd_quote_files))))
    is_record = (2 * count_if(is_valid(col(LINE))) <= count("*")) & (
        F.sum(length(LINE) + 1) <= MAX_STRING_BYTES
    )
    ranges_df = (
        _range_join(lines_df, _find_quoted_ranges(lines_df, separator), "inner")
        .groupBy(FILE, "first", "last")
        .agg(is_record.alias("is_record"))
        .filter("is_record")
    )
    joined_df = _range_join(lines_df, ranges_df, "left")

    fragments = col("pieces")
    merged = col("joined")
    merged_record = array(
        struct(fragments[0][LINE_NO].alias(LINE_NO), merged.alias(LINE))
    )
    text = array_join(fragments[LINE].cast("array<string>"), "\n")
    multiline_df = (
        joined_df.filter(col("first").isNotNull())
        .groupBy("first", *balanced_df.drop(LINE_NO, LINE).columns)
        .agg(sort_array(collect_list(struct(LINE_NO, LINE))).alias("pieces"))
        .withColumn("joined", text.cast("binary"))
        .select("*", inline(when(is_valid(merged), merged_record).otherwise(fragments)))
    )
    single_line_df = joined_df.filter(col("first").isNull())
    return balanced_df.union(single_line_df.select(balanced_df.columns)).union(
        multiline_df.select(balanced_df.columns)
    )


def _has_odd_quote_count() -> Column:
    return count_byte(col(LINE), QUOTE) % 2 == 1


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``number``, a consecutive per-file line index computed from the input split sizes."""
    split = col(LINE_NO)["split"]
    row_id = col(LINE_NO)["place"]
    lines_before = F.sum("size").over(Window.partitionBy(FILE).orderBy("split")) - col(
        "size"
    )
    offsets_df = (
        lines_df.groupBy(FILE, split.alias("split"))
        .agg(count("*").alias("size"), F.min(row_id).alias("start"))
        .select(FILE, "split", (lines_before - col("start")).alias("shift"))
    )
    return (
        lines_df.withColumn("split", split)
        .join(broadcast_if_small(materialize(offsets_df)), [FILE, "split"])
        .withColumn("number", row_id + col("shift"))
    )


def _find_quoted_ranges(lines_df: DataFrame, separator: str) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each candidate multiline record."""
    quoted_content = '(?:[^"]++|"")*+'
    field = f'(?:"{quoted_content}"|[^"{separator}]*+)'
    text = decode(LINE, "ISO-8859-1")
    odd_quote_df = lines_df.filter(_has_odd_quote_count()).select(
        FILE,
        col("number").alias("first"),
        text.rlike(rf'\A(?:{field}{separator})*+"{quoted_content}\z').alias("opens"),
        text.rlike(rf'\A{quoted_content}"(?:{separator}{field})*+\r?\z').alias(
            "closes"
        ),
    )
    file_window = Window.partitionBy(FILE).orderBy("first")
    paired_df = odd_quote_df.withColumns(
        {
            "last": lead("first").over(file_window),
            "is_pair": col("opens") & lead("closes", 1, False).over(file_window),
            "rank": row_number().over(file_window),
        }
    )
    # A line that closes one record cannot open the next, so keep every other pair in a chain.
    chain_start = F.max(when(~col("is_pair"), col("rank")).otherwise(0)).over(
        file_window
    )
    return paired_df.withColumn("step", col("rank") - chain_start).filter(
        col("step") % 2 == 1
    )


def _range_join(lines_df: DataFrame, ranges_df: DataFrame, how: str) -> DataFrame:
    """Join each line to its enclosing range, binning line numbers to allow an equi-join."""

    def bin_id(column: str) -> Column:
        return floor(col(column) / LINES_PER_BLOCK)

    bins = explode(sequence(bin_id("first"), bin_id("last"))).alias("block")
    bins_df = materialize(
        ranges_df.select(col(FILE).alias("range_file"), "first", "last", bins)
    )
    join_condition = (
        (col(FILE) == col("range_file"))
        & (bin_id("number") == col("block"))
        & col("number").between(col("first"), col("last"))
    )
    return lines_df.join(broadcast_if_small(bins_df), join_condition, how)
