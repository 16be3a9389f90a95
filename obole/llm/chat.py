"""Format chat turns as training text with a loss mask, and parse that text back into turns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)

from obole.functions.evaluation import let
from obole.llm.chat_layouts import LayoutRegistry
from obole.llm.streamed_digests import digest_parts
from obole.operators.joins import broadcast_if_small, join_null_safe
from obole.operators.ordering import with_running_total
from obole.session import written

ESCAPE = "\\"
ROLE_END = "\n"
READ_CHUNK_CHARS = 2048
TURNS_PER_PART = 2048
UNNUMBERED_PART = 2**63 - 1
MAX_AGGREGATED_CHARS = 32 << 20

DIGEST_COLUMNS = {"lines": "turns_sha256", "trained": "loss_sha256"}
COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
AUDIT_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, the role, a newline, the text and ``end``.

    Backslashes and control strings in roles and texts are escaped as a backslash and a digit. The
    escaping is reversible and prevents message content from injecting a turn.
    """

    start: str = "<turn>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = (self.start, self.end)
        if self.start in self.end or self.end in self.start:
            raise ValueError("neither marker may be part of the other")
        if any(
            ESCAPE in marker or ROLE_END in marker or marker[0].isdigit()
            for marker in markers
        ):
            raise ValueError(
                "no marker may hold a backslash or line break, or start with a digit"
            )
        for first, second in product(markers, markers):
            if any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            ):
                raise ValueError("no marker may end the way that a marker starts")

    def header(self, role: Column) -> Column:
        """Build the turn header: the start marker, the escaped role and a newline."""
        escaped = _escape(role, (self.start, self.end, ROLE_END))
        return concat(lit(self.start), escaped, lit(ROLE_END))

    def escape(self, text: Column) -> Column:
        return _escape(text, (self.start, self.end))

    def unescape(self, text: Column) -> Column:
        """Restore an escaped role or text to its original value."""
        for code, control in reversed(
            list(enumerate((ESCAPE, self.start, self.end, ROLE_END)))
        ):
            text = replace(text, lit(f"{ESCAPE}{code}"), lit(control))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            fields = split(substr(turn, lit(len(self.start) + 1)), ROLE_END, 2)
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, rf"\Q{self.end}\E"), ""), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each span.

        Locating a code point requires a scan from the start of the string, so the text is first
        split into chunks. This keeps the cost linear regardless of the number of spans.
        """

        def read_span(chunks: Column, span: Column) -> Column:
            offset = span["start"] % READ_CHUNK_CHARS
            length = span["end"] - span["start"]
            first_chunk = floor(span["start"] / READ_CHUNK_CHARS) + 1
            span_chunks = F.slice(
                chunks, first_chunk, ceil((offset + length) / READ_CHUNK_CHARS)
            )
            return self.unescape(
                substr(array_join(span_chunks, ""), offset + 1, length)
            )

        chunked = regexp_extract_all(
            formatted, lit(f"(?s).{{1,{READ_CHUNK_CHARS}}}+"), 0
        )
        return let(
            chunked,
            lambda chunks: transform(spans, lambda span: read_span(chunks, span)),
        )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``formatted`` and ``loss_spans``, shuffling the turns once.

    Each span covers the text of one turn with a trained role, as zero-based, end-exclusive code
    point offsets. Turns are ordered by number (nulls last), then by role and text. Duplicate rows
    are preserved. Null roles and texts become empty strings, rows with a null id form a single
    conversation, and empty input produces empty output.

    Each conversation yields one row with a null ``part``, unless it has more than
    ``turns_per_part`` turns. It is then split into ascending parts of at most twice that many
    turns, regardless of turn numbering or duplicates.
    """
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    filled_df = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    body = template.escape(col("text"))
    formatted_turn = concat(template.header(col("role")), body, lit(template.end))
    end_offset = F.sum(F.length(formatted_turn)).over(cumulative_window) - len(
        template.end
    )
    offsets_df = _assign_parts(filled_df, turns_per_part).withColumn("end", end_offset)

    span = struct((col("end") - F.length(body)).alias("start"), "end")
    is_trained_role = col("role").isin(list(template.trained_roles))
    sorted_turns = sort_array(
        collect_list(struct("end", formatted_turn.alias("marked")))
    )
    return offsets_df.groupBy("conv_id", "part").agg(
        array_join(sorted_turns["marked"], "").alias("formatted"),
        sort_array(collect_list(when(is_trained_role, span))).alias("loss_spans"),
    )


def format_chats(
    tables: Sequence[DataFrame],
    template: ChatTemplate = ChatTemplate(),
    registry: LayoutRegistry = LayoutRegistry(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply ``format_turns`` to one or more tables, each with a ``conv_id`` and a known layout."""
    turns, *other_dfs = map(registry.turns_of_table, tables)
    for other_df in other_dfs:
        turns = turns.unionByName(other_df)
    return format_turns(turns, template, turns_per_part)


def audit_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_gathered_chars: int = MAX_AGGREGATED_CHARS,
) -> DataFrame:
    """Compute per-conversation counts and digests by parsing the formatted text and loss mask.

    Parts are parsed independently and then concatenated, because Spark's SHA-256 needs a single
    value. Conversations longer than ``max_gathered_chars`` are streamed through an incremental
    SHA-256 instead, which is the only step that runs outside the JVM.
    """
    formatted = col("formatted")
    turns = col("turns")
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed_df = chats.withColumn("turns", template.read_turns(formatted)).select(
        "conv_id",
        "part",
        size(turns).cast("long").alias("n_turns"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        array_join(lines, "").alias("lines"),
        array_join(template.read_spans(formatted, col("loss_spans")), "").alias(
            "trained"
        ),
    )
    parsed_df = parsed_df.withColumn("loss_chars", F.length("trained").cast("long"))
    is_unsplit = col("part").isNull()
    digests = {digest: sha2(name, 256) for name, digest in DIGEST_COLUMNS.items()}
    audit_df = parsed_df.filter(is_unsplit).withColumns(digests).select(*AUDIT_COLUMNS)
    if chats.filter(~is_unsplit).isEmpty():
        return audit_df
    return audit_df.unionByName(
        _audit_parts(written(parsed_df.filter(~is_unsplit)), max_gathered_chars)
    )


def _audit_parts(parts: DataFrame, max_gathered_chars: int) -> DataFrame:
    def build_digest(col_name: str) -> Column:
        sorted_parts = sort_array(collect_list(struct("part", col_name)))[col_name]
        return sha2(array_join(sorted_parts, ""), 256).alias(DIGEST_COLUMNS[col_name])

    counts = parts.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    oversized_ids = counts.filter(col("formatted_chars") > max_gathered_chars).select(
        "conv_id"
    )
    if oversized_ids.isEmpty():
        digests = parts.groupBy("conv_id").agg(*map(build_digest, DIGEST_COLUMNS))
    else:
        oversized_df, regular_df = _split_by_conversations(parts, oversized_ids)
        digests = regular_df.groupBy("conv_id").agg(*map(build_digest, DIGEST_COLUMNS))
        digests = digests.unionByName(
            digest_parts(oversized_df, "conv_id", "part", DIGEST_COLUMNS)
        )
    return join_null_safe(counts, digests, ["conv_id"])


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts by turn number, which avoids a sort.

    Falls back to splitting by position when duplicate or null turn numbers make a part too large.
    """
    long_convs = written(
        turns.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    if long_convs.isEmpty():
        return turns.withColumn("part", lit(None).cast("long"))
    part = coalesce(floor(col("turn") / turns_per_part), lit(UNNUMBERED_PART))
    joined_df = join_null_safe(
        turns, broadcast_if_small(long_convs), ["conv_id"], "left"
    )
    parts_df = joined_df.withColumn("part", when(col("count").isNotNull(), part)).drop(
        "count"
    )

    part_sizes = (
        parts_df.filter(col("part").isNotNull()).groupBy("conv_id", "part").count()
    )
    skewed_ids = part_sizes.filter(col("count") > 2 * turns_per_part).select("conv_id")
    if skewed_ids.isEmpty():
        return parts_df
    skewed_df, regular_df = _split_by_conversations(parts_df, skewed_ids.distinct())
    return regular_df.unionByName(
        _assign_parts_by_position(skewed_df.drop("part"), turns_per_part)
    )


def _assign_parts_by_position(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign parts by each turn's exact position, using a distributed sort.

    Duplicate turns are collapsed into one row with a count for sorting, then exploded across the
    parts they span.
    """
    turn_counts = turns.groupBy(*turns.columns).count()
    partitioned_df = turn_counts.repartitionByRange("conv_id", *_turn_order())
    banded_df = written(partitioned_df.withColumn("band", spark_partition_id()))
    offsets_df = with_running_total(
        banded_df,
        col("count"),
        band=col("band"),
        order=_turn_order(),
        groups=["conv_id"],
    )
    start = col("weight_before")
    end = col("weight_before") + col("count")
    part_ids = sequence(
        floor(start / turns_per_part), floor((end - 1) / turns_per_part)
    )
    part_start = col("part") * turns_per_part
    num_copies = least(end, part_start + turns_per_part) - greatest(start, part_start)
    return (
        offsets_df.withColumn("part", explode(part_ids))
        .withColumn("copy", explode(sequence(lit(1), num_copies)))
        .select(*turns.columns, "part")
    )


def _split_by_conversations(df: DataFrame, conv_ids: DataFrame) -> list[DataFrame]:
    """Split ``df`` into the rows that match ``conv_ids`` and the remaining rows."""
    keys_df = broadcast_if_small(written(conv_ids))
    return [
        join_null_safe(df, keys_df, ["conv_id"], how)
        for how in ("left_semi", "left_anti")
    ]


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), col("text")]


def _escape(text: Column, control_strings: Sequence[str]) -> Column:
    for code, control in enumerate((ESCAPE, *control_strings)):
        text = replace(text, lit(control), lit(f"{ESCAPE}{code}"))
    return text
