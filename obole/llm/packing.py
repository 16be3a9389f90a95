"""Pack documents into fixed-length training sequences, splitting only those that are too long.

A packing plan for the whole corpus is built from the histogram of chunk lengths. Each chunk is then
assigned a slot in the plan by its rank among chunks of the same length. See Ding et al., "Fewer
Truncations Improve Language Modeling" (ICML 2024).
"""

import math
from collections import Counter
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from obole.llm.batches import add_batch_columns, sanitise_text
from obole.llm.packing_plan import PackingPattern, plan_packing, sequences_in
from obole.llm.stretches import MAX_TEXT_BYTES_PER_BATCH
from obole.llm.tables import read_corpus_table, get_tokenizer_path
from obole.llm.token_ids import TextEncoder
from obole.session import written

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
ID_BYTES = 4
RANK_BANDS = 16_384

SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document and split it into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids``.
    ``eos_token_id`` is appended to every document, so a null or empty text has one token. When a
    document is split, the first chunk holds any remainder and the rest are full. Duplicate rows and
    rows with a null id are processed like any other. Other columns are ignored.
    """
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def split_into_chunks(ids: bytes) -> list[tuple]:
        num_tokens = len(ids) // ID_BYTES
        bounds = pairwise(
            [0, *range(num_tokens % capacity or capacity, num_tokens + 1, capacity)]
        )
        return [
            (chunk_idx, start, end - start, ids[start * ID_BYTES : end * ID_BYTES])
            for chunk_idx, (start, end) in enumerate(bounds)
        ]

    def chunk_batch(texts: pa.Array) -> list[list]:
        return [
            [
                split_into_chunks(ids.as_py() + eos_bytes)
                for ids in encoder.encode(texts)
            ]
        ]

    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    texts = docs.select(
        col(id_col).alias("doc_id"), sanitise_text(text_col).alias("text")
    )
    chunks = add_batch_columns(
        texts, col("text"), schema, chunk_batch, MAX_TEXT_BYTES_PER_BATCH
    )
    return chunks.select("doc_id", inline("pieces"))


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Chunks of equal length are assigned to slots in an order based on a hash of their ids. A
    full-length chunk forms its own sequence and skips the shuffle. Sequence ids are unique but not
    consecutive. Empty input gives an empty result. Raises ``ValueError`` if a length is null or
    outside the range 1 to ``capacity``.
    """
    chunks = written(chunks.drop("sequence_id", "offset"))
    length = col("length")
    counts = dict(
        chunks.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    counts.pop(capacity, None)
    plan = plan_packing(counts, capacity)

    ranked = _rank_within_length(chunks.where(length < capacity), counts, capacity)
    in_slot = col("rank").between(col("first_rank"), col("end_rank") - 1)
    slots = broadcast(chunks.sparkSession.createDataFrame(_build_slot_table(plan)))
    partial_chunks = ranked.join(
        slots, (length == col("slot_length")) & in_slot
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )
    full_chunks = chunks.where(length == capacity).select(
        "*",
        (monotonically_increasing_id() + sequences_in(plan)).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )
    return partial_chunks.union(full_chunks)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of every document chunk, with a checksum of its token ids."""
    encoder = TextEncoder.from_file(get_tokenizer_path(TOKENIZER_FILE))
    chunks = chunk_documents(read_corpus_table(spark, data_dir, "documents"), encoder)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _rank_within_length(
    chunks: DataFrame, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return each ``row`` with its ``length`` and zero-based ``rank`` among chunks of that length.

    Frequent lengths are salted into bands that are ranked independently. There are at most
    ``RANK_BANDS`` bands plus one per length, which bounds the size of the broadcast offset table.
    """
    band_size = max(sum(counts.values()) / RANK_BANDS, 1)
    band_counts = [
        math.ceil(counts.get(length, 1) / band_size) for length in range(capacity + 1)
    ]
    chunk_hash = xxhash64("doc_id", "piece")
    band = pmod(
        chunk_hash, lit(np.array(band_counts, np.int32))[col("length").cast("int")]
    )
    banded = chunks.select(struct("*").alias("row"), "length", band.alias("band"))

    sizes = banded.groupBy("length", "band").count().toArrow().to_pandas()
    sizes = sizes.sort_values(["length", "band"], ignore_index=True)
    sizes["earlier"] = sizes.groupby("length")["count"].cumsum() - sizes["count"]
    offsets = chunks.sparkSession.createDataFrame(pa.Table.from_pandas(sizes))
    band_window = Window.partitionBy("length", "band").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered = banded.withColumn("place", row_number().over(band_window) - 1)
    return numbered.join(broadcast(offsets), ["length", "band"]).select(
        "row", "length", (col("earlier") + col("place")).alias("rank")
    )


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Build a lookup table of the rank range assigned to each run of each pattern."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for runs, num_sequences in plan:
        offset = 0
        for length, per_sequence in runs:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T), SLOT_COLUMNS
    )
