"""Tests that packing is lossless, builds valid sequences and uses no more of them than best fit."""

import json
import math
import pickle
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from obole.llm import packing, stretches
from obole.llm.packing_plan import best_fit, plan_packing, sequences_in
from obole.llm.tables import read_corpus_table, get_tokenizer_path
from obole.llm.token_ids import TextEncoder
from tests.llm.brute_force import count_best_fit_sequences, pack_ids
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    with_extra_columns,
)

DETERMINISTIC_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def definition() -> str:
    return get_tokenizer_path(packing.TOKENIZER_FILE).read_text(encoding="utf-8")


def make_reference_encoder(definition: str):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@DETERMINISTIC_SETTINGS
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9)))
def test_plan_packs_every_chunk_once_and_is_no_worse_than_best_fit(counts):
    plan = plan_packing(counts, 40)
    packed_counts = Counter()
    for runs, num_sequences in plan:
        assert num_sequences > 0 and sum(length * count for length, count in runs) <= 40
        for length, count in runs:
            packed_counts[length] += count * num_sequences
    assert packed_counts == counts
    baseline = count_best_fit_sequences(list(Counter(counts).elements()), 40)
    assert sequences_in(plan) <= sequences_in(best_fit(counts, 40)) == baseline


@pytest.mark.parametrize(
    "counts, capacity, fewest",
    [({51: 6, 27: 6, 26: 6, 23: 12}, 100, 9), ({3: 8, 2: 16}, 7, 8)],
)
def test_exact_complements_beat_best_fit(counts, capacity, fewest):
    assert sequences_in(plan_packing(counts, capacity)) == fewest
    assert sequences_in(best_fit(counts, capacity)) > fewest


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(12)
    counts = {length: rng.randrange(10**10) // length + 1 for length in range(1, 1024)}
    plan = plan_packing(counts, 1024)
    assert len(plan) < 4 * 1024
    assert sequences_in(plan) < 1.001 * sum(map(math.prod, counts.items())) / 1024


@pytest.mark.parametrize("normalizer", [None, {"type": "Lowercase"}])
def test_segmented_encoding_matches_full_text_encoding(
    definition, monkeypatch, normalizer
):
    monkeypatch.setattr(stretches, "MEMO_BYTES", 3000)
    definition = json.dumps(json.loads(definition) | {"normalizer": normalizer})
    encoder = TextEncoder(definition)
    reference_encode = make_reference_encoder(definition)

    @DETERMINISTIC_SETTINGS
    @given(st.lists(st.text() | st.text("as'l 1.é\n\t\x1c\x85\xa0 "), min_size=1))
    def check(texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            pack_ids(reference_encode(x)) for x in texts
        ]

    check()


def test_tasks_in_same_process_share_encoder_only_for_same_tokenizer(definition):
    lowercase_definition = json.dumps(
        json.loads(definition) | {"normalizer": {"type": "Lowercase"}}
    )
    pickled = [
        pickle.dumps(TextEncoder(config))
        for config in (definition, definition, lowercase_definition)
    ]
    first, second, lowercase_encoder = map(pickle.loads, pickled)
    assert first is second
    for encoder, config in (
        (first, definition),
        (lowercase_encoder, lowercase_definition),
    ):
        assert encoder.encode(pa.array(["A Word"]))[0].as_py() == pack_ids(
            make_reference_encoder(config)("A Word")
        )


def test_edge_case_documents_round_trip_through_packing(spark, definition):
    texts = [*EDGE_CASE_TEXTS, *(" a" * count for count in (62, 63, 64, 127, 128))]
    docs = documents(spark, texts, "length", "ids", "piece")
    reference_encode = make_reference_encoder(definition)
    packed = packing.pack_chunks(
        packing.chunk_documents(docs, TextEncoder(definition), 64), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    rows = sorted(packed.collect())
    restored = defaultdict(bytes)
    assert count_gapless_sequences(rows, 64) == len(sequences)

    for row in rows:
        assert 4 * row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    assert list(restored.values()) == [
        pack_ids([*reference_encode(text), 2]) for text in texts
    ]


def test_packs_skewed_lengths_and_duplicate_rows(spark):
    rows = [(n % 500, 0, 7 if n % 2 else 1 + n % 30) for n in range(3000)] + [
        (None, None, 30)
    ] * 2
    chunks = make_dataframe(spark, "doc_id long, piece int, length int", rows)
    packed = packing.pack_chunks(
        with_extra_columns(chunks, "rank", "row", "offset", "each"), 30
    ).collect()
    assert (
        Counter(row[:3] for row in packed) == Counter(rows)
        and packed[0].rank == "extra"
    )
    assert count_gapless_sequences(packed, 30) <= count_best_fit_sequences(
        [row[2] for row in rows], 30
    )
    with pytest.raises(ValueError, match="no length from 1 to 20"):
        packing.pack_chunks(chunks, 20)


def test_query_packs_all_documents_near_optimally(spark, small_dir, definition):
    reference_encode = make_reference_encoder(definition)
    docs = read_corpus_table(spark, small_dir, "documents")
    token_ids = {row.doc_id: [*reference_encode(row.text), 2] for row in docs.collect()}
    rows = packing.query_packed_pieces(spark, small_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in rows) == total_tokens
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[row.doc_id][row.start :][: row.length])
        )
    assert count_gapless_sequences(rows, 1024) <= 1.02 * math.ceil(total_tokens / 1024)
