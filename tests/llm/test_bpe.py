"""Tests for byte-pair encoding: parity with tiktoken and lossless round trips."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obole.llm import bpe
from obole.llm.tables import read_corpus_table, get_tokenizer_path
from tests.llm.brute_force import build_tiktoken_encoding, pack_ids, sha256
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, make_dataframe


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec.from_file(get_tokenizer_path(bpe.RANK_FILE))


@pytest.fixture(scope="module")
def library():
    return build_tiktoken_encoding()


def test_token_ids_match_tiktoken_for_arbitrary_text(codec, library):
    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(st.text() | st.text("ab e'-\n!é0", max_size=200))
    def check(text):
        expected = pack_ids(library.encode_ordinary(text))
        assert codec.encode(text) == expected
        encoded_block = codec.encode_block(pa.array([text, "", text]))
        assert encoded_block.to_pylist() == [expected, b"", expected]

    check()


def test_letter_and_digit_splitting_matches_tiktoken_across_unicode_versions(
    codec, library
):
    chars = (
        chr(codepoint)
        for codepoint in range(0x80, 0x40000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    text = "".join(f"a{char}'s 1{char}'ll {char} " for char in chars)
    assert codec.encode(text) == pack_ids(library.encode_ordinary(text))


@pytest.mark.parametrize("seed", range(8))
def test_backtracking_matches_tiktoken_for_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(word) for size in range(2, 6) for word in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 30)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec = bpe.BytePairCodec(ranks)
    reference = build_tiktoken_encoding(ranks)
    for _ in range(300):
        text = "".join(rng.choices("ab", k=rng.randint(1, 40)))
        assert codec.encode(text) == pack_ids(reference.encode_ordinary(text))


def test_texts_are_not_presplit_with_custom_split_pattern():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a ": 256}
    codec = bpe.BytePairCodec(ranks, r"[\s\S]+")
    assert codec.encode_block(pa.array(["a b"])).to_pylist() == [
        pack_ids([256, ord("b")])
    ]


def test_full_caches_do_not_change_token_ids(monkeypatch, library):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 5)
    codec = bpe.BytePairCodec.from_file(get_tokenizer_path(bpe.RANK_FILE))
    text = EDGE_CASE_TEXTS[-1][:5000]
    assert codec.encode(text) == pack_ids(library.encode_ordinary(text))


def test_edge_case_rows_round_trip(spark, codec, library):
    docs = documents(spark, EDGE_CASE_TEXTS, "ids", "decoded")
    rows = bpe.decode_ids(bpe.encode_texts(docs.union(docs), codec), codec).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        ids = library.encode_ordinary(row.text or "")
        assert (row.ids, row.n_tokens) == (pack_ids(ids), len(ids))
        assert row.decoded == (row.text or "").encode()


def test_invalid_token_ids_decode_to_null(spark, codec):
    rows = [(0, None), (1, pack_ids([64, 10**9])), (2, b"odd"), (3, codec.encode("é"))]
    decoded = bpe.decode_ids(
        make_dataframe(spark, "n int, ids binary", rows), codec
    ).orderBy("n")
    assert [row.decoded for row in decoded.collect()] == [b"", None, None, "é".encode()]


def test_query_returns_hashes_for_every_document(spark, small_dir, library):
    expected = [
        (
            doc_id,
            len(ids := library.encode_ordinary(text)),
            sha256(pack_ids(ids)),
            sha256(text),
        )
        for doc_id, text, *_ in read_corpus_table(
            spark, small_dir, "documents"
        ).collect()
    ]
    assert sorted(bpe.query_bpe_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.BytePairCodec({b"a": 0})
