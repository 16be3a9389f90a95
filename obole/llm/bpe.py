"""Linear-time byte-level BPE encoding and decoding.

A token sequence matches the output of rank-based merging if and only if every adjacent pair is
compatible, meaning that merging the pair's bytes alone yields the same two tokens. The encoder
therefore greedily takes the longest token at each position, and backtracks to shorter ones on an
incompatible pair. Bytes are stored as Latin-1 characters because the Aho-Corasick automaton
operates on strings.
"""

import base64
import math
from collections.abc import Callable, Hashable, Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from obole.llm.batches import add_batch_columns, sanitise_text
from obole.llm.stretches import MAX_TEXT_BYTES_PER_BATCH, SegmentTokenCache
from obole.llm.tables import read_corpus_table, get_tokenizer_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4
MEMO_ENTRIES = 400_000
MAX_CACHE_KEY_LENGTH = 64


class BoundedCache(dict):
    """A cache of function results that stores only short keys and is cleared when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Hashable):
        value = self._function(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class BytePairCodec:
    """A BPE codec for a ranked vocabulary. Each task lazily builds its own automaton and caches.

    Token ids are packed as little-endian unsigned 32-bit integers, the format training code reads.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks, "_pattern": self._pattern}

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed ids, handling each split pattern match independently."""
        return b"".join(map(self._encoded.__getitem__, self._matches(text)))

    def encode_block(self, texts: pa.Array) -> pa.Array:
        """Encode a block of texts. With the default pattern, only uncached words are encoded."""
        if self._pattern.pattern == SPLIT_PATTERN:
            return self._stretches.encode(texts, self._encode_stretches)
        return pa.array(map(self.encode, texts.to_pylist()), pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed ids to bytes, or null if it has a truncated or unknown id."""
        rows = packed_ids.to_pylist()
        is_aligned = np.array([len(row) % ID_BYTES == 0 for row in rows])
        rows = [row if aligned else b"" for row, aligned in zip(rows, is_aligned)]
        ids = np.minimum(np.frombuffer(b"".join(rows), "<u4"), len(self._tokens) - 1)
        offsets = np.cumsum([0, *map(len, rows)]) // ID_BYTES
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(ids), mask=pa.array(~is_aligned)
        )
        return pc.binary_join(tokens, b"")

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing null sentinel for out-of-range ids."""
        by_rank = {rank: token.encode("latin-1") for token, rank in self._ranks.items()}
        return pa.array(map(by_rank.get, range(max(by_rank) + 2)), pa.binary())

    @cached_property
    def _packed(self) -> dict[str, bytes]:
        return {
            token: rank.to_bytes(ID_BYTES, "little")
            for token, rank in self._ranks.items()
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            automaton.add_word(token, (len(token) - 1, token))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _splitter(self) -> Split:
        return Split(Regex(self._pattern.pattern), "removed", invert=True)

    @cached_property
    def _encoded(self) -> BoundedCache:
        return BoundedCache(self._encode_piece)

    @cached_property
    def _stretches(self) -> SegmentTokenCache:
        return SegmentTokenCache(may_cut=True)

    @cached_property
    def _compatible(self) -> BoundedCache:
        return BoundedCache(self._stays_apart)

    def _matches(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` with the split pattern.

        ``regex`` is faster but is only used for ASCII, because its letter class includes Unicode
        characters that are newer than the rank files.
        """
        if text.isascii():
            return self._pattern.findall(text)
        return [match for match, _ in self._splitter.pre_tokenize_str(text)]

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        matches = map(self._matches, segments.to_numpy(zero_copy_only=False))
        return pa.array(
            [b"".join(map(self._encode_piece, pieces)) for pieces in matches],
            pa.binary(),
        )

    def _encode_piece(self, match: str) -> bytes:
        piece = match.encode().decode("latin-1")
        packed = self._packed
        compatible = self._compatible
        if piece in packed:
            return packed[piece]

        # Track the longest untried token at each position. Only one compatible token sequence can
        # end at a given position, so a token that failed there never needs to be retried.
        candidates = [""] * len(piece)
        for end_index, (offset, token) in self._automaton.iter(piece):
            candidates[end_index - offset] = token

        tokens, pos = [""], 0
        while pos < len(piece):
            token = candidates[pos]
            if not token:
                token = tokens.pop()
                pos -= len(token)
            elif compatible[tokens[-1], token]:
                tokens.append(token)
                pos += len(token)
                continue
            candidates[pos] = self._next_shorter(token)
        return b"".join(map(packed.__getitem__, tokens[1:]))

    def _next_shorter(self, token: str) -> str:
        token = token[:-1]
        while token and token not in self._ranks:
            token = token[:-1]
        return token

    def _stays_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether rank-based merging reproduces this pair. The first token may be empty."""
        parts = list("".join(pair))
        get_rank = self._ranks.get
        ranks = [get_rank(left + right, math.inf) for left, right in pairwise(parts)]
        while (min_rank := min(ranks, default=math.inf)) < math.inf:
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del ranks[pos]
            for neighbour in range(max(pos - 1, 0), min(pos + 1, len(ranks))):
                ranks[neighbour] = get_rank(
                    parts[neighbour] + parts[neighbour + 1], math.inf
                )
        return parts == [token for token in pair if token]


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Add ``ids``, the packed token ids of the full text, and ``n_tokens``.

    Null or empty text produces no ids. Special-token strings are encoded as ordinary text.
    Merges of equal rank are applied leftmost first. Duplicate rows are preserved.
    """

    def encode(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        encoded = codec.encode_block(texts)
        return encoded, pc.binary_length(encoded).to_numpy() // ID_BYTES

    return add_batch_columns(
        docs,
        sanitise_text(text),
        "ids binary, n_tokens long",
        encode,
        MAX_TEXT_BYTES_PER_BATCH,
    )


def decode_ids(rows: DataFrame, codec: BytePairCodec, ids: str = "ids") -> DataFrame:
    """Decode packed ids into ``decoded``. Null input gives empty bytes; unknown ids give null."""
    packed_ids = coalesce(ids, lit(b""))
    return add_batch_columns(
        rows, packed_ids, "decoded binary", lambda block: [codec.decode(block)]
    )


def query_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded bytes."""
    codec = BytePairCodec.from_file(get_tokenizer_path(RANK_FILE))
    encoded_df = encode_texts(read_corpus_table(spark, data_dir, "documents"), codec)
    return decode_ids(encoded_df, codec).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
