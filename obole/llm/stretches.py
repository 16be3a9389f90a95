"""Tokenize a block of texts by caching the token ids of its segments, which repeat frequently."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_BYTES = 24 << 20
MAX_TEXT_BYTES_PER_BATCH = 4 << 20

_BYTES = np.arange(256)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_STARTS_VISIBLE_CHAR = (_BYTES > ord(" ")) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class SegmentTokenCache:
    """Caches the packed token ids of text segments, up to about ``MEMO_BYTES``.

    The standard byte-level pre-tokenizer regex always splits between an ASCII letter and a
    following ASCII non-letter, and before a space that precedes a visible character. With that
    regex, splitting texts at these boundaries does not change their token ids. If ``may_cut`` is
    false, each text is a single segment.
    """

    def __init__(self, may_cut: bool):
        self._may_cut = may_cut
        self._memo = pa.schema(
            {"stretch": pa.string(), "ids": pa.binary()}
        ).empty_table()

    def encode(
        self, texts: pa.Array, encode_segments: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each text's packed token ids, calling ``encode_segments`` for cache misses."""
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        text_offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(texts).to_numpy())]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_letter = _IS_ASCII_LETTER[data]
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & _STARTS_VISIBLE_CHAR[data[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = slice_buffer(pa.string(), data, segment_offsets).dictionary_encode()
        ids = self._look_up(segments.dictionary, encode_segments).take(segments.indices)
        ids_by_text = pa.ListArray.from_arrays(
            np.searchsorted(segment_offsets, text_offsets), ids
        )
        return pc.binary_join(ids_by_text, b"")

    def _look_up(self, segments: pa.Array, encode_segments: Callable) -> pa.Array:
        """Return the token ids of distinct segments, encoding and caching any misses.

        A full cache evicts its newer half, since frequent segments tend to be cached first.
        """
        while self._memo.nbytes > MEMO_BYTES:
            self._memo = self._memo.take(np.arange(len(self._memo) // 2))
        indices = pc.index_in(segments, self._memo["stretch"])
        misses = segments.filter(indices.is_null())
        new_indices = np.arange(
            len(self._memo), len(self._memo) + len(misses), dtype=np.int32
        )
        new_entries = pa.table({"stretch": misses, "ids": encode_segments(misses)})
        self._memo = pa.concat_tables([self._memo, new_entries]).combine_chunks()
        indices = pc.replace_with_mask(indices, indices.is_null(), new_indices)
        return self._memo["ids"].take(indices).combine_chunks()


def slice_buffer(
    kind: pa.DataType, data: np.ndarray, byte_offsets: np.ndarray
) -> pa.Array:
    """Return a zero-copy string or binary array over ``data``, split at ``byte_offsets``."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(byte_offsets) - 1, buffers)
