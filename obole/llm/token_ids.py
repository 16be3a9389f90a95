"""Convert text to token ids with a ``tokenizers`` file, encoding each distinct segment once."""

import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from obole.llm.stretches import SegmentTokenCache, slice_buffer

SEGMENTS_PER_CALL = 512


class TextEncoder:
    """Encodes text without adding special tokens, and treats any in the input as ordinary text.

    Texts are split into short segments for plain byte-level tokenizers and passed whole to others.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._may_cut = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "TextEncoder":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return _get_cached_encoder, (self._definition,)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        return self._memo.encode(texts, self._encode_each)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> SegmentTokenCache:
        return SegmentTokenCache(self._may_cut)

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        ids, counts = [np.empty(0, "<u4")], [[0]]
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            batch = segments[start : start + SEGMENTS_PER_CALL].to_numpy(False).tolist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, "<u4"))
            counts.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        packed = np.concatenate(ids)
        return slice_buffer(
            pa.binary(), packed, np.cumsum(np.concatenate(counts)) * packed.itemsize
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TextEncoder:
    """Cache the encoder so tasks on a reused Spark Python worker share its tokenizer and cache."""
    return TextEncoder(definition)
