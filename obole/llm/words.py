"""Split a block of texts into words and hashed word n-grams, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The two multipliers of the SplitMix64 finaliser.
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a block of texts, in order.

    For each word, ``codes`` holds its index in ``vocabulary`` and ``owners`` the index of its text.
    """

    vocabulary: list[str]
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace and dictionary-encode, to process each distinct word once."""
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten()
        is_word = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
            pc.list_parent_indices(parts).filter(is_word).to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        digests = map(xxhash.xxh3_64_intdigest, map(str.encode, self.vocabulary))
        return np.fromiter(digests, np.uint64, len(self.vocabulary))[self.codes]


def extend_hash(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated sequence hashes after appending one item to each sequence."""
    mixed = hashes * MIX_SECOND + items
    mixed ^= mixed >> np.uint64(30)
    mixed *= MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_SECOND
    return mixed ^ (mixed >> np.uint64(31))


def ngrams(
    items: np.ndarray, group_ids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and group id of every n-gram that lies within a single group."""
    count = max(len(items) - n + 1, 0)
    hashes = items[:count]
    for offset in range(1, n):
        hashes = extend_hash(hashes, items[offset : offset + count])
    is_same_group = group_ids[:count] == group_ids[n - 1 : n - 1 + count]
    return hashes[is_same_group], group_ids[:count][is_same_group]


def group_offsets(group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Return each group's start offset in the sorted ``group_ids``, plus the final end offset."""
    return np.searchsorted(group_ids, np.arange(n_groups + 1))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())
