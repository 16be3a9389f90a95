"""Build a bin-packing plan for sequences from a histogram of chunk lengths.

Running time and plan size depend only on the sequence capacity, not on the number of chunks.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_SIZE = 3


class PackingPattern(NamedTuple):
    """A layout of (chunk length, chunk count) runs and the number of sequences that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use every chunk exactly once.

    Starting with the longest chunk, the space left in each sequence is filled exactly with one more
    chunk where possible, then with two, then three. The remainder is packed by best fit. Exact fits
    can use up the short chunks needed to pair with long ones, so best fit is run after every pass
    and the plan with the fewest sequences is returned.
    """
    pool = _ChunkPool(counts, capacity)
    exact_patterns = []
    plans = []
    for size in range(1, MAX_COMPLEMENT_SIZE + 1):
        for longest in pool.lengths():
            for complement in pool.summing_to(capacity - longest, size, longest):
                exact_patterns += pool.take(Counter((longest, *complement)))
                if not pool.left[longest]:
                    break
        remaining = {length: int(pool.left[length]) for length in pool.lengths()}
        plans.append(exact_patterns + best_fit(remaining, capacity))
    return min(reversed(plans), key=sequences_in)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack chunks by best-fit decreasing, processing sequences with the same layout together."""
    bins = [(capacity, (), math.inf)]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, runs, num_sequences = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    (*runs, (length, per_sequence)),
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(bins, (free_space, runs, num_sequences - num_filled))
            remaining -= per_sequence * num_filled
    return [
        PackingPattern(runs, num_sequences) for _, runs, num_sequences in bins if runs
    ]


def sequences_in(plan: list[PackingPattern]) -> int:
    return sum(pattern.sequences for pattern in plan)


class _ChunkPool:
    """Counts of unassigned chunks, with their combinations indexed by size and total length.

    The index stores only the longest length in each combination; the others are looked up under the
    remaining total. Entries are built lazily and pruned once exhausted, since the pool only
    shrinks. Balanced combinations come first, which saves short chunks for the gaps that need them.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        self._index: dict[tuple[int, int], np.ndarray] = {}

    def lengths(self) -> Iterator[int]:
        return (
            length for length in range(len(self.left) - 1, 0, -1) if self.left[length]
        )

    def summing_to(
        self, total: int, size: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield non-increasing tuples of ``size`` available lengths that sum to ``total``.

        No length exceeds ``max_length``.
        """
        candidates = self._index.get((size, total))
        if candidates is None:
            candidates = np.arange(
                math.ceil(total / size), total - size + 2, dtype=np.int32
            )
        candidates = candidates[self.left[candidates] > 0]
        if size == 2:
            candidates = candidates[self.left[total - candidates] > 0]
        self._index[size, total] = candidates

        for first in candidates[candidates <= max_length].tolist():
            if size == 1:
                yield (first,)
            elif len(self._index.get((size - 1, total - first), candidates)):
                for rest in self.summing_to(total - first, size - 1, first):
                    if not self.left[first]:
                        break
                    yield (first, *rest)

    def take(self, required: Counter) -> list[PackingPattern]:
        """Remove as many copies of a combination as possible and return their pattern, if any."""
        num_sequences = int(
            min(self.left[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            self.left[length] -= count * num_sequences
        return (
            [PackingPattern(tuple(required.items()), num_sequences)]
            if num_sequences
            else []
        )
