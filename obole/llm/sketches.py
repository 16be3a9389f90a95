"""Shingling, bottom-k sketches, and near-duplicate clustering for a bounded number of texts."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from obole.llm.batches import iter_blocks
from obole.llm.words import Words, group_offsets, ngrams, concat_ranges

LONGEST_RUN = 4
ESTIMATE_FAILURE_PROBABILITY = 1e-9
PADDING = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Shingles are stored as 64-bit hashes. A text's sketch is its ``sketch_size`` smallest hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 96

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.sketch_size < 16
        ):
            raise ValueError(
                "need shingles of a word, a percentage, and sketches of 16 or more"
            )

    def links(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts arrays or columns."""
        return 100 * intersection_size >= self.percent * union_size

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, ignoring ASCII case.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        sets = []
        for block in iter_blocks(texts):
            words = Words.of(pc.ascii_lower(block))
            hashes = words.hashes()
            block_shingles, text_ids = ngrams(hashes, words.owners, self.shingle_words)
            word_ranges = pairwise(group_offsets(words.owners, len(block)).tolist())
            shingles_by_text = np.split(
                block_shingles, group_offsets(text_ids, len(block))[1:-1]
            )
            for (start, end), shingles in zip(word_ranges, shingles_by_text):
                if 0 < end - start < self.shingle_words:
                    shingles, _ = ngrams(
                        hashes[start:end], words.owners[start:end], end - start
                    )
                shingles.sort()
                sets.append(
                    np.concatenate(
                        [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                    )
                )
        return sets

    def list_keys(self, sets: list[np.ndarray]) -> pa.Array:
        """Return each set's blocking keys: hashes of short runs of consecutive sketch values.

        Blocking on a single value would group every text that shares one common phrase. Adding the
        values that follow narrows a block to similar texts. Matching texts still share a key:
        always if their union fits in a sketch, and otherwise with a miss rate of about one in a
        billion for pairs exactly at the threshold, with the default settings.
        """
        sketches, sketch_sizes = self._sketches(sets)
        keys, set_ids = [], []
        for run_length in range(1, LONGEST_RUN + 1):
            row_mask = np.array(
                [run_length in lengths for lengths in self._run_lengths]
            )[sketch_sizes]
            value_mask = (
                np.arange(self.sketch_size) < sketch_sizes[:, None]
            ) & row_mask[:, None]
            run_hashes, run_set_ids = ngrams(
                sketches[value_mask], np.nonzero(value_mask)[0], run_length
            )
            keys.append(run_hashes.view(np.int64))
            set_ids.append(run_set_ids)
        keys = np.concatenate(keys)
        set_ids = np.concatenate(set_ids)
        order = np.argsort(set_ids, kind="stable")
        return pa.ListArray.from_arrays(
            group_offsets(set_ids[order], len(sets)), keys[order]
        )

    def merge_linked(self, sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Return ``labels`` with the clusters of each matching pair merged under the smaller label.

        An inverted index over sketch values counts overlaps, the union sketch estimates similarity,
        and the full sets verify each match. The most representative set of the largest cluster is
        processed first, and the rest of that cluster is only compared from outside it, so a group
        of duplicates takes linear time. So do texts that share only a passage, because their unique
        shingles rule out a match.
        """
        labels = labels.copy()
        is_unvisited = np.ones(len(sets), bool)
        sketches, sketch_sizes = self._sketches(sets)
        full_sets = _ShingleSets(sets)
        inverted_index = _InvertedIndex(sketches, sketch_sizes)
        _, cluster_ids, cluster_sizes = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        order = np.lexsort(
            (-inverted_index.total_overlaps(), -cluster_sizes[cluster_ids])
        )
        anchor = order[0]

        for set_id in order[self.links(full_sets.shared, full_sets.sizes)[order]]:
            if set_id != anchor and labels[set_id] == labels[anchor]:
                continue
            is_unvisited[set_id] = False
            is_candidate = (
                is_unvisited
                & (labels != labels[set_id])
                & self.links(*full_sets.best_case(set_id))
            )
            if not is_candidate.any():
                continue
            min_overlap = self._least_matches[
                np.maximum(sketch_sizes, sketch_sizes[set_id])
            ]
            candidates = np.flatnonzero(
                is_candidate & (inverted_index.overlaps(set_id) >= min_overlap)
            )
            candidates = self._plausible(sketches[set_id], sketches, candidates)

            # Verify each cluster's top candidate first, since it usually decides the merge.
            top_candidates = candidates[
                np.unique(labels[candidates], return_index=True)[1]
            ]
            for batch in (
                top_candidates,
                np.setdiff1d(candidates, top_candidates, assume_unique=True),
            ):
                batch = batch[labels[batch] != labels[set_id]]
                matched_labels = labels[
                    [set_id, *batch[self.links(*full_sets.compare(set_id, batch))]]
                ]
                if len(matched_labels) > 1:
                    labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels

    def _sketches(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sketches = np.full((len(sets), self.sketch_size), PADDING)
        for sketch, values in zip(sketches, sets):
            sketch[: len(values)] = values[: self.sketch_size]
        return sketches, np.minimum([len(values) for values in sets], self.sketch_size)

    def _plausible(
        self, query: np.ndarray, sketches: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that the union sketch does not rule out, most similar first."""
        merged = np.sort(
            np.hstack([sketches[candidates], np.tile(query, (len(candidates), 1))]),
            axis=1,
        )
        is_valid = merged[:, 1:] != PADDING
        is_duplicate = merged[:, 1:] == merged[:, :-1]
        dense_rank = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1)
        overlaps = (is_valid & is_duplicate & (dense_rank <= self.sketch_size)).sum(
            axis=1
        )
        may_match = (
            overlaps
            >= self._least_matches[np.minimum(dense_rank[:, -1], self.sketch_size)]
        )
        return candidates[may_match][np.argsort(-overlaps[may_match], kind="stable")]

    @cached_property
    def _least_matches(self) -> np.ndarray:
        """The minimum sketch overlap of a matching pair, indexed by union sketch size.

        A partially filled sketch is the entire union. A full sketch is a random sample of it.
        """
        size = self.sketch_size
        threshold = self.percent / 100
        binomial_pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        full_sketch_min = sum(
            cdf <= ESTIMATE_FAILURE_PROBABILITY for cdf in accumulate(binomial_pmf)
        )
        return np.maximum(
            [
                *(math.ceil(self.percent * n / 100) for n in range(size)),
                full_sketch_min,
            ],
            1,
        )

    @cached_property
    def _run_lengths(self) -> list[set[int]]:
        """The run lengths a sketch must emit to share a key with any match, indexed by sketch size.

        Values in the symmetric difference of two sets split their shared values into a bounded
        number of runs, and the longest run is at least as long as the mean.
        """
        max_length = min(
            LONGEST_RUN, max(self.percent // max(100 - self.percent, 1), 1)
        )

        def get_guaranteed_run_length(n_shared: int) -> int:
            max_differing = n_shared * (100 - self.percent) // self.percent
            return min(max_length, math.ceil(n_shared / (max_differing + 1)))

        return [
            set(
                map(
                    get_guaranteed_run_length,
                    range(math.ceil(self.percent * size / 100), size + 1),
                )
            )
            for size in range(self.sketch_size + 1)
        ]


class _InvertedIndex:
    """Maps each sketch value to a posting list of the sketches that contain it."""

    def __init__(self, sketches: np.ndarray, sketch_sizes: np.ndarray):
        is_valid = np.arange(sketches.shape[1]) < sketch_sizes[:, None]
        _, self._list_of, self._sizes = np.unique(
            sketches[is_valid], return_inverse=True, return_counts=True
        )
        self._members = np.nonzero(is_valid)[0][np.argsort(self._list_of)]
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bounds = np.concatenate([[0], np.cumsum(sketch_sizes)])

    def total_overlaps(self) -> np.ndarray:
        """Return each sketch's total overlap with all sketches."""
        return np.diff(
            np.concatenate([[0], np.cumsum(self._sizes[self._list_of])])[self._bounds]
        )

    def overlaps(self, set_id: int) -> np.ndarray:
        """Count the values that each sketch shares with the sketch of ``set_id``."""
        list_ids = self._list_of[self._bounds[set_id] : self._bounds[set_id + 1]]
        postings = self._members[
            concat_ranges(self._starts[list_ids], self._sizes[list_ids])
        ]
        return np.bincount(postings, minlength=len(self._bounds) - 1)


class _ShingleSets:
    """Dictionary-encoded shingle sets, so that a membership test is a single array lookup.

    ``shared`` counts the shingles of each set that also occur in another set.
    """

    def __init__(self, sets: list[np.ndarray]):
        shingle_ids = (
            pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
        )
        is_shared = np.bincount(shingle_ids) > 1
        self.sizes = np.array([len(values) for values in sets])
        self._sets = np.split(shingle_ids, np.cumsum(self.sizes)[:-1])
        self.shared = np.array([np.count_nonzero(is_shared[ids]) for ids in self._sets])
        self._is_marked = np.zeros_like(is_shared)

    def best_case(self, set_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum intersection size and minimum union size possible with each set."""
        max_intersections = np.minimum(self.shared, self.shared[set_id])
        return max_intersections, self.sizes[set_id] + self.sizes - max_intersections

    def compare(
        self, set_id: int, other_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact intersection and union sizes with each set in ``other_ids``."""
        self._is_marked[self._sets[set_id]] = True
        masks = (
            self._is_marked.take(self._sets[other_id])
            for other_id in other_ids.tolist()
        )
        intersection_sizes = np.fromiter(
            map(np.count_nonzero, masks), np.int64, len(other_ids)
        )
        self._is_marked[self._sets[set_id]] = False
        return (
            intersection_sizes,
            self.sizes[set_id] + self.sizes[other_ids] - intersection_sizes,
        )
