"""Detect licence texts and notices anywhere in a document.

A passage matches a template if the Dice coefficient of their sets of normalised word bigrams,
2 * common / (sum of sizes), reaches the threshold t. That requires t / (2 - t) of the template's
bigrams within a passage of at most (2 - t) / t times its size. These two bounds prune nearly
every template at nearly every position before any coefficient is computed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_join, get, size, sort_array

from obole.llm.batches import add_batch_columns, sanitise_text, unpack_struct_fields
from obole.llm.licence_texts import Template, known_templates
from obole.llm.tables import read_corpus_table
from obole.llm.words import Words, group_offsets, ngrams

MIN_DICE_PERCENT = 80

MATCHES_SCHEMA = """licence_matches array<struct<
    licence: string, terms: string, dice: double, first_word: long, end_word: long>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice_percent: int = MIN_DICE_PERCENT,
    text: str = "text",
) -> DataFrame:
    """Add ``licence_matches``, best first, and the top match's ``licence``, ``terms`` and ``dice``.

    Match offsets are zero-based, end-exclusive and counted in normalised words. When matches
    overlap, only the best is kept, ranked by common minus differing bigrams, then by start
    position, then by licence name. A null, empty or unmatched text gets an empty array and three
    nulls. Texts are never truncated, duplicate rows are preserved, and no shuffle is needed.
    """
    templates = known_templates() if templates is None else templates
    patterns = [_Pattern.of(template, min_dice_percent) for template in templates]
    matched = add_batch_columns(
        docs,
        sanitise_text(text),
        MATCHES_SCHEMA,
        lambda texts: [_scan(texts, patterns)],
    )
    return unpack_struct_fields(
        matched, get("licence_matches", 0), ["licence", "terms", "dice"]
    )


def query_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all licences detected in it."""
    scanned = scan_licences(read_corpus_table(spark, data_dir, "documents"))
    all_licences = array_join(
        sort_array(array_distinct("licence_matches.licence")), ","
    )
    return scanned.select(
        "doc_id",
        "licence",
        "terms",
        "dice",
        size("licence_matches").cast("long").alias("n_matches"),
        all_licences.alias("licences"),
    )


def normalise(texts: pa.Array) -> pa.Array:
    """Lowercase, turn punctuation and comment markers into spaces, and map licence to license."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{N}\x20\n]+", " "
    )
    return pc.replace_substring(cleaned, "licenc", "licens")


class _Match(NamedTuple):
    """A template match, with fields ordered so that matches sort from best to worst."""

    shortfall: int
    start: int
    licence: str
    end: int
    terms: str
    dice: float


@dataclass(frozen=True)
class _Pattern:
    template: Template
    bigrams: np.ndarray
    percent: int

    @classmethod
    def of(cls, template: Template, min_dice_percent: int) -> "_Pattern":
        bigrams = np.unique(_bigrams(pa.array([template.text]))[0])
        if len(bigrams) == 0 or not 0 < min_dice_percent <= 100:
            raise ValueError(
                "a template needs two words, and the threshold is a percentage"
            )
        return cls(template, bigrams, min_dice_percent)

    def matches(
        self, bigrams: np.ndarray, positions: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the best match, if any, from each start position that passes the size bounds.

        ``positions`` are the indices in ``bigrams`` of those that occur in any template, and
        ``text_ends`` are the end offsets of the texts containing them.
        """
        template_size = len(self.bigrams)
        min_hits = math.ceil(template_size * self.percent / (200 - self.percent))
        max_length = template_size * (200 - self.percent) // self.percent
        is_hit = _isin_sorted(bigrams[positions], self.bigrams)
        hits = positions[is_hit]
        window_ends = np.minimum(hits + max_length, text_ends[is_hit])
        has_min_hits = (
            np.searchsorted(hits, window_ends) - np.arange(len(hits)) >= min_hits
        )
        if not has_min_hits.any():
            return

        is_start = has_min_hits & ~_previous_word_adds_bigram(
            hits, bigrams[hits], window_ends
        )
        for start, window_end in zip(
            hits[is_start].tolist(), window_ends[is_start].tolist()
        ):
            first_positions = (
                np.sort(np.unique(bigrams[start:window_end], return_index=True)[1])
                + start
            )
            overlaps = np.cumsum(_isin_sorted(bigrams[first_positions], self.bigrams))
            totals = template_size + np.arange(1, len(first_positions) + 1)
            best = (overlaps / totals).argmax()
            overlap = int(overlaps[best])
            total = int(totals[best])
            if 200 * overlap >= self.percent * total:
                licence, terms, _ = self.template
                end = int(first_positions[best]) + 1
                yield _Match(
                    total - 3 * overlap, start, licence, end, terms, 2 * overlap / total
                )


def _previous_word_adds_bigram(
    hits: np.ndarray, hashes: np.ndarray, window_ends: np.ndarray
) -> np.ndarray:
    """Return whether each passage would gain a new template bigram by starting one word earlier."""
    order = np.argsort(hashes, kind="stable")
    is_repeated = np.zeros(len(hits), bool)
    is_repeated[order[:-1]] = (np.diff(hashes[order]) == 0) & (
        hits[order[1:]] <= window_ends[order[:-1]]
    )
    is_adjacent = (np.diff(hits) == 1) & (hits[1:] < window_ends[:-1])
    return np.concatenate([[False], is_adjacent & ~is_repeated[:-1]])


def _scan(texts: pa.Array, patterns: Sequence[_Pattern]) -> list[list[tuple]]:
    bigrams, text_indices = _bigrams(texts)
    offsets = group_offsets(text_indices, len(texts))
    template_bigrams = pa.chunked_array(
        [pattern.bigrams for pattern in patterns], pa.uint64()
    )
    positions = np.flatnonzero(
        pc.is_in(bigrams, template_bigrams).to_numpy(zero_copy_only=False)
    )
    text_ends = offsets[text_indices[positions] + 1]
    matches = [
        match
        for pattern in patterns
        for match in pattern.matches(bigrams, positions, text_ends)
    ]

    matches_by_text = [[] for _ in range(len(texts))]
    is_covered = np.zeros(len(bigrams), bool)
    for _, start, licence, end, terms, dice in sorted(matches):
        if not is_covered[start:end].any():
            is_covered[start:end] = True
            text_start = offsets[text_indices[start]]
            matches_by_text[text_indices[start]].append(
                (licence, terms, dice, start - text_start, end + 1 - text_start)
            )
    return matches_by_text


def _bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(normalise(texts))
    return ngrams(words.hashes(), words.owners, 2)


def _isin_sorted(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )
