"""High-confidence secret patterns, and broader patterns that only generate candidates."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A zero-based, end-exclusive code point range. The full match starts at ``start - lead``."""

    kind: str
    start: int
    end: int
    lead: int = 0

    def holds(self, other: "Span") -> bool:
        return self.start <= other.start and other.end <= self.end

    def overlaps(self, other: "Span") -> bool:
        return self.start < other.end and other.start < self.end


class SpanPattern(NamedTuple):
    """Captures group 1 of ``regex`` if its length is >= ``shortest`` and it contains ``must_hold``."""

    kind: str
    regex: str
    shortest: int
    must_hold: str = ""


HIGH_CONFIDENCE_PATTERNS = (
    SpanPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        shortest=8,
    ),
    SpanPattern("access", "(AKIA[A-Z0-9]+)", shortest=16),
    SpanPattern("hex", "([0-9a-f]{32,})", shortest=32),
)

# Match long tokens, values after a colon or equals sign (except in a URL host), and URL passwords.
CANDIDATE_PATTERNS = (
    SpanPattern(
        "opaque",
        "([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]={0,2})",
        shortest=12,
        must_hold="[0-9]|[a-z][A-Z]",
    ),
    SpanPattern(
        "value",
        r"""://[A-Za-z0-9_.:-]*|[:=]\x20*["']?([!#-&*+\-./0-9=?-Z^_a-z~]+)""",
        shortest=8,
        must_hold="[^A-Za-z.]",
    ),
    SpanPattern(
        "login", r"://[A-Za-z0-9_.-]+:([!#-&*+\-.0-9=?A-Z^_a-z~]+)@", shortest=6
    ),
)


def find_spans(texts: pa.Array, patterns: tuple[SpanPattern, ...]) -> list[list[Span]]:
    """Return each text's leftmost matches of each pattern, sorted by start, then pattern order."""
    spans_by_row = [[] for _ in range(len(texts))]
    for pattern in patterns:
        # Prefilter with Arrow, whose regex engine rejects non-matches far faster than backtracking.
        may_match = pc.match_substring_regex(texts, pattern.regex).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(may_match):
            spans_by_row[row] += _matches(texts[row].as_py(), pattern)
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _matches(text: str, pattern: SpanPattern) -> Iterator[Span]:
    required_regex = re.compile(pattern.must_hold)
    for match in re.finditer(pattern.regex, text, re.ASCII):
        if len(match[1] or "") >= pattern.shortest and required_regex.search(match[1]):
            yield Span(
                pattern.kind, *match.span(1), lead=match.start(1) - match.start()
            )
