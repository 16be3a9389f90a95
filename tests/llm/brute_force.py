"""Brute-force reference implementations of the operators."""

import base64
import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np
import tiktoken

from obole.llm.bpe import RANK_FILE, SPLIT_PATTERN
from obole.llm.tables import get_tokenizer_path

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_tiktoken_encoding(ranks: dict[bytes, int] | None = None) -> tiktoken.Encoding:
    if ranks is None:
        lines = map(
            bytes.split, get_tokenizer_path(RANK_FILE).read_bytes().splitlines()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines, and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def find_duplicate_clusters(
    texts: dict[int, str | None], width: int, threshold_pct: int = 80
) -> list[tuple]:
    """Cluster by Jaccard similarity. Return (ID, shingle count, min ID in cluster, is that ID)."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for left, right in combinations(filter(sets.get, sets), 2):
        overlap = len(sets[left] & sets[right])
        if 100 * overlap >= threshold_pct * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            low, high = sorted((find_root(left), find_root(right)))
            parent[high] = low
    return [
        (doc_id, len(sets[doc_id]), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id in sorted(texts)
    ]


def find_top_k_neighbours(
    queries: dict[int, list], vectors: dict[int, list], k: int
) -> list[tuple]:
    """Return (query ID, rank, vector ID, score) for each query's top ``k`` by dot product."""
    neighbours = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vector_id)
            for vector_id, vector in vectors.items()
            if vector_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        neighbours += [
            (query_id, rank, vector_id, -score) for rank, (score, vector_id) in top_k
        ]
    return neighbours


def find_high_confidence_secrets(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    text, group = text or "", 0 if whole_match else 2
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span(group)) for m in assignments if len(m[2]) >= 8]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def count_best_fit_sequences(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is None:
            free_space.append(capacity - length)
        else:
            free_space[free_space.index(best_fit)] -= length
    return len(free_space)
