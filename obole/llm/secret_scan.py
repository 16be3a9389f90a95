"""Detect and redact credentials in text.

Matches of the high-confidence patterns are always reported. Broader patterns generate candidates,
which a character-level neural network classifies using their surrounding context.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    left,
    lit,
    right,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from obole.llm.batches import add_batch_columns, sanitise_text
from obole.llm.secret_findings import generate_synthetic_findings
from obole.llm.secret_network import (
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    Candidate,
    SecretModel,
)
from obole.llm.secret_patterns import (
    HIGH_CONFIDENCE_PATTERNS,
    CANDIDATE_PATTERNS,
    Span,
    find_spans,
)
from obole.llm.tables import hash_sample, read_corpus_table

LEARNED_KIND = "learned"
TARGET_RECALL = 0.99
MAX_FINDINGS = 20_000
PLACEHOLDER = "[SECRET]"

SECRET_KINDS = [*(pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS), LEARNED_KIND]
SECRETS_SCHEMA = """
    secrets array<struct<
        kind: string, start: long, end: long, probability: double, match_start: long>>"""


def fit_secret_model(
    findings: DataFrame,
    recall: float = TARGET_RECALL,
    max_findings: int = MAX_FINDINGS,
    seed: int = 0,
) -> SecretModel:
    """Train the classifier on rows with ``before``, ``value``, ``after`` and ``is_secret``.

    Uses a hash sample of at most ``max_findings`` distinct rows. Rows with a null value or label
    are dropped, and null context is treated as empty. The decision threshold is tuned to reach
    ``recall`` on held-out secrets.
    """
    labelled_df = findings.dropna(subset=["value", "is_secret"]).select(
        right(sanitise_text("before"), lit(CONTEXT_BEFORE)).alias("before"),
        sanitise_text("value").alias("value"),
        left(sanitise_text("after"), lit(CONTEXT_AFTER)).alias("after"),
        col("is_secret").cast("boolean"),
    )
    rows = hash_sample(labelled_df, max_findings).collect()
    candidates = [Candidate(row.before, row.value, row.after) for row in rows]
    return SecretModel.fit(candidates, [row.is_secret for row in rows], recall, seed)


def scan_secrets(docs: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column with the kind, offsets and probability of each detected secret.

    Offsets are zero-based code points. ``start`` is the start of the secret value and
    ``match_start`` is the start of the full match. They differ for an assignment such as
    ``token = value``, where the match starts at the name.

    Secrets are sorted by start, then by high-confidence pattern order, with model detections last.
    High-confidence matches have probability 1 and may overlap. A model detection is dropped if
    other spans already cover it. Null or empty text yields no secrets. Texts and candidates are not
    truncated, duplicate rows are preserved, and no shuffle is required.
    """
    return add_batch_columns(
        docs, sanitise_text(text), SECRETS_SCHEMA, lambda texts: [_scan(texts, model)]
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Add ``n_secrets`` and ``redacted``, the text with each secret replaced by ``placeholder``.

    Overlapping secrets share one placeholder. Null text and text without secrets are unchanged.
    """

    def redact_batch(texts: pa.Array) -> tuple[list, list]:
        secrets_by_row = _scan(texts, model)
        redacted_texts = [
            _redact_text(value.as_py(), secrets, placeholder) if secrets else None
            for value, secrets in zip(texts, secrets_by_row)
        ]
        return list(map(len, secrets_by_row)), redacted_texts

    redacted_df = add_batch_columns(
        docs, sanitise_text(text), "n_secrets long, redacted string", redact_batch
    )
    return redacted_df.withColumn("redacted", coalesce("redacted", text))


def query_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of its high-confidence spans, and all spans.

    Each span covers the full match. Spans are sorted by match start, then by kind.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned_df = scan_secrets(docs, fit_secret_model(generate_synthetic_findings(docs)))

    def count_secrets(kind: str) -> Column:
        secrets_of_kind = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return size(secrets_of_kind).cast("long").alias(f"n_{kind}")

    def to_full_match(secret: Column) -> Column:
        return struct(
            secret["match_start"].alias("start"),
            array_position(lit(SECRET_KINDS), secret["kind"]).alias("rank"),
            secret["end"].alias("end"),
            secret["kind"].alias("kind"),
        )

    def format_spans(secrets: Column) -> Column:
        matches = sort_array(transform(secrets, to_full_match))
        formatted = transform(
            matches, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    high_confidence = F.filter("secrets", lambda secret: secret["kind"] != LEARNED_KIND)
    return scanned_df.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in HIGH_CONFIDENCE_PATTERNS),
        sha2(format_spans(high_confidence), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(LEARNED_KIND),
    )


def _scan(texts: pa.Array, model: SecretModel) -> list[list[tuple]]:
    high_confidence = find_spans(texts, HIGH_CONFIDENCE_PATTERNS)
    locations = []
    candidates = []
    for row, candidate_spans in enumerate(find_spans(texts, CANDIDATE_PATTERNS)):
        text = texts[row].as_py() if candidate_spans else ""
        for start, end in dict.fromkeys(
            (span.start, span.end) for span in candidate_spans
        ):
            locations.append((row, Span(LEARNED_KIND, start, end)))
            candidates.append(Candidate.at(text, start, end))

    secrets_by_row = [
        [_to_secret_record(span, 1.0) for span in spans] for spans in high_confidence
    ]
    probabilities = model.probabilities(candidates)
    for idx in np.flatnonzero(probabilities >= model.threshold):
        row, span = locations[idx]
        secrets_by_row[row].append(_to_secret_record(span, probabilities[idx]))
    return [_drop_covered_spans(secrets) for secrets in secrets_by_row]


def _to_secret_record(span: Span, probability: float) -> tuple:
    return span.kind, span.start, span.end, probability, span.start - span.lead


def _drop_covered_spans(secrets: list[tuple]) -> list[tuple]:
    filtered_secrets, max_end = [], 0
    for kind, start, end, *rest in sorted(secrets, key=lambda secret: secret[1]):
        if kind != LEARNED_KIND or end > max_end:
            filtered_secrets.append((kind, start, end, *rest))
        max_end = max(max_end, end)
    return filtered_secrets


def _redact_text(text: str, secrets: list[tuple], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in secrets:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
