"""Synthetic labelled findings for training secret detection before any have been reviewed.

Examples are built from passages sampled from the corpus. High-confidence pattern matches are
labelled as secrets and the remaining candidates as non-secrets. To add variety to both classes,
random strings in well-known credential formats and harmless look-alikes are injected into the same
passages. None of the generated strings is a real credential.
"""

import string
from collections.abc import Iterator
from itertools import cycle, islice
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, regexp_instr, substring

from obole.llm.batches import sanitise_text
from obole.llm.secret_network import Candidate
from obole.llm.secret_patterns import (
    HIGH_CONFIDENCE_PATTERNS,
    CANDIDATE_PATTERNS,
    Span,
    find_spans,
)
from obole.llm.tables import hash_sample

MAX_PASSAGES = 6_000
PASSAGE_CHARS = 200
FINDINGS_SCHEMA = pa.schema(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)

ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "upper": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "url": string.ascii_letters + string.digits + "-_",
    "base64": string.ascii_letters + string.digits + "+/",
    "typed": string.ascii_letters + string.digits * 2 + "!#$%&*?",
}

# In the templates below, {mixed:20-30} expands to 20 to 30 random characters from that alphabet,
# {word} expands to a word from the passage, and « » delimit the secret.
SECRET_NAMES = (
    "pwd pass passphrase auth credential private_key access_key signing_key DB_PASS"
)
NON_SECRET_NAMES = (
    "id name user host path version date commit checksum order file url etag title size"
)
SECRET_FORMATS = (
    "«ghp_{mixed:36}»",
    "«glpat-{url:20}»",
    "«xoxb-{digits:11}-{digits:12}-{mixed:24}»",
    "«sk_live_{mixed:24-32}»",
    "«sk-{mixed:32-48}»",
    "«AIza{url:35}»",
    "«ASIA{upper:16}»",
    "«eyJ{url:17-33}.eyJ{url:20-60}.{url:43}»",
    "«{base64:40}»",
    "«{mixed:24-48}»",
    "Authorization: Bearer «{url:24-48}»",
    "Authorization: Basic «{base64:22}==»",
    "postgres://{word}:«{typed:8-16}»@{word}.example.com",
    "https://{word}:«{mixed:8-20}»@{word}.example.org/{word}",
    "{secret_name}=«{typed:10-20}»",
    '{secret_name} = "«{mixed:12-40}»"',
    "{secret_name}: «{hex:16-30}»",
    "{secret_name}=«{hex:16-30}»",
    '"{secret_name}": "«{base64:20-44}»"',
    "{secret_name}: «{Word}{Word}{digits:2-4}!»",
)
NON_SECRET_FORMATS = (
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
    "{digits:12-19}",
    "{digits:4}-{digits:4}-{digits:4}-{digits:4}",
    "{digits:2-3}.{digits:2-3}.{digits:2-3}.{digits:2-3}",
    "+1-{digits:3}-555-{digits:4}",
    "20{digits:2}-0{digits:1}-1{digits:1}T{digits:2}:{digits:2}:{digits:2}.{digits:6}Z",
    "ISBN 978-{digits:1}-{digits:4}-{digits:4}-{digits:1}",
    "{word}.{word}{digits:1-4}@{word}{digits:0-1}.example.com",
    "https://www.example.org/{word}/{word}-{word}-{digits:2-6}.html",
    "/usr/lib/{word}{digits:1}/{word}_{word}.py",
    "{word}-{digits:1}.{digits:1-2}.{digits:1-2}-linux-x86_64.tar.gz",
    "get{Word}{Word}{Word}()",
    "{Word}{Word}{Word}{digits:0-2}",
    "{word}{word}{Word}",
    "{WORD}_{WORD}_{digits:1-4}",
    "IMG_{digits:8}_{digits:6}.jpg",
    "commit {hex:12-16}",
    "{plain_name}={digits:8-12}",
    "{plain_name}: {hex:8-30}",
    '{plain_name} = "{word}-{word}-{digits:1-4}"',
    '"{plain_name}": "{word}_{word}.json"',
    "{secret_name}=${WORD}_{WORD}",
    "{secret_name} = settings.{word}_{word}",
    "{secret_name}: **********",
)


def generate_synthetic_findings(
    docs: DataFrame, text_col: str = "text", passages: int = MAX_PASSAGES, seed: int = 0
) -> DataFrame:
    """Generate ``before``, ``value``, ``after`` and ``is_secret`` rows from sampled passages.

    Up to ``passages`` passages are hash-sampled, each taken around the first digit in its text,
    where candidates are likely. Passages are reused if the corpus is small. If it is empty, the
    findings come from the templates alone.
    """
    start = greatest(regexp_instr(text_col, lit("[0-9]")) - PASSAGE_CHARS // 2, lit(1))
    passage_df = docs.select(
        substring(sanitise_text(text_col), start, PASSAGE_CHARS).alias("passage")
    )
    sample = sorted(
        hash_sample(passage_df, passages).toArrow()["passage"].to_pylist()
    ) or [""]

    rng = Random(seed)
    augmented = [
        _inject_synthetic_value(passage, rng)
        for passage in islice(cycle(sample), passages)
    ]
    rows = [dict(zip(FINDINGS_SCHEMA.names, row)) for row in _label(augmented)]
    return docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, FINDINGS_SCHEMA)
    )


class _RandomFormatter(string.Formatter):
    """Fills template placeholders with random values."""

    def __init__(self, words: list[str], rng: Random):
        words = [word.lower() for word in words if word.isascii() and word.isalpha()]
        words = words or NON_SECRET_NAMES.split()
        self._random = rng
        self._choices = {
            "word": words,
            "Word": [word.title() for word in words],
            "WORD": [word.upper() for word in words],
            "secret_name": SECRET_NAMES.split(),
            "plain_name": NON_SECRET_NAMES.split(),
        }

    def get_value(self, key, args, kwargs) -> str:
        return ALPHABETS.get(key) or self._random.choice(self._choices[key])

    def format_field(self, value: str, format_spec: str) -> str:
        if not format_spec:
            return value
        lengths = [int(length) for length in format_spec.split("-")]
        return "".join(
            self._random.choices(value, k=self._random.randint(lengths[0], lengths[-1]))
        )


def _inject_synthetic_value(passage: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert a random value into the passage and return the text and any injected secret's span.

    The first and last words are dropped because they may be truncated.
    """
    words = passage.split(" ")[1:-1]
    template = rng.choice(rng.choice((SECRET_FORMATS, NON_SECRET_FORMATS)))
    # Avoid splitting an existing assignment, or its secret would be labelled as a non-secret.
    safe_positions = [
        i for i in range(1, len(words)) if not {*":="} & {*words[i - 1], *words[i]}
    ]
    pos = rng.choice([0, len(words), *safe_positions])
    marked = " ".join(
        [*words[:pos], _RandomFormatter(words, rng).format(template), *words[pos:]]
    )
    prefix_length = len(" ".join(words[:pos]))
    if "«" not in template:
        return marked, []
    start = marked.index("«", prefix_length)
    end = marked.index("»", prefix_length)
    text = marked[:start] + marked[start + 1 : end] + marked[end + 1 :]
    return text, [Span("planted", start, end - 1)]


def _label(augmented: list[tuple[str, list[Span]]]) -> Iterator[tuple]:
    """Yield labelled candidates, skipping ambiguous ones that lie only partly within a secret."""
    texts = pa.array([text for text, _ in augmented], pa.string())
    matches = zip(
        augmented,
        find_spans(texts, HIGH_CONFIDENCE_PATTERNS),
        find_spans(texts, CANDIDATE_PATTERNS),
    )
    for (text, injected), detected, candidates in matches:
        for span in dict.fromkeys(
            Span("", match.start, match.end) for match in candidates
        ):
            overlapping = [
                secret for secret in (*injected, *detected) if secret.overlaps(span)
            ]
            if not overlapping or any(secret.holds(span) for secret in overlapping):
                yield (*Candidate.at(text, span.start, span.end), bool(overlapping))
