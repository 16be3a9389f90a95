"""Rule-based quality filtering using a ledger of per-document failure bitmasks.

The text is scanned once. The ledger stores each document's metrics and one bit per failed rule, so
new policies and rule ablations can be evaluated without rereading the text. Thresholds follow Rae
et al., "Scaling Language Models" (2021), excluding those specific to English.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_count,
    coalesce,
    col,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from obole.functions.evaluation import prevent_inlining, let
from obole.llm.tables import read_corpus_table
from obole.session import written

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that flags a document. Never reuse a bit for another rule."""

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: int
    fatal: tuple[Rule, ...]
    minor: tuple[Rule, ...] = ()
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        minor_failures = bit_count(bits.bitwiseAND(build_rule_mask(self.minor)))
        return (bits.bitwiseAND(build_rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


TOO_SHORT = Rule(0, "too_short", "n_words < 20")
REPEATED_PASSAGES = Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words")
SYMBOLS = Rule(2, "symbols", "100 * n_symbols > 10 * n_words")
EXCESSIVE_UPPERCASE = Rule(3, "shouting", "100 * n_capitals > 40 * n_letters")
FEW_LETTERS = Rule(4, "few_letters", "100 * n_letters < 50 * word_chars")
WORD_LENGTH = Rule(
    5, "word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
REPEATED_LINES = Rule(6, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
BULLETS = Rule(7, "bullets", "100 * n_bullet_lines > 90 * n_lines")
ELLIPSES = Rule(8, "ellipses", "100 * n_ellipsis_lines > 30 * n_lines")
TOO_LONG = Rule(9, "too_long", "n_words > 100000")

BASE_POLICY = Policy(1, (TOO_SHORT, REPEATED_PASSAGES))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, SYMBOLS, EXCESSIVE_UPPERCASE, FEW_LETTERS),
    minor=(WORD_LENGTH, REPEATED_LINES, BULLETS, ELLIPSES, TOO_LONG),
    tolerated=1,
)
RULES = (*CURRENT_POLICY.fatal, *CURRENT_POLICY.minor)


def build_rule_mask(rules: Sequence[Rule]) -> int:
    """Combine the bits of ``rules`` into a bitmask."""
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    return sum(1 << bit for bit in bits)


def build_ledger(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the metrics, ``failure_bits`` and ``checked_bits`` (the rules evaluated).

    Produces one row per input row, including duplicates, without a shuffle. All metrics are 0 for
    null or empty text, and long text is not truncated. Other columns are ignored.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), coalesce(text_col, lit("")).alias("text")
    )
    words = regexp_extract_all("text", lit(WORD), 0)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    tokenised = texts.withColumn("words", prevent_inlining(words)).withColumn(
        "lines", lines
    )
    metrics = tokenised.select(
        "doc_id",
        *(
            value.cast("long").alias(name)
            for name, value in _build_metric_columns().items()
        )
    )
    bits = [
        when(expr(rule.fails), build_rule_mask([rule])).otherwise(0) for rule in rules
    ]
    return metrics.withColumns(
        {
            "failure_bits": sum(bits, lit(0).cast("long")),
            "checked_bits": lit(build_rule_mask(rules)).cast("long"),
        }
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``policy_version`` and ``kept``, which is null if any policy rule was not evaluated."""
    required_mask = build_rule_mask((*policy.fatal, *policy.minor))
    all_checked = col("checked_bits").bitwiseAND(required_mask) == required_mask
    is_kept = when(all_checked, policy.keeps(col("failure_bits")))
    return ledger.withColumns({"policy_version": lit(policy.version), "kept": is_kept})


def compute_ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Count each rule's failing documents, and the documents and words recovered by removing it.

    The ledger is pre-aggregated to one row per failure bitmask. An empty ledger gives zero counts.
    """
    bits = col("failure_bits")
    counts = ledger.groupBy(bits).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def sum_if(condition: Column, value_col: str) -> Column:
        return coalesce(F.sum(when(condition, col(value_col))), lit(0))

    def ablate_rule(rule: Rule) -> Column:
        is_recovered = policy.keeps(
            bits.bitwiseAND(~build_rule_mask([rule]))
        ) & ~policy.keeps(bits)
        return struct(
            lit(rule.name).alias("rule"),
            sum_if(bits.bitwiseAND(build_rule_mask([rule])) != 0, "docs").alias(
                "docs_failing"
            ),
            sum_if(is_recovered, "docs").alias("docs_regained"),
            sum_if(is_recovered, "words").alias("words_regained"),
        )

    ablations = array(*map(ablate_rule, (*policy.fatal, *policy.minor))).alias(
        "effects"
    )
    return counts.agg(ablations).select(inline("effects"))


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count the documents and words kept by both policies, by only one, or by neither."""
    bits = col("failure_bits")
    keep_flags = old.keeps(bits).alias("kept_before"), new.keeps(bits).alias(
        "kept_after"
    )
    return ledger.groupBy(*keep_flags).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def query_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and its results under the base and current policies."""
    ledger = written(build_ledger(read_corpus_table(spark, data_dir, "documents")))
    return apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def _build_metric_columns() -> dict[str, Column]:
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return let(
            rtrim(line, lit(" \t\r")), lambda x: x.endswith("...") | x.endswith("…")
        )

    word_chars = length(array_join(words, ""))
    non_letter_chars = regexp_count(text, lit(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"))
    return {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_letters": word_chars - non_letter_chars,
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^[\x20\x09]*[-*•]"),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of ``REPEAT_WINDOW`` words.

    Most texts have no duplicates, so n-grams are built and sorted only if their hashes repeat.
    """
    starts = sequence(lit(1), greatest(size(words) - REPEAT_WINDOW + 1, lit(1)))

    def build_ngram(start: Column) -> Column:
        ngram = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(ngram.alias("window"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            before = get(ngrams, i - 1)
            after = get(ngrams, i + 1)
            return (ngram["window"] == before["window"]) | (
                ngram["window"] == after["window"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        new_word_counts = transform(
            duplicate_starts,
            lambda start, i: least(
                lit(REPEAT_WINDOW), start - get(duplicate_starts, i - 1)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return when(size(array_distinct(hashes)) == size(starts), 0).otherwise(exact_count)
