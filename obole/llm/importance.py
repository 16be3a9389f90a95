"""A document quality classifier based on importance resampling.

Two generative models over hashed unigrams and bigrams are fitted to the target and raw corpora.
A document's weight is its likelihood ratio under these models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to weight.
See Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from obole.llm.batches import add_batch_columns, count_by_label, sanitise_text
from obole.llm.tables import hash_sample, read_corpus_table
from obole.llm.words import Words, ngrams
from obole.session import written

NUM_BUCKETS = 1 << 14
PRIOR_COUNT = 20
PASSAGE_NGRAMS, FEWEST_NGRAMS = 256, 32
PUNCTUATION_PATTERN = r"[^\p{L}\p{M}\p{N}\s]+"
MAX_LABELLED_DOCS = 200_000
LOW_GOOD_QUANTILE, HIGH_BAD_QUANTILE = 0.01, 0.9
MAX_COLLECTED_KEYS = 10_000
QUANTILE_ERROR = 1e-4


def fit_log_ratios(target: DataFrame, raw: DataFrame, text: str = "text") -> np.ndarray:
    """Return the log probability ratio of ``target`` to ``raw`` for each n-gram bucket.

    All rows of both inputs are counted. Each bucket is smoothed towards the raw rate with a
    pseudocount of ``PRIOR_COUNT``, which limits the influence of rare n-grams. If either input has
    no words, every log ratio is 0.
    """
    corpora = [
        df.select(lit(label).alias("side"), sanitise_text(text).alias("text"))
        for label, df in (("target", target), ("raw", raw))
    ]
    counts = count_by_label(
        corpora[0].union(corpora[1]),
        col("side"),
        col("text"),
        NUM_BUCKETS,
        lambda texts: np.bincount(_extract_features(texts)[0], minlength=NUM_BUCKETS),
    )
    if len(counts) < 2:
        return np.zeros(NUM_BUCKETS)
    expected = counts["raw"] * (counts["target"].sum() / counts["raw"].sum())
    return np.log((counts["target"] + PRIOR_COUNT) / (expected + PRIOR_COUNT))


def add_log_weights(
    docs: DataFrame, log_ratios: np.ndarray, text: str = "text"
) -> DataFrame:
    """Add a ``log_weight`` column, which is 0 for null or empty text.

    The weight is computed over the full text and normalised to ``PASSAGE_NGRAMS`` n-grams so that
    texts of different lengths are comparable. The n-gram count is floored at ``FEWEST_NGRAMS``
    because shorter texts provide little evidence.
    """

    def compute_log_weights(texts: pa.Array) -> list[np.ndarray]:
        buckets, row_ids = _extract_features(texts)
        lengths = np.maximum(np.bincount(row_ids, minlength=len(texts)), FEWEST_NGRAMS)
        return [
            np.bincount(row_ids, log_ratios[buckets], len(texts))
            * PASSAGE_NGRAMS
            / lengths
        ]

    return add_batch_columns(
        docs, sanitise_text(text), "log_weight double", compute_log_weights
    )


def resample(
    weighted_df: DataFrame, k: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Flag a weighted sample of ``k`` rows, or all rows if there are fewer.

    Returns ``doc_id``, ``log_weight``, ``sample_key`` and the ``kept`` flag. The noise is derived
    from a hash of the id, so task retries draw the same sample. Duplicates and other rows tied at
    the cutoff are all kept. A null ``log_weight`` is treated as 0.
    """
    sample_key = (
        coalesce("log_weight", lit(0.0)) + _gumbel_noise(col(key), seed)
    ).alias("sample_key")
    keyed_df = written(
        weighted_df.select(col(key).alias("doc_id"), "log_weight", sample_key)
    )
    k = min(k, keyed_df.count())
    threshold = kth_largest(keyed_df, "sample_key", k) if k > 0 else math.inf
    return keyed_df.withColumn("kept", col("sample_key") >= threshold)


def kth_largest(
    rows: DataFrame, name: str, k: int, max_collected: int = MAX_COLLECTED_KEYS
) -> float:
    """Return the exact ``k``-th largest value of a non-null column without a global sort.

    Each iteration picks two nearby pivots from approximate quantiles and uses exact counts to
    narrow the range, until few enough values remain to collect to the driver.
    """
    value, remaining = col(name), rows.count()
    while remaining > max_collected:
        probs = np.clip(
            1 - k / remaining + np.array([2, -2]) * QUANTILE_ERROR, 0, 1
        ).tolist()
        pivots = rows.approxQuantile(name, probs, QUANTILE_ERROR)
        count_exprs = [array(count_if(value > p), count_if(value >= p)) for p in pivots]
        num_skipped = 0
        for pivot, (num_above, num_at_or_above) in zip(
            pivots, rows.agg(*count_exprs).first()
        ):
            if num_above < k <= num_at_or_above:
                return pivot
            if k <= num_above:
                rows, remaining = rows.filter(value > pivot), num_above
                break
            rows, num_skipped = rows.filter(value < pivot), num_at_or_above
        k = k - num_skipped
        remaining = remaining - num_skipped
    return sorted(row[name] for row in rows.select(name).collect())[-k]


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Apply ``resample`` to ``docs``, targeting documents whose ``quality`` label is 1.

    Labels come from a hash sample of at most ``max_labelled`` documents. The target model is fitted
    to the good ones and the raw model to all documents. The sample size is the number of documents
    whose weight meets a threshold derived from the labelled set, so the class balance of the labels
    need not match that of the corpus.

    Null labels are ignored, and the minimum is used if a document has multiple labels. All
    documents are kept unless both good and bad labels are present. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    label_sample = broadcast(written(hash_sample(doc_labels, max_labelled)))
    log_ratios = fit_log_ratios(
        docs.join(label_sample, "doc_id").filter("is_good"), docs
    )
    weighted_df = written(add_log_weights(docs, log_ratios).drop("text"))

    labelled = weighted_df.join(label_sample, "doc_id").distinct().toArrow()
    threshold = _compute_quality_threshold(
        labelled["log_weight"].to_numpy(), labelled["is_good"].to_numpy()
    )
    return resample(
        weighted_df,
        weighted_df.filter(col("log_weight") >= threshold).count(),
        seed=seed,
    )


def query_importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log weight and whether quality resampling selects it."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return select_by_quality(docs, labels)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram.

    A run of punctuation counts as a word. All bigrams of two identical words map to bucket 0, so
    repetition is detected even for rare words.
    """
    words = Words.of(pc.replace_substring_regex(texts, PUNCTUATION_PATTERN, r" \0 "))
    unigrams = words.hashes()
    bigrams, bigram_row_ids = ngrams(unigrams, words.owners, 2)
    bigrams[(np.diff(words.codes) == 0)[np.diff(words.owners) == 0]] = 0
    buckets = np.concatenate([unigrams, bigrams]) % np.uint64(NUM_BUCKETS)
    return buckets.astype(np.intp), np.concatenate([words.owners, bigram_row_ids])


def _gumbel_noise(key: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(key, lit(seed)), 12) + 0.5) / float(1 << 52)
    return -log(-log(uniform))


def _compute_quality_threshold(log_weights: np.ndarray, is_good: np.ndarray) -> float:
    """Return the midpoint of the upper quantile of bad weights and the lower quantile of good ones.

    The result never exceeds the good quantile. That quantile is capped at 0 because the model was
    fitted to the good documents, which inflates their weights.
    """
    if is_good.all() or not is_good.any():
        return -math.inf
    good_quantile = min(np.quantile(log_weights[is_good], LOW_GOOD_QUANTILE), 0)
    bad_quantile = np.quantile(log_weights[~is_good], HIGH_BAD_QUANTILE)
    return float(min(good_quantile, (good_quantile + bad_quantile) / 2))
