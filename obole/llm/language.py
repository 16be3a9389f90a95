"""Language identification for documents that may mix languages.

A text is a mixture: each word comes from one language, with a likelihood given by its character
n-grams. Expectation-maximisation estimates the proportions, and a language is added to the text's
set only if it raises the likelihood by more than a penalty. See Lui, Lau and Baldwin, "Automatic
Detection and Language Identification of Multilingual Documents" (TACL 2014).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32

from obole.llm.batches import add_batch_columns, count_by_label, sanitise_text
from obole.llm.tables import read_corpus_table
from obole.llm.words import Words, group_offsets, extend_hash

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_BUCKETS = 1 << 17
MAX_MODEL_CELLS = 1 << 23
SMOOTHING_WEIGHT = 0.01
EXTRA_LANGUAGE_PENALTY = 3.0
EM_STEPS = 50
EM_TOLERANCE = 1e-3
MIN_LIKELIHOOD = 1e-4
NUM_FOLDS = 5

PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each n-gram bucket (columns) in each language (rows)."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_cells: int = MAX_MODEL_CELLS,
) -> LanguageModel:
    """Fit a character n-gram model on all documents that have a language label.

    The model has at most ``max_cells`` entries: with very many languages, n-grams are hashed into
    fewer buckets. A language whose texts contain no letters is left out.
    """
    num_buckets = min(
        NUM_BUCKETS, max_cells // max(docs.select(lang).distinct().count(), 1)
    )
    if num_buckets == 0:
        raise ValueError(f"column {lang} has more than {max_cells} different values")

    def count_ngrams(texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        bucket_ids, vocab_ids = _character_ngrams(words.vocabulary, num_buckets)
        return np.bincount(bucket_ids, np.bincount(words.codes)[vocab_ids], num_buckets)

    counts = count_by_label(
        docs, col(lang), sanitise_text(text), num_buckets, count_ngrams
    )
    return LanguageModel(
        list(counts),
        _smooth_counts(np.reshape(list(counts.values()), (-1, num_buckets))),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    penalty: float = EXTRA_LANGUAGE_PENALTY,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` (each detected language and its word share).

    Each additional language must improve the log-likelihood by ``penalty * log(1 + words)``.
    ``lang_pred`` is the language with the largest share, with ties broken by name. ``score`` is
    that share times the probability that its words are not in a language outside the set, so it is
    low for mixed and for ambiguous texts. A null text, a text without letters, or an empty model
    gives ``und``, 0 and no languages. Texts are never truncated and duplicate rows are preserved.
    """
    return add_batch_columns(
        docs,
        sanitise_text(text),
        PREDICTION_SCHEMA,
        lambda texts: _predict(texts, model, penalty),
    )


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a document is in the 20% of the corpus held out for evaluation."""
    return crc32(col(key).cast("string").cast("binary")) % NUM_FOLDS == 0


def query_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    language_set = array_join("languages.lang", ",").alias("language_set")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", language_set
    )


def _character_ngrams(
    vocabulary: list[str], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and vocabulary index of each n-gram that contains a letter.

    Non-letter characters are treated as spaces.
    """
    padded = "\n" + " \n".join(vocabulary).lower() + " "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    vocab_ids = np.cumsum(code_points == ord("\n")) - 1
    is_letter = np.char.isalpha(code_points.view("<U1"))
    letters = np.where(is_letter, code_points, ord(" ")).astype(np.uint64)

    hashes = np.zeros_like(letters)
    has_letter = np.zeros_like(is_letter)
    bucket_ids, ngram_vocab_ids = [], []
    for offset in range(min(MAX_NGRAM_LENGTH, len(letters))):
        num_ngrams = len(letters) - offset
        hashes = extend_hash(hashes[:num_ngrams], letters[offset:])
        has_letter = has_letter[:num_ngrams] | is_letter[offset:]
        is_valid = has_letter & (vocab_ids[:num_ngrams] == vocab_ids[offset:])
        bucket_ids.append(hashes[is_valid] % np.uint64(num_buckets))
        ngram_vocab_ids.append(vocab_ids[:num_ngrams][is_valid])
    return np.concatenate(bucket_ids).astype(np.intp), np.concatenate(ngram_vocab_ids)


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Return log-probabilities smoothed by interpolating each language with the overall mean.

    An n-gram that was never seen in training favours no language.
    """
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    pooled = frequencies.sum(axis=0) / max(len(counts), 1)
    smoothed = (1 - SMOOTHING_WEIGHT) * frequencies + SMOOTHING_WEIGHT * pooled
    return np.log(np.where(pooled > 0, smoothed, 1)).astype(np.float32)


@dataclass(frozen=True)
class _Evidence:
    """The likelihood of each word (columns) per language (rows), for texts of ``sizes`` words."""

    likelihoods: np.ndarray
    sizes: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(text_mask, self.sizes)
        return _Evidence(
            self.likelihoods.compress(word_mask, axis=1), self.sizes[text_mask]
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        starts = np.cumsum(self.sizes) - self.sizes
        return np.add.reduceat(values, starts, axis=-1, dtype=np.float64)

    def weighted(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            shares.astype(np.float32), self.sizes, axis=1
        )

    def responsibilities(self, shares: np.ndarray) -> np.ndarray:
        joint = self.weighted(shares)
        return joint / joint.sum(axis=0)

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self.per_text(np.log(self.weighted(shares).sum(axis=0)))

    def best_shares(self, allowed: np.ndarray) -> np.ndarray:
        """Estimate the ``allowed`` languages' shares with EM, checking convergence per text."""
        shares = allowed / allowed.sum(axis=0)
        active_indices = np.arange(len(self.sizes))
        evidence = self
        for _ in range(EM_STEPS):
            previous = shares[:, active_indices]
            updated = (
                evidence.per_text(evidence.responsibilities(previous)) / evidence.sizes
            )
            shares[:, active_indices] = updated
            unconverged = np.abs(updated - previous).max(axis=0) > EM_TOLERANCE
            if not unconverged.any():
                break
            if not unconverged.all():
                active_indices = active_indices[unconverged]
                evidence = evidence.of_texts(unconverged)
        return shares


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> tuple[list, ...]:
    mixtures = [[] for _ in range(len(texts))]
    scores = np.zeros(len(texts))
    words = Words.of(texts)
    bucket_ids, vocab_ids = _character_ngrams(
        words.vocabulary, model.log_probabilities.shape[1]
    )
    if model.languages and len(bucket_ids):
        vocab_size = len(words.vocabulary)
        log_probs = [
            np.bincount(vocab_ids, row[bucket_ids], vocab_size)
            for row in model.log_probabilities
        ]
        # Rescale because every letter is counted in n-grams of each length, and add a floor so
        # that no single word can rule out a language.
        relative_likelihoods = (
            np.exp((log_probs - np.max(log_probs, axis=0)) / MAX_NGRAM_LENGTH)
            + MIN_LIKELIHOOD
        )
        has_letter = np.bincount(vocab_ids, minlength=vocab_size)[words.codes] > 0
        sizes = np.diff(group_offsets(words.owners[has_letter], len(texts)))
        likelihoods = relative_likelihoods.astype(np.float32).take(
            words.codes[has_letter], axis=1
        )
        evidence = _Evidence(likelihoods, sizes[sizes > 0])

        shares = _select_languages(evidence, penalty)
        scores[sizes > 0] = np.minimum(
            shares.max(axis=0) * _confidence(evidence, shares), 1
        )
        for text_index, mixture in zip(np.flatnonzero(sizes), shares.T.tolist()):
            detected = [pair for pair in zip(model.languages, mixture) if pair[1] > 0]
            mixtures[text_index] = sorted(detected, key=lambda pair: -pair[1])
    return (
        [mixture[0][0] if mixture else UNDETERMINED for mixture in mixtures],
        scores,
        mixtures,
    )


def _select_languages(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Select each text's languages greedily and return their shares.

    Start from the most likely single language, then try the others in descending order of their
    share in the unrestricted mixture.
    """
    monolingual_ll = evidence.per_text(np.log(evidence.likelihoods))
    languages = np.arange(len(monolingual_ll))[:, None]
    shares = (languages == monolingual_ll.argmax(axis=0)).astype(float)
    best_ll = monolingual_ll.max(axis=0)
    unrestricted = evidence.best_shares(np.ones(monolingual_ll.shape, bool))
    upper_bound = evidence.log_likelihood(unrestricted)
    min_gain = penalty * np.log1p(evidence.sizes)

    for candidate in np.argsort(-unrestricted, axis=0, kind="stable"):
        is_new = (languages == candidate) & (shares == 0)
        can_improve = is_new.any(axis=0) & (upper_bound - best_ll > min_gain)
        if can_improve.any():
            trial_evidence = evidence.of_texts(can_improve)
            text_indices = np.flatnonzero(can_improve)
            trial_shares = trial_evidence.best_shares(
                (is_new | (shares > 0))[:, text_indices]
            )
            trial_ll = trial_evidence.log_likelihood(trial_shares)
            accepted = trial_ll - best_ll[text_indices] > min_gain[text_indices]
            shares[:, text_indices[accepted]], best_ll[text_indices[accepted]] = (
                trial_shares[:, accepted],
                trial_ll[accepted],
            )
    return shares


def _confidence(evidence: _Evidence, shares: np.ndarray) -> np.ndarray:
    """Return the posterior of the main language against the unselected languages.

    Each word is weighted by the main language's responsibility for it.
    """
    is_main = np.arange(len(shares))[:, None] == shares.argmax(axis=0)
    responsibility = evidence.weighted(shares * is_main).sum(
        axis=0
    ) / evidence.weighted(shares).sum(axis=0)
    weighted_ll = evidence.per_text(np.log(evidence.likelihoods) * responsibility)
    weighted_ll = np.where(is_main | (shares == 0), weighted_ll, -np.inf)
    odds = np.exp(weighted_ll - weighted_ll.max(axis=0))
    return (odds * is_main).sum(axis=0) / odds.sum(axis=0)
