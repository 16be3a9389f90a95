"""A small character-level CNN in NumPy that separates secrets from false positives."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

CONTEXT_BEFORE, CONTEXT_AFTER = 24, 8
VOCAB_SIZE = 128
EMBEDDING, KERNEL, FILTERS, HIDDEN = 16, 5, 48, 32
BATCH = 48
TRAINING_STEPS = 500
LEARNING_RATE = 0.01
CALIBRATION_SHARE = 0.25
POSITIONS_AT_ONCE = 1 << 15

_CHAR_CLASS_PREDICATES = (str.islower, str.isupper, str.isdigit, str.isspace)
_CHAR_CLASSES = np.array(
    [
        [predicate(chr(code)) for predicate in _CHAR_CLASS_PREDICATES]
        for code in range(VOCAB_SIZE)
    ]
)
# Each row one-hot encodes a character, its class and its segment (before, value or after).
_INPUT_FEATURES = np.hstack(
    [
        np.tile(np.hstack([np.eye(VOCAB_SIZE), _CHAR_CLASSES]), (3, 1)),
        np.repeat(np.eye(3), VOCAB_SIZE, axis=0),
    ]
).astype(np.float32)


class Candidate(NamedTuple):
    """The full text of a potential secret and its surrounding context."""

    before: str
    value: str
    after: str

    @classmethod
    def at(cls, text: str, start: int, end: int) -> "Candidate":
        before = text[max(start - CONTEXT_BEFORE, 0) : start]
        return cls(before, text[start:end], text[end : end + CONTEXT_AFTER])

    def codes(self) -> np.ndarray:
        """Encode the candidate as row indices into ``_INPUT_FEATURES``.

        Short contexts are padded, and all non-ASCII characters share one vocabulary entry.
        """
        before = self.before[-CONTEXT_BEFORE:].rjust(CONTEXT_BEFORE, "\n")
        after = self.after[:CONTEXT_AFTER].ljust(CONTEXT_AFTER, "\n")
        code_points = np.frombuffer(
            (before + self.value + after).encode("utf-32-le"), "<u4"
        )
        segment_ids = np.repeat(
            np.arange(3, dtype=np.int16), [len(before), len(self.value), len(after)]
        )
        return segment_ids * VOCAB_SIZE + np.minimum(
            code_points, VOCAB_SIZE - 1
        ).astype(np.int16)


class SecretClassifier:
    """A CNN with an embedding layer, one convolution, global max pooling and one hidden layer."""

    def __init__(self, rng: np.random.Generator):
        def init_weights(in_dim: int, out_dim: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, math.sqrt(2 / fan_in), (in_dim, out_dim)).astype(
                np.float32
            )

        self.weights = {
            "embedding": init_weights(_INPUT_FEATURES.shape[1], EMBEDDING, EMBEDDING),
            "filters": init_weights(KERNEL * EMBEDDING, FILTERS, KERNEL * EMBEDDING),
            "hidden": init_weights(FILTERS, HIDDEN, FILTERS),
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "output": init_weights(HIDDEN, 1, HIDDEN * FILTERS)[:, 0],
            "output_bias": np.zeros(1, np.float32),
        }

    def logits(self, candidates: Sequence[Candidate]) -> np.ndarray:
        embeddings = _INPUT_FEATURES @ self.weights["embedding"]
        pooled = [
            self._strongest(embeddings, candidate.codes())[0]
            for candidate in candidates
        ]
        return self._head(np.reshape(pooled, (-1, FILTERS)))[1]

    def gradients(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> dict:
        """Compute mean log loss gradients, which flow only through each filter's argmax window."""
        weights = self.weights
        embeddings = _INPUT_FEATURES @ self.weights["embedding"]
        pooled, windows = map(
            np.stack, zip(*(self._strongest(embeddings, x) for x in examples))
        )
        hidden, logits = self._head(pooled)

        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(
            embeddings.dtype
        )
        grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
        grad_pooled = grad_hidden @ weights["hidden"].T
        conv_inputs = embeddings[windows].reshape(len(labels), FILTERS, -1)
        grad_conv_inputs = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            -1, EMBEDDING
        )
        grad_embeddings = [
            np.bincount(windows.ravel(), column, len(embeddings))
            for column in grad_conv_inputs.T
        ]
        return {
            "embedding": (
                np.array(grad_embeddings, embeddings.dtype) @ _INPUT_FEATURES
            ).T,
            "filters": np.einsum("bfi,bf->if", conv_inputs, grad_pooled),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def train(
        self, examples: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ):
        """Train with Adam on random mini-batches, decaying the learning rate to zero."""
        first_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for step in range(1, TRAINING_STEPS + 1):
            batch = rng.integers(len(examples), size=BATCH)
            step_size = (
                LEARNING_RATE
                * min(2 * (1 - step / TRAINING_STEPS), 1)
                / (1 - 0.9**step)
            )
            for name, grad in self.gradients(
                [examples[i] for i in batch], labels[batch]
            ).items():
                first_moments[name] += 0.1 * (grad - first_moments[name])
                second_moments[name] += 0.01 * (grad**2 - second_moments[name])
                rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= step_size * first_moments[name] / rms

    def _strongest(
        self, embeddings: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation and argmax window, for input of any length."""
        offsets = np.arange(KERNEL)
        filters = np.arange(FILTERS)
        pooled = np.full(FILTERS, -np.inf, embeddings.dtype)
        positions = np.zeros(FILTERS, int)
        num_windows = len(codes) - KERNEL + 1
        for start in range(0, num_windows, POSITIONS_AT_ONCE):
            windows = codes[
                np.arange(start, min(start + POSITIONS_AT_ONCE, num_windows))[:, None]
                + offsets
            ]
            activations = (
                embeddings.take(windows, 0).reshape(len(windows), -1)
                @ self.weights["filters"]
            )
            max_idx = activations.argmax(axis=0)
            block_max = activations[max_idx, filters]
            pooled, positions = np.maximum(pooled, block_max), np.where(
                block_max > pooled, max_idx + start, positions
            )
        return pooled, codes[positions[:, None] + offsets]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]


@dataclass(frozen=True)
class SecretModel:
    """A trained classifier with its Platt scaling parameters and decision threshold."""

    network: SecretClassifier
    slope: float
    intercept: float
    threshold: float

    @classmethod
    def fit(
        cls,
        candidates: Sequence[Candidate],
        labels: Sequence[bool],
        recall: float,
        seed: int = 0,
    ) -> "SecretModel":
        """Train the classifier, then calibrate it and pick a threshold on a stratified holdout set.

        The threshold is 0.5, or lower if needed to reach the target ``recall`` on the holdout set.
        """
        rng = np.random.default_rng(seed)
        labels = np.array(labels, bool)
        if min(labels.sum(), (~labels).sum()) < 2:
            raise ValueError(
                "training needs at least two secrets and two harmless findings"
            )
        is_holdout = np.zeros(len(labels), bool)
        for rows in (np.flatnonzero(labels), np.flatnonzero(~labels)):
            is_holdout[
                rng.permutation(rows)[: math.ceil(CALIBRATION_SHARE * len(rows))]
            ] = True

        network = SecretClassifier(rng)
        examples = [candidates[row].codes() for row in np.flatnonzero(~is_holdout)]
        network.train(examples, labels[~is_holdout], rng)
        logits = network.logits([candidates[row] for row in np.flatnonzero(is_holdout)])
        slope, intercept = _fit_platt_scaling(logits, labels[is_holdout])
        positive_probs = sigmoid(slope * logits[labels[is_holdout]] + intercept)
        recall_threshold = float(
            np.quantile(positive_probs, 1 - recall, method="lower")
        )
        return cls(network, slope, intercept, min(recall_threshold, 0.5))

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(candidates) + self.intercept)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(float))


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method. Platt's smoothed targets keep it finite."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])
