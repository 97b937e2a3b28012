"""A linear text classifier over averaged embeddings of hashed character n-grams.

Implements the model from Joulin et al., "Bag of tricks for efficient text classification" (2016).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from wardledger.llm.text_batches import lengths_to_offsets

_BUCKET_BITS = 18
_DIMENSIONS = 16
_LONGEST_NGRAM = 4
_SPACE = ord(" ")

_STEPS = 1500
_BATCH_TEXTS = 64
_LEARNING_RATE = 0.5
_NGRAMS_PER_STEP = (16, 64)
_NGRAMS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Subwords:
    """Texts normalized to lowercase letters, with a single space around each word."""

    points: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Subwords":
        """Normalize a non-empty array of texts. Nulls are treated as empty strings."""
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        counts = np.bincount(code_points)
        char_map = np.full(len(counts), _SPACE, np.uint32)
        is_letter = np.zeros(len(counts), bool)
        for code_point in np.flatnonzero(counts).tolist():
            if (category := unicodedata.category(chr(code_point))[0]) in "LM":
                char_map[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    category == "L",
                )
        has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
        code_points = char_map[code_points]
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        return cls(code_points[keep_mask], lengths_to_offsets(lengths), has_letter)

    def buckets(self) -> Iterator[np.ndarray]:
        """For each n, yield the hash bucket of the n-gram ending at each position of each text."""
        hashes = np.zeros(len(self.points), np.uint32)
        for _ in range(_LONGEST_NGRAM):
            prev_hashes = np.roll(hashes, 1)
            prev_hashes[self.bounds[:-1]] = 0
            hashes = ((prev_hashes ^ prev_hashes >> 15) + self.points) * 0x9E3779B1
            yield hashes >> 32 - _BUCKET_BITS


@dataclass(frozen=True)
class SubwordModel:
    """Per-bucket embeddings, per-label softmax weights, and the rejection threshold."""

    labels: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    min_score: float

    def probabilities(self, subwords: Subwords) -> np.ndarray:
        """Return the label probabilities for each text, using all of its n-grams."""
        offsets = subwords.bounds
        sums = np.zeros((len(offsets) - 1, self.embeddings.shape[1]))
        for buckets in subwords.buckets():
            for start in range(0, len(buckets), _NGRAMS_AT_ONCE):
                vectors = self.embeddings.take(
                    buckets[start : start + _NGRAMS_AT_ONCE], axis=0
                )
                end = start + len(vectors)
                rows = slice(
                    offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
                )
                sums[rows] += np.add.reduceat(
                    vectors, np.maximum(offsets[rows] - start, 0)
                )
        return _softmax(
            sums / (_LONGEST_NGRAM * np.diff(offsets))[:, None] @ self.weights
        )


def train(
    ngrams: np.ndarray, labels: list[str], false_rejection_rate: float, seed: int
) -> SubwordModel:
    """Fit a model to rows of n-gram buckets, one row per labelled text.

    Every fifth text of each label is held out to calibrate the softmax temperature and the
    rejection threshold, which is the `false_rejection_rate` quantile of the scores of correct
    predictions. The threshold is clipped to [0.5, 0.7], so ambiguous predictions are always
    rejected and confident ones never are.
    """
    classes, targets = np.unique(np.array(labels, object), return_inverse=True)
    held_out = np.zeros(len(targets), bool)
    for target in range(len(classes)):
        held_out[np.flatnonzero(targets == target)[4::5]] = True
    embeddings, weights = _run_sgd(
        ngrams[~held_out], targets[~held_out], len(classes), seed
    )
    if len(classes) < _DIMENSIONS:
        # The model is linear, so with few labels it is cheaper to apply the weights first.
        embeddings, weights = embeddings @ weights, np.eye(len(classes))
    # Quantize so that sums are exact and a text's score doesn't depend on its position in a batch.
    embeddings = np.round(embeddings * 2**16) / 2**16
    model = SubwordModel(tuple(classes), embeddings, weights, 0.5)
    if not held_out.any():
        return model
    logits = (
        np.array([embeddings[row].mean(axis=0) for row in ngrams[held_out]]) @ weights
    )
    inv_temperature = _fit_inverse_temperature(logits, targets[held_out])
    correct_scores = _softmax(inv_temperature * logits).max(axis=1)[
        logits.argmax(axis=1) == targets[held_out]
    ]
    threshold = (
        np.quantile(correct_scores, false_rejection_rate, method="lower")
        if len(correct_scores)
        else 0
    )
    return replace(
        model,
        weights=inv_temperature * weights,
        min_score=float(np.clip(threshold, 0.5, 0.7)),
    )


def _run_sgd(
    ngrams: np.ndarray, targets: np.ndarray, n_classes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy by stochastic gradient descent with class-balanced sampling.

    Each step samples only a few n-grams per text, so the model also learns to handle short texts.
    Embeddings are zero-initialized, so unseen n-grams (e.g. from an unknown script) favour no label.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS))
    weights = rng.normal(size=(_DIMENSIONS, n_classes))
    sample_weights = 1 / np.bincount(targets)[targets]
    n_steps = _STEPS * max(1, n_classes // 4)
    batches = rng.choice(
        len(targets), (n_steps, _BATCH_TEXTS), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches):
        learning_rate = _LEARNING_RATE * (1 - step / n_steps)
        n_ngrams = _NGRAMS_PER_STEP[step % len(_NGRAMS_PER_STEP)]
        sampled_ngrams = ngrams[
            batch[:, None], rng.integers(ngrams.shape[1], size=(len(batch), n_ngrams))
        ]
        hidden = embeddings[sampled_ngrams].mean(axis=1)
        errors = _softmax(hidden @ weights)
        errors[np.arange(len(batch)), targets[batch]] -= 1
        flat_indices = (
            sampled_ngrams[..., None] * _DIMENSIONS + np.arange(_DIMENSIONS)
        ).ravel()
        gradients = np.repeat(errors @ weights.T / n_ngrams, n_ngrams, axis=0).ravel()
        np.add.at(embeddings.ravel(), flat_indices, -learning_rate * gradients)
        weights -= learning_rate * hidden.T @ errors / len(batch)
    return embeddings, weights


def _fit_inverse_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the inverse temperature that minimizes the loss, smoothing labels as in Platt scaling."""
    n_samples, n_classes = logits.shape
    smoothed_targets = (np.eye(n_classes)[targets] * n_samples + 1) / (
        n_samples + n_classes
    )

    def loss(inv_temperature: float) -> float:
        return -np.sum(
            smoothed_targets * np.log(_softmax(inv_temperature * logits) + 1e-300)
        )

    return min(np.geomspace(0.1, 10, 41), key=loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
