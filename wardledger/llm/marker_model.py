"""Likelihood-ratio classifier for text made unwanted by a few words, such as abuse in good prose.

Two full n-gram models can't separate such text, because noise from ordinary words outweighs the
one word in fifty that carries the signal. The unwanted and acceptable classes therefore share
their probabilities, except in hash buckets whose counts differ significantly (the markers).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.bucket_counts import count_buckets
from wardledger.llm.text_batches import (
    Batches,
    hash_spans,
    lower_ascii,
    mix64,
    slice_batches,
    to_utf8_buffer,
    word_spans,
)

BUCKETS = 1 << 20

# Hash both the full word and its byte prefixes, so unseen forms of a known stem also match.
_STEM_BYTES = (4, 6)
_VIEWS = ("word", *(f"stem_{size}" for size in _STEM_BYTES))

# Minimum unwanted-to-acceptable likelihood ratio for a bucket to be a marker.
_MIN_RATIO = 5

_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class MarkerModel:
    """Log ratios for the `markers`, a shared one for `ordinary` buckets, and the prior log odds."""

    markers: np.ndarray
    log_ratios: np.ndarray
    ordinary: float
    prior: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds that each full text is unwanted, or the prior if it has no words."""
        text_indices, view_hashes = _hash_word_views(texts)
        word_scores = self._table[view_hashes % BUCKETS].mean(axis=0)
        return self.prior + np.bincount(text_indices, word_scores, len(texts))

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.full(BUCKETS, self.ordinary, np.float32)
        table[self.markers] = self.log_ratios
        return table


def fit_marker_model(
    unwanted_df: DataFrame, acceptable_df: DataFrame, text_column: str = "text"
) -> MarkerModel:
    """Learn which words mark a text as unwanted, using all rows of both DataFrames.

    A word is a run of letters and digits, with ASCII letters lowercased. In unwanted text, a word
    is counted once per distinct (previous word, next word) context, so duplicate documents and
    repeated lines don't turn ordinary words into markers. Null and empty texts are ignored. The
    prior log odds are capped at 0, so a text without markers is never classified as unwanted. If
    either input has no words, no text is classified as unwanted.
    """
    contexts_df = _select_text(unwanted_df, text_column).mapInArrow(
        _extract_word_contexts,
        ", ".join(["context bigint", *(f"{view} int" for view in _VIEWS)]),
    )
    unwanted_counts = count_buckets(
        contexts_df.distinct().drop("context"), _iter_bucket_columns, BUCKETS
    )
    acceptable_counts = count_buckets(
        _select_text(acceptable_df, text_column), _iter_batch_buckets, BUCKETS
    )
    if not (unwanted_counts.any() and acceptable_counts.any()):
        return MarkerModel(np.zeros(0, np.int64), np.zeros(0), 0.0, 0.0)

    prior_odds = unwanted_counts.sum() / acceptable_counts.sum()
    ratios = unwanted_counts / (acceptable_counts + 1) / prior_odds
    # At this significance threshold, fewer than one bucket is expected to pass by chance.
    is_marker = (ratios >= _MIN_RATIO) & (
        _log_likelihood_gain(unwanted_counts, acceptable_counts) > math.log(BUCKETS)
    )
    p_ordinary_unwanted, p_ordinary_acceptable = (
        1 - counts[is_marker].sum() / (counts.sum() + 1)
        for counts in (unwanted_counts, acceptable_counts)
    )
    return MarkerModel(
        markers=np.flatnonzero(is_marker),
        log_ratios=np.log(ratios[is_marker]),
        ordinary=math.log(p_ordinary_unwanted / p_ordinary_acceptable),
        prior=min(math.log(prior_odds), 0.0),
    )


def _log_likelihood_gain(
    unwanted_counts: np.ndarray, acceptable_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log-likelihood gain from using per-class rates over a pooled rate."""
    pooled_rate = np.maximum(unwanted_counts + acceptable_counts, 1) / (
        unwanted_counts.sum() + acceptable_counts.sum()
    )
    return sum(
        counts * np.log(np.maximum(counts, 1) / counts.sum() / pooled_rate)
        for counts in (unwanted_counts, acceptable_counts)
    )


def _select_text(docs: DataFrame, text_column: str) -> DataFrame:
    return docs.select(F.col(text_column).cast("string").alias("text"))


def _hash_word_views(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and a matrix of word hashes with one row per view."""
    data, offsets = to_utf8_buffer(texts)
    data = lower_ascii(data)
    starts, ends = word_spans(data, offsets, _WORD_BYTES)
    view_ends = [ends, *(np.minimum(starts + size, ends) for size in _STEM_BYTES)]
    view_hashes = [
        mix64(hash_spans(data, starts, span_ends) + view_index)
        for view_index, span_ends in enumerate(view_ends)
    ]
    return np.repeat(
        np.arange(len(texts)), np.diff(starts.searchsorted(offsets))
    ), np.array(view_hashes)


def _extract_word_contexts(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        text_indices, view_hashes = _hash_word_views(batch["text"])
        word_hashes = view_hashes[0]
        in_same_text = text_indices[1:] == text_indices[:-1]
        context_hashes = np.zeros_like(word_hashes)
        context_hashes[1:] += mix64(word_hashes[:-1]) * in_same_text
        context_hashes[:-1] += word_hashes[1:] * in_same_text
        buckets = dict(zip(_VIEWS, (view_hashes % BUCKETS).astype(np.int32)))
        yield pa.record_batch({"context": context_hashes.view(np.int64)} | buckets)


def _iter_bucket_columns(batches: Batches) -> Iterator[np.ndarray]:
    return (column.to_numpy() for batch in batches for column in batch.columns)


def _iter_batch_buckets(batches: Batches) -> Iterator[np.ndarray]:
    for batch in slice_batches(batches, "text"):
        _, view_hashes = _hash_word_views(batch["text"])
        yield (view_hashes % BUCKETS).view(np.int64).ravel()
