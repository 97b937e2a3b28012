"""Select documents that resemble a target corpus by importance resampling on hashed n-grams.

This follows Xie et al., "Data selection for language models via importance resampling" (2023).
One bag-of-n-grams model is fitted on all target text and another on all raw text. A document's
importance weight is its likelihood ratio. Adding Gumbel noise to the log weights and taking the
top k gives a weighted sample without replacement. A second ratio, from `marker_model`, can exclude
fluent documents that contain unwanted words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.bucket_counts import count_buckets
from wardledger.llm.corpus import get_column_type, uniform_draw
from wardledger.llm.marker_model import MarkerModel
from wardledger.llm.text_batches import (
    Batches,
    hash_words,
    mix64,
    slice_batches,
    to_utf8_buffer,
)
from wardledger.operators.numbering import with_global_index
from wardledger.session import materialize

BUCKETS = 1 << 16

_GAP, _WORD, _PUNCTUATION = range(3)
_BYTE_CLASSES = bytes(
    _GAP if byte <= 32 else _WORD if byte > 127 or chr(byte).isalnum() else _PUNCTUATION
    for byte in range(256)
)


def count_ngrams(
    docs: DataFrame, buckets: int = BUCKETS, text: str = "text"
) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket across all documents.

    Tokens are case-sensitive runs of either alphanumeric characters or punctuation.
    """
    texts = docs.select(F.col(text).cast("string").alias("text"))
    return count_buckets(texts, partial(_iter_batch_buckets, buckets), buckets)


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, buckets: int = BUCKETS, text: str = "text"
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    The target model is smoothed towards the raw model, so rare buckets have little influence.
    If there is no target text, all log ratios are 0.
    """
    raw_counts = count_ngrams(raw, buckets, text) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = count_ngrams(target, buckets, text)
    return np.log(
        (target_counts / raw_probs + buckets) / (target_counts.sum() + buckets)
    )


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    sample_size: int,
    id_column: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    markers: MarkerModel | None = None,
) -> DataFrame:
    """Score all documents and flag a weighted sample of up to `sample_size` as `selected`.

    Returns the columns of `compute_importance_weights`, plus `rank` and `selected` from
    `select_top_documents`.

    Null or empty texts have no n-grams and a log weight of 0, and long texts are not truncated.
    Rows with a null or duplicate id get the same noise but distinct ranks. Empty input gives empty
    output, and other columns are ignored.
    """
    return select_top_documents(
        compute_importance_weights(docs, log_ratios, id_column, text, seed, markers),
        sample_size,
        id_column,
    )


def compute_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    id_column: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    markers: MarkerModel | None = None,
) -> DataFrame:
    """Return the id, `n_ngrams`, `log_weight`, `unwanted_log_odds` and `sampling_key` for each row.

    The sampling key is the log weight plus Gumbel noise that depends only on the seed and the id.
    The log odds come from `markers`, or are 0 if no model is given. The result is materialized, so
    samples of any size can be drawn without rescanning the texts.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")
    )
    weighted_docs = texts.mapInArrow(
        partial(_compute_importance_weights, log_ratios, markers),
        f"id {get_column_type(docs, id_column)}, n_ngrams bigint, log_weight double,"
        " unwanted_log_odds double",
    )
    gumbel_noise = -F.log(-F.log(uniform_draw(seed, "id")))
    keyed_docs = weighted_docs.withColumn(
        "sampling_key", F.col("log_weight") + gumbel_noise
    )
    return materialize(keyed_docs.withColumnRenamed("id", id_column))


def is_likely_unwanted() -> Column:
    """Return whether a row from `compute_importance_weights` is more likely unwanted than not."""
    return F.col("unwanted_log_odds") > 0


def select_top_documents(
    weighted_docs: DataFrame, sample_size: int, id_column: str = "doc_id"
) -> DataFrame:
    """Add `rank` and `selected` to the output of `compute_importance_weights`.

    Rows are ranked from 1 by descending sampling key, then by id. The top `sample_size` rows are
    selected, except that likely unwanted rows rank last and are never selected. Ranking uses a
    distributed sort, so the sample can cover any fraction of the corpus.
    """
    ranked_docs = with_global_index(
        weighted_docs, "rank", is_likely_unwanted(), F.desc("sampling_key"), id_column
    )
    return ranked_docs.withColumns(
        {
            "rank": F.col("rank") + 1,
            "selected": (F.col("rank") < sample_size) & ~is_likely_unwanted(),
        }
    )


def _iter_ngram_buckets(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, bucket ids) for all unigrams, then for all bigrams."""
    token_hashes, offsets = hash_words(*to_utf8_buffer(texts), _BYTE_CLASSES)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    yield text_indices, (token_hashes % buckets).view(np.int64)
    is_same_text = text_indices[1:] == text_indices[:-1]
    bigram_hashes = (mix64(token_hashes[:-1]) + token_hashes[1:])[is_same_text]
    yield text_indices[1:][is_same_text], (bigram_hashes % buckets).view(np.int64)


def _iter_batch_buckets(buckets: int, batches: Batches) -> Iterator[np.ndarray]:
    for batch in slice_batches(batches, "text"):
        yield from (
            bucket_ids for _, bucket_ids in _iter_ngram_buckets(batch["text"], buckets)
        )


def _compute_importance_weights(
    log_ratios: np.ndarray, markers: MarkerModel | None, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text"):
        ngram_counts = np.zeros(len(batch), np.int64)
        log_weights = np.zeros(len(batch))
        for text_indices, bucket_ids in _iter_ngram_buckets(
            batch["text"], len(log_ratios)
        ):
            ngram_counts += np.bincount(text_indices, minlength=len(batch))
            log_weights += np.bincount(text_indices, log_ratios[bucket_ids], len(batch))
        log_odds = markers.log_odds(batch["text"]) if markers else np.zeros(len(batch))
        yield pa.record_batch(
            [batch["id"], ngram_counts, log_weights, log_odds],
            ["id", "n_ngrams", "log_weight", "unwanted_log_odds"],
        )
