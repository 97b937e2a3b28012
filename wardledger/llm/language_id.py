"""Train a language identifier on labelled documents and predict each document's language.

Spark draws a bounded, language-balanced sample and extracts its n-grams. The fitted model has a
fixed size and is shipped to the executors, which score full texts without a shuffle.
Low-confidence predictions are flagged as rejected.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.corpus import uniform_draw
from wardledger.llm.subword_model import SubwordModel, Subwords, train
from wardledger.llm.text_batches import Batches, mix64, slice_batches
from wardledger.sources.tables import create_literal_df

UNDETERMINED = "und"

_PREDICTION_FIELDS = ("lang_pred", "score", "rejected")
_NGRAMS_PER_TEXT = 512


def fit_language_model(
    labelled_df: DataFrame,
    sample_size: int = 10_000,
    max_languages: int = 500,
    false_rejection_rate: float = 0.001,
    text_column: str = "text",
    label_column: str = "lang",
    seed: int = 0,
) -> SubwordModel | None:
    """Fit a model on at most `sample_size` rows from the `max_languages` most frequent labels.

    Each sampled text is represented by 512 n-grams drawn from its full length, so the sample uses
    2 KB per row regardless of text length. About `false_rejection_rate` of correct predictions will
    be rejected. Rows with a null label or no letters are ignored; returns None if no rows remain.
    Only the text and label columns are read, and the result is independent of row order.
    """
    valid_df = labelled_df.select(
        F.col(text_column).cast("string").alias("text"),
        F.col(label_column).cast("string").alias("label"),
    ).filter(F.isnotnull("label") & F.col("text").rlike(r"\p{L}"))
    label_counts_df = (
        valid_df.groupBy("label").count().orderBy(F.desc("count"), "label")
    )
    label_counts = dict(label_counts_df.take(max_languages))
    quota = _compute_label_quota(label_counts.values(), sample_size)
    fractions = (
        {"label": label, "share": quota / count}
        for label, count in label_counts.items()
    )
    fractions = create_literal_df(
        valid_df.sparkSession, fractions, "label string, share double"
    )
    sample = (
        valid_df.withColumn("draw", uniform_draw(seed, "text"))
        .join(F.broadcast(fractions), "label")
        .filter(F.col("draw") < F.col("share"))
        .mapInArrow(_sample_ngrams, "label string, rank double, ngrams binary")
        # Duplicate texts share a random draw, so deduplicate to stop them from filling the sample.
        .distinct()
        .orderBy("rank", "label")
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        return None
    ngrams = np.frombuffer(b"".join(sample["ngrams"].to_pylist()), "u4").reshape(
        len(sample), -1
    )
    return train(ngrams, sample["label"].to_pylist(), false_rejection_rate, seed)


def identify_languages(
    docs: DataFrame, model: SubwordModel | None, text_column: str = "text"
) -> DataFrame:
    """Add the most likely language `lang_pred`, its probability `score`, and a `rejected` flag.

    A document is rejected if its score is below the model's calibrated threshold. Ties go to the
    first language by name. Texts that are null or have no letters are labelled `und`, scored 0 and
    rejected, as is every text if `model` is None. Texts are never truncated. All rows are kept,
    only the text column is read, and the three output columns overwrite any of the same name.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(model, texts)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    prediction = predict.asNondeterministic()(F.col(text_column).cast("string"))
    predictions_df = docs.withColumn("lang_pred", prediction)
    return predictions_df.withColumns(
        {name: F.col("lang_pred")[name] for name in _PREDICTION_FIELDS}
    )


def _compute_label_quota(counts: Iterable[int], sample_size: int) -> float:
    """Return the per-label row quota, redistributing unused quota from rare to frequent labels."""
    counts = sorted(counts, reverse=True)
    while len(counts) > 1 and counts[-1] * len(counts) < sample_size:
        sample_size -= counts.pop()
    return sample_size / max(len(counts), 1)


def _sample_ngrams(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        subwords = Subwords.of(batch["text"])
        draws = batch["draw"].to_numpy()
        buckets_by_length = list(subwords.buckets())
        counters = np.arange(_NGRAMS_PER_TEXT, dtype=np.uint64).reshape(
            len(buckets_by_length), 1, -1
        )
        random_ints = (
            mix64(mix64(draws.view(np.uint64))[:, None] + counters) >> 1
        ).astype(np.int64)
        positions = (
            subwords.bounds[:-1, None] + random_ints % np.diff(subwords.bounds)[:, None]
        )
        ngrams = np.hstack(
            [buckets[indices] for buckets, indices in zip(buckets_by_length, positions)]
        )
        yield pa.record_batch(
            {
                "label": batch["label"],
                "rank": draws / batch["share"].to_numpy(),
                "ngrams": [row.tobytes() for row in ngrams],
            }
        )


def _predict(model: SubwordModel | None, texts: pa.Array) -> pa.Array:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    row_offset = 0
    for batch in slice_batches(
        [pa.record_batch({"text": texts})] if model else [], "text"
    ):
        subwords = Subwords.of(batch["text"])
        probabilities = model.probabilities(subwords)[subwords.has_letter]
        row_indices = row_offset + np.flatnonzero(subwords.has_letter)
        languages[row_indices] = np.array(model.labels, object)[
            probabilities.argmax(axis=1)
        ]
        scores[row_indices] = probabilities.max(axis=1)
        row_offset += len(batch)
    rejected = scores < (model.min_score if model else 1)
    columns = [pa.array(languages, pa.string()), pa.array(scores), pa.array(rejected)]
    return pa.StructArray.from_arrays(columns, _PREDICTION_FIELDS)
