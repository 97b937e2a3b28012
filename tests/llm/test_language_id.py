"""Language identification tests: held-out accuracy, label leakage, and rejection."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import SYLLABLES_BY_LANGUAGE, create_docs_df, generate_text
from tests.support import create_df, values
from wardledger.llm.language_id import fit_language_model, identify_languages
from wardledger.llm.queries import document_languages
from wardledger.llm.subword_model import Subwords

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    languages = ["aa"] * 900 + ["bb"] * 60 + ["cc"] * 30
    rows = [(generate_text(rng, rng.randint(3, 80), lang), lang) for lang in languages]
    rows += [(None, "aa"), ("123", "digits"), ("ka ki ko", None)]
    return fit_language_model(create_df(spark, LABELLED_SCHEMA, rows), sample_size=300)


def collect_predictions(spark, model, *texts) -> list:
    rows = (
        identify_languages(create_docs_df(spark, texts), model).drop("text").collect()
    )
    return [row[1:] for row in sorted(rows)]


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions = sorted(document_languages(spark, sample_dir).collect())
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out = [row for row in predictions if row.held_out]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.99
    )
    assert np.mean([row.rejected for row in held_out]) <= 0.02 and len(held_out) > 150

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    overrides = {
        "lang": F.when(~is_held_out, F.col("lang")).otherwise("xx"),
        "source": F.lit("y"),
    }
    docs.withColumns(overrides).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(document_languages(spark, str(tmp_path)).collect()) == predictions


def test_classifies_rare_languages_and_short_uppercase_texts(spark, model):
    rng = random.Random(12)
    expected = list(SYLLABLES_BY_LANGUAGE) * 30
    texts = [generate_text(rng, 4, language).upper() for language in expected]
    assert model.labels == tuple(SYLLABLES_BY_LANGUAGE)
    assert [
        language for language, _, _ in collect_predictions(spark, model, *texts)
    ] == expected


def test_rejects_texts_without_letters_and_unknown_scripts(spark, model):
    unknown = "καλημέρα 世界"
    *no_letter_predictions, (language, score, rejected) = collect_predictions(
        spark, model, None, "", "12 ?!", "\N{COMBINING ACUTE ACCENT}\U0001f600", unknown
    )
    assert no_letter_predictions == [("und", 0.0, True)] * 4
    assert language in SYLLABLES_BY_LANGUAGE and 0 < score < 0.5 and rejected


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(13)
    text = f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 200_000, 'bb')}"
    assert collect_predictions(spark, model, text)[0][0] == "bb"


def test_scores_are_independent_of_batching(model):
    texts = [
        generate_text(random.Random(size), size) for size in (1, 30_000, 2, 0, 500)
    ]
    unbatched = [
        model.probabilities(Subwords.of(pa.array([text])))[0] for text in texts
    ]
    assert np.array_equal(model.probabilities(Subwords.of(pa.array(texts))), unbatched)


def test_handles_zero_or_one_label_duplicate_rows_and_column_collisions(spark):
    docs = create_df(
        spark,
        f"{LABELLED_SCHEMA}, score string, rejected int",
        [("ka ki", "aa", "x", 3)] * 2,
    )
    assert fit_language_model(docs.limit(0)) is None
    columns = "lang", "lang_pred", "score", "rejected"
    assert (
        values(identify_languages(docs, None), *columns)
        == [("aa", "und", 0.0, True)] * 2
    )
    model = fit_language_model(docs)
    assert (
        values(identify_languages(docs, model), *columns)
        == [("aa", "aa", 1.0, False)] * 2
    )
    assert identify_languages(docs.limit(0), model).collect() == []
