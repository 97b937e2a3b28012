"""Tests for the marker-word classifier. The insult "zorkish" and its variants are made up."""

import random

import pyarrow as pa
import pytest

from tests.llm.support import create_docs_df, generate_text
from wardledger.llm.marker_model import fit_marker_model


def generate_texts_with_phrase(seed: int, phrase: str = "") -> list[str]:
    rng = random.Random(seed)
    return [
        f"{generate_text(rng, 25)} {phrase} {generate_text(rng, 25)}"
        for _ in range(200)
    ]


def predict_flags(model, *texts: str | None) -> list[bool]:
    return (model.log_odds(pa.array(texts, pa.string())) > 0).tolist()


@pytest.fixture(scope="module")
def model(spark):
    repeated_texts = ["the zorkish harbour master"] * 500 + [
        "buy quince jam now\n" * 2000
    ]
    positive_df = create_docs_df(
        spark, [*generate_texts_with_phrase(1, "zorkish"), *repeated_texts, None, ""]
    )
    return fit_marker_model(
        positive_df, create_docs_df(spark, [*generate_texts_with_phrase(2), None, ""])
    )


def test_detects_markers_case_insensitively_and_in_unseen_forms(model):
    assert (
        predict_flags(
            model,
            "so ZORKISH!",
            "such zorkishness",
            *generate_texts_with_phrase(3, "zorkish"),
        )
        == [True] * 202
    )
    assert not any(predict_flags(model, *generate_texts_with_phrase(4)))


def test_duplicates_and_repeated_lines_do_not_create_spurious_markers(model):
    assert predict_flags(model, "the harbour master", "buy quince jam now") == [
        False,
        False,
    ]


def test_texts_without_words_are_not_flagged_and_long_texts_are_not_truncated(model):
    assert predict_flags(model, None, "", "?!") == [False] * 3
    long_text = generate_text(random.Random(5), 100_000)
    assert predict_flags(model, long_text, long_text + " zorkish" * 2000) == [
        False,
        True,
    ]


def test_flags_nothing_when_either_training_class_is_empty(spark):
    docs = create_docs_df(spark, generate_texts_with_phrase(1, "zorkish"))
    for training_sets in [(docs, docs.limit(0)), (docs.limit(0), docs)]:
        assert predict_flags(fit_marker_model(*training_sets), "zorkish", None) == [
            False,
            False,
        ]
