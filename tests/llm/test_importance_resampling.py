"""Importance resampling tests: n-gram counts, sampling distribution, and held-out filtering."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_docs_df, generate_text
from tests.support import create_df, values
from wardledger.llm.importance_resampling import count_ngrams, fit_log_ratios, resample
from wardledger.llm.marker_model import fit_marker_model
from wardledger.llm.queries import quality_sample


def test_counts_unigrams_and_bigrams_within_document_boundaries(spark):
    counts = count_ngrams(
        create_docs_df(spark, ["a b, a b", None, "", "a"]).coalesce(1)
    )
    # Expected counts: 3 for "a"; 2 for "b" and "a b"; 1 for ",", "b ," and ", a".
    assert sorted(counts[counts > 0]) == [1, 1, 1, 2, 2, 3]


def test_weight_equals_likelihood_ratio(spark):
    raw_df = create_docs_df(spark, ["good"] * 10_000 + ["bad"] * 10_000)
    target_df = create_docs_df(spark, ["good"] * 9000 + ["bad"] * 1000)
    weighted_df = resample(
        create_docs_df(spark, ["good", "bad"]), fit_log_ratios(target_df, raw_df, 11), 1
    )
    assert values(weighted_df, "log_weight") == pytest.approx(
        [math.log(0.2), math.log(1.8)], abs=0.01
    )


def test_samples_documents_in_proportion_to_weight(spark):
    docs = create_docs_df(spark, ["heavy", "light"] * 20_000)
    log_ratios = math.log(3) * count_ngrams(docs.limit(1))
    sampled_ids = values(resample(docs, log_ratios, 2000).where("selected"), "doc_id")
    assert len(sampled_ids) == 2000 and np.mean(
        np.array(sampled_ids) % 2 == 0
    ) == pytest.approx(0.75, abs=0.03)
    resampled_df = resample(docs.repartition(7), log_ratios, 2000)
    assert values(resampled_df.where("selected"), "doc_id") == sampled_ids


def test_selects_top_k_by_sampling_key(spark, as_if_large):
    rows = sorted(
        resample(create_docs_df(spark, ["x"] * 300), np.zeros(4), 40).collect()
    )
    ordered = sorted(rows, key=lambda row: -row.sampling_key)
    assert [(row.rank, row.selected) for row in ordered] == [
        (n, n <= 40) for n in range(1, 301)
    ]


def test_held_out_sample_keeps_clean_and_excludes_low_quality_or_toxic(
    spark, large_dir, tmp_path
):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    labels.where("doc_id % 4 <> 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    held_out_labels = labels.where("doc_id % 4 = 0").withColumnRenamed("toxic", "label")
    held_out = (
        quality_sample(spark, str(tmp_path)).join(held_out_labels, "doc_id").toPandas()
    )
    selected = held_out.selected
    low_quality = held_out.quality == 0
    toxic = held_out.label == 1
    assert (
        selected[~low_quality & ~toxic].mean() >= 0.98
        and selected[low_quality].mean() <= 0.15
    )
    assert (
        held_out.toxic[toxic].mean() >= 0.9 and held_out.toxic[~toxic].mean() <= 0.005
    )
    assert not selected[held_out.toxic].any()


def test_flagged_documents_rank_last_and_are_never_selected(spark):
    rng = random.Random(19)
    # "zorkish" is an insult made up for the test.
    toxic = [
        f"{generate_text(rng, 20)} zorkish {generate_text(rng, 20)}" for _ in range(60)
    ]
    clean = [generate_text(rng, 40) for _ in range(60)]
    markers = fit_marker_model(
        create_docs_df(spark, toxic), create_docs_df(spark, clean)
    )
    docs = create_docs_df(spark, ["you zorkish one", "a fine day", None])
    actual = sorted(resample(docs, np.zeros(4), 3, markers=markers).collect())
    assert [row.selected for row in actual] == [False, True, True] and actual[
        0
    ].rank == 3


def test_query_handles_null_and_duplicate_labels_and_texts(spark, tmp_path):
    create_docs_df(spark, ["a b", "a b", None, ""]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = [(0, 1, None), (0, 1, None), (2, None, 1), (None, 1, 1)]
    labels = create_df(spark, "doc_id bigint, quality int, toxic int", rows)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    actual = values(quality_sample(spark, str(tmp_path)), "doc_id", "selected", "toxic")
    assert actual == [(doc_id, True, False) for doc_id in range(4)]


def test_handles_edge_case_texts_and_ids_column_collisions_and_empty_input(spark):
    long_text = generate_text(random.Random(18), 300_000)
    rows = [(None, None, 1), (1, "", 1), (2, long_text, 1), (2, long_text, 1)]
    docs = create_df(spark, "doc_id bigint, text string, rank int", rows)
    empty_target_log_ratios = fit_log_ratios(docs.limit(0), docs)
    result_df = resample(docs, empty_target_log_ratios, 3)
    ngram_counts = [(None, 0), (1, 0), (2, 599_999), (2, 599_999)]
    assert values(result_df, "doc_id", "n_ngrams", "log_weight") == [
        (*row, 0) for row in ngram_counts
    ]
    assert values(result_df, "rank", "selected") == [
        (1, True),
        (2, True),
        (3, True),
        (4, False),
    ]
    assert (
        resample(
            docs.limit(0), fit_log_ratios(docs.limit(0), docs.limit(0)), 3
        ).collect()
        == []
    )
