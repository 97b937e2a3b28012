"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from itertools import product

import numpy as np
import pytest

from tests.llm.support import compute_component_ids
from tests.support import assert_same_rows, create_df, values
from wardledger.llm import embedding_dedup
from wardledger.llm.cap_filters import design_filters, list_decode
from wardledger.llm.embedding_dedup import link_embeddings
from wardledger.llm.queries import embedding_duplicates

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_components(matrix: np.ndarray):
    adjacency = normalize_vectors(matrix) @ normalize_vectors(matrix).T >= 0.95
    np.fill_diagonal(adjacency, False)
    for vec_id, component in enumerate(
        compute_component_ids(len(matrix), np.argwhere(adjacency))
    ):
        yield vec_id, adjacency[vec_id].sum(), component, vec_id == component


def test_list_decode_returns_exactly_the_codewords_above_threshold():
    scores = np.random.default_rng(8).normal(size=(3, 20, 5))
    expected = [
        (row, 25 * a + 5 * b + c)
        for row, a, b, c in product(range(20), *[range(5)] * 3)
        if scores[0, row, a] + scores[1, row, b] + scores[2, row, c] >= 2.5
    ]
    assert expected and list(zip(*list_decode(scores, 2.5))) == expected


@pytest.mark.parametrize(
    ("dimension", "vectors"), [(2, 10), (64, 10**4), (64, 10**9), (300, 10**6)]
)
def test_pairs_at_threshold_share_a_filter_for_any_corpus_size(dimension, vectors):
    rng = np.random.default_rng(9)
    base, orthogonal = normalize_vectors(
        rng.normal(size=(400, dimension)) ** 3
    ), rng.normal(size=(400, dimension))
    orthogonal = normalize_vectors(
        orthogonal - base * np.sum(orthogonal * base, axis=1, keepdims=True)
    )
    filters = design_filters(dimension, vectors, 0.95, 0.999, seed=0)
    similar = 0.95 * base + np.sqrt(1 - 0.95**2) * orthogonal
    base_hits, similar_hits, orthogonal_hits = (
        set(zip(*filters.passed(matrix))) for matrix in (base, similar, orthogonal)
    )
    assert len({row for row, _ in base_hits & similar_hits}) >= 396
    assert dimension == 2 or len(base_hits & orthogonal_hits) <= 2


def test_clusters_chains_and_duplicates_match_brute_force(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 30)
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(100, 64))
    cluster = centres[0] + 0.1 * rng.normal(size=(120, 64))
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * centres[1] + np.sin(angles) * centres[2]
    noisy_vectors = centres[3:40] + 0.45 * rng.normal(size=(37, 64))
    matrix = rng.permutation(
        np.vstack([centres, cluster, cluster[:9], chain, noisy_vectors])
    )
    result_df = link_embeddings(
        create_df(spark, EMBEDDINGS_SCHEMA, enumerate(matrix.tolist()))
    )
    assert_same_rows(result_df.collect(), brute_force_components(matrix))


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect())
    expected = brute_force_components(np.array([row.embedding for row in rows]))
    assert_same_rows(embedding_duplicates(spark, sample_dir).collect(), expected)


def test_handles_invalid_vectors_null_or_duplicate_ids_and_column_collisions(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    valid = [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (None, [1.0, 1.01])]
    rows = [
        *enumerate(invalid),
        *valid,
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0]),
        (23, [-1.0]),
    ]
    vectors = create_df(
        spark, f"{EMBEDDINGS_SCHEMA}, key int, kept int", [(*row, 1, 2) for row in rows]
    )
    assert values(
        link_embeddings(vectors), "vec_id", "n_links", "component_id", "kept"
    ) == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
    ]
    assert link_embeddings(vectors.limit(0)).collect() == []
