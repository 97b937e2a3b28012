"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.support import (
    assert_matches_sql,
    create_docs_df,
    lower_ascii,
    generate_text,
    generate_words,
    compute_component_ids,
)
from tests.support import assert_same_rows, create_df, values
from wardledger.llm import jaccard_join as join
from wardledger.llm.queries import similar_documents
from wardledger.llm.sql import statement


def brute_force_components(texts, width: int, percent: int):
    shingles = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    for doc_id, component in enumerate(compute_component_ids(len(shingles), edges)):
        yield doc_id, len(shingles[doc_id]), component, sum(
            doc_id in edge for edge in edges
        )


def generate_edge_case_texts() -> list:
    rng = random.Random(6)
    texts = [None, "", " \n", "a", "A\t", "a b", "b a", "\xc9", "\xe9", "a\xa0b"]
    texts += ["x x x x", "x " * 9]
    shared_prefix = generate_words(rng, 60)
    for size in (8, 20, 50, 120, 300):
        base_words = generate_words(rng, size)
        sliding_window = base_words.copy()
        for _ in range(25):
            edited = base_words.copy()
            for _ in range(rng.randint(0, 1 + size // 40)):
                edited[rng.randrange(size)] = rng.choice(["ka", "no", "zzz"])
            sliding_window = [*sliding_window[1:], *generate_words(rng, 1)]
            texts += [" ".join(edited[rng.randint(0, 2) :]), " ".join(sliding_window)]
    texts += [" ".join(shared_prefix + generate_words(rng, size)) for size in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 50), (2, 100)])
def test_matches_brute_force(spark, width, percent):
    texts = generate_edge_case_texts()
    result_df = join.jaccard_join(create_docs_df(spark, texts), width, percent)
    assert_same_rows(result_df.collect(), brute_force_components(texts, width, percent))


def test_finds_all_similar_pairs_across_small_groups(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(join, "GROUP_MEMBERS", 2)
    monkeypatch.setattr(join, "_GROUPS_PER_BLOCK", 3)
    texts = generate_edge_case_texts()
    result_df = join.jaccard_join(create_docs_df(spark, texts))
    assert_same_rows(result_df.collect(), brute_force_components(texts, 5, 80))


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = similar_documents(spark, sample_dir)
    assert_matches_sql(result_df, statement("similar_documents"), sample_dir)


def test_handles_long_texts_and_pairs_exactly_at_threshold(spark):
    long_text = generate_text(random.Random(7), 150_000)
    boundary_texts = [
        " ".join(map(str, range(start, end)))
        for start, end in [(0, 12), (0, 11), (1, 13)]
    ]
    result_df = join.jaccard_join(
        create_docs_df(spark, [long_text, f"{long_text} end", *boundary_texts]), 3, 90
    )
    assert values(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
        (4, 4),
    ]


def test_keeps_one_row_per_component_with_edge_case_ids_and_column_collisions(spark):
    rows = [
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (None, "A"),
        (9, " a"),
        (None, "c"),
        (7, None),
        (8, None),
    ]
    docs = create_df(
        spark,
        "doc_id bigint, text string, key int, row int",
        [(*r, 1, 2) for r in rows],
    )
    deduplicated = values(join.drop_near_duplicates(docs), *docs.columns)
    assert deduplicated == [
        (*row, 1, 2) for row in [(None, "c"), (4, "a"), (4, "b"), (7, None), (8, None)]
    ]
    connected = [(doc_id, 4, 3) for doc_id in (4, 4, None, 9)]
    singletons = [(doc_id, doc_id, 0) for doc_id in (4, None, 7, 8)]
    assert_same_rows(
        join.jaccard_join(docs).drop("n_shingles").collect(), connected + singletons
    )


def test_empty_input(spark):
    assert join.jaccard_join(create_docs_df(spark, [])).collect() == []
