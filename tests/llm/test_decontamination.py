"""Tests for benchmark contamination detection against a brute-force n-gram comparison."""

import random
import re

import pytest

from tests.llm.support import (
    assert_matches_sql,
    create_docs_df,
    lower_ascii,
    generate_text,
)
from tests.support import assert_same_rows, create_df, values
from wardledger.llm.decontamination import drop_contaminated, find_contamination
from wardledger.llm.queries import benchmark_contamination
from wardledger.llm.sql import statement

BENCHMARK_SCHEMA = "item_id bigint, text string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(texts, items, max_mismatches=0):
    ngrams = [
        (item_id, item_words[offset : offset + 10])
        for item_id, item_words in ((item_id, words(text)) for item_id, text in items)
        for offset in range(max(len(item_words) - 9, min(len(item_words), 1)))
    ]
    for doc_id, doc_words in enumerate(map(words, texts)):
        hit_positions, matched_ids = set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(doc_words) - len(ngram) + 1):
                mismatches = sum(
                    doc_words[start + i] != word for i, word in enumerate(ngram)
                )
                if mismatches <= min(max_mismatches, len(ngram) - 1):
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        yield doc_id, len(doc_words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def generate_edge_case_inputs():
    rng = random.Random(2)
    vocabulary = ["a", "A", "b", "\xe9", "\xc9", "c9", "d\xa0e"]
    items = [
        (n, " ".join(rng.choices(vocabulary, k=n)))
        for n in (2, 3, 5, 9, 10, 11, 16, 25)
    ]
    items += [(30, "solo"), (31, None), (32, "?!"), (None, "no name here")]
    items += [items[4], (4, items[6][1])]
    texts = [None, "", "...", "SOLO", "no-name_HERE"]
    for _ in range(60):
        passage = rng.choice(items[:8])[1].split(" ")[rng.randint(0, 3) :]
        doc_words = [*rng.choices(vocabulary, k=rng.randint(0, 9)), *passage, "z"]
        doc_words[rng.randrange(len(doc_words))] = "z"
        texts.append(
            rng.choice([" ", ", ", "\n"]).join(doc_words[: -rng.randint(0, 2) or None])
        )
    return texts, items


@pytest.mark.parametrize("wrong_words", [0, 2])
def test_matches_brute_force(spark, wrong_words):
    texts, items = generate_edge_case_inputs()
    docs = create_docs_df(spark, texts)
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    result_df = find_contamination(docs, benchmark, wrong_words=wrong_words)
    assert_same_rows(
        result_df.collect(), brute_force_contamination(texts, items, wrong_words)
    )


def test_matches_brute_force_when_benchmark_is_too_large_to_broadcast(
    spark, as_if_large
):
    texts, items = generate_edge_case_inputs()
    result_df = find_contamination(
        create_docs_df(spark, texts), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(result_df.collect(), brute_force_contamination(texts, items))


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result_df, statement("benchmark_contamination"), sample_dir)


def test_handles_long_texts_null_or_duplicate_ids_and_column_collisions(spark):
    item = " ".join(f"w{i}" for i in range(12))
    long_text = f"{generate_text(random.Random(3), 200_000)} {item}"
    rows = [
        (1, long_text),
        (2, item),
        (2, item),
        (2, "clean"),
        (None, item),
        (None, None),
    ]
    schema = "doc_id bigint, text string, key int, words int, row int"
    docs = create_df(spark, schema, [(*row, 7, 8, 9) for row in rows])
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(5, item)])
    actual = values(find_contamination(docs, benchmark), "doc_id", "n_hit")
    assert actual == [(None, 0), (None, 12), (1, 12), (2, 0), (2, 12), (2, 12)]
    clean_df = drop_contaminated(docs, benchmark)
    assert values(clean_df, *docs.columns) == [
        (None, None, 7, 8, 9),
        (2, "clean", 7, 8, 9),
    ]


def test_empty_tables(spark):
    docs = create_docs_df(spark, ["a b"])
    items = create_df(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    assert find_contamination(docs, items.limit(0)).collect() == [(0, 2, 0, [], False)]
    assert find_contamination(docs.limit(0), items).collect() == []
