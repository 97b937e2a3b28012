"""Synthetic text generators and brute-force helpers shared by the corpus tests."""

import random
import string

import duckdb
import pyarrow.parquet as pq

from tests.support import assert_same_rows, create_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Syllables for three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka ki ko mu ma na no ru sa shi ta to".split(),
    "bb": "sch\xf6 berg st\xfc ung keit lich pf ach wer zig".split(),
    "cc": "да не мир сто лю".split(),
}


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_words(
    rng: random.Random, num_words: int, language: str = "aa"
) -> list[str]:
    syllables = SYLLABLES_BY_LANGUAGE[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(generate_words(rng, num_words, language))


def create_docs_df(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def compute_component_ids(num_nodes: int, edges) -> list[int]:
    """Return the smallest node id in the connected component of each node."""
    component_ids = list(range(num_nodes))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_matches_sql(result_df, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
