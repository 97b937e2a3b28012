"""Pipeline tests on a synthetic corpus with cases for each stage. The email address is fake."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import generate_text
from tests.support import assert_same_rows, create_df, values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, n_chars bigint, row int, rejected string"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"


def write_corpus(spark, data_dir, documents, items) -> str:
    rows = [(*row, len(row[1] or ""), 1, "kept as it is") for row in documents]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, BENCHMARK_SCHEMA, items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_handles_its_target_rows_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(17)
    clean = [
        (n, generate_text(rng, 150, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    clean += [
        (60, generate_text(rng, 30_000), None),
        (None, generate_text(rng, 50), "aa"),
    ]
    item = generate_text(rng, 20)
    pii_prefix = generate_text(rng, 80)
    dropped_by_stage = {
        "language_id": [(70, None, "aa"), (71, "", None), (72, "1 2 3 ...", "aa")],
        "near_duplicates": [
            (73, *clean[0][1:]),
            (74, f"{clean[1][1]} ung", "bb"),
            clean[2],
        ],
        "decontamination": [(75, f"{generate_text(rng, 90)} {item.upper()}", "aa")],
    }
    expected = [
        *clean,
        (76, f"{pii_prefix} ka@mail.example", "aa"),
        *sum(dropped_by_stage.values(), []),
    ]
    data_dir = write_corpus(spark, tmp_path, expected, [(1, item)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        for row in dropped_by_stage.get(name, []):
            expected.remove(row)
        if name == "personal_data":
            redacted = 76, f"{pii_prefix} <EMAIL>", "aa"
            expected = [redacted if row[0] == 76 else row for row in expected]
        expected_full_rows = [
            (*row, len(row[1]), 1, "kept as it is") for row in expected
        ]
        assert_same_rows(docs.collect(), expected_full_rows, about=name)

    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert_same_rows(pieces, corpus_pipeline.pack(spark, docs, data_dir).collect())
    assert {piece.doc_id for piece in pieces} == {row[0] for row in expected}


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(
        spark, tmp_path, [(doc_id, "ka", "aa") for doc_id in range(4)], []
    )
    output_root, calls = tmp_path / "output", []

    def drop_min_id(spark, docs, data_dir):
        calls.append(min(values(docs, "doc_id")))
        if len(calls) == 2:
            raise InterruptedError
        return docs.filter(docs.doc_id > calls[-1])

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_min_id), ("second", drop_min_id)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_stages(spark, data_dir, str(output_root))
    # Simulate the partial output left by a killed write.
    (output_root / "second" / "0").mkdir(parents=True)
    (output_root / "second" / "0" / "part-0.parquet").write_bytes(b"PAR1")

    results = corpus_pipeline.run_stages(spark, data_dir, str(output_root))
    ids_by_stage = {name: values(docs, "doc_id") for name, docs in results.items()}
    assert ids_by_stage == {"first": [1, 2, 3], "second": [2, 3]} and calls == [0, 1, 1]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
