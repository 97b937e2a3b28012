"""Tokenization and packing tests: exact token ids, lossless round trip, and packing efficiency."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import create_docs_df, generate_text
from tests.support import (
    assert_same_rows,
    inject_first_attempt_failure,
    create_df,
    values,
)
from wardledger.llm import tokenizing
from wardledger.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    build_packing_layout,
    assign_pieces_to_sequences,
)
from wardledger.llm.packing_patterns import fit_repeats, plan_patterns
from wardledger.llm.queries import packed_pieces
from wardledger.llm.tokenizing import BatchEncoder, read_tokenizer


def encode_texts(texts, tokenizer_json=None) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json or read_tokenizer())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous_and_count_sequences(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 20_000)
    parts = [*"    \n\n\t\r..,!&'\"-7\xa0\xad\x85\N{EM SPACE}\x1c\x00"]
    parts += [*"\xe9\xd7Ж中\U0001f600"]
    parts += ["the", "A", "'s", "'ll", "42", "na\xefve", "<|endoftext|>"]
    rng = random.Random(4)
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)),
    ]
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    encoder, actual = BatchEncoder(tokenizer_json), []
    for start in range(0, len(texts), 500):
        ids, offsets = encoder.encode(pa.array(texts).slice(start, 500))
        actual += [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == encode_texts(texts, tokenizer_json)


def test_least_squares_recovers_packing_patterns_from_histogram():
    histogram = np.zeros(101, np.int64)
    histogram[[70, 30, 45, 35, 20]] = 1000, 1000, 400, 400, 400
    patterns, repeats = fit_repeats(histogram)
    fitted = {
        tuple(pattern): round(count)
        for pattern, count in zip(patterns.tolist(), repeats)
    }
    assert +Counter(fitted) == {(70, 30, 0): 1000, (45, 35, 20): 400}


@pytest.mark.parametrize("seed", range(20))
def test_plan_allocates_one_slot_per_piece(seed):
    rng = np.random.default_rng(seed)
    capacity = rng.integers(1, 200)
    histogram = rng.integers(10 ** (seed % 10 + 1), size=capacity + 1)
    histogram *= rng.random(capacity + 1) < rng.random()
    histogram[0] = 0
    slot_counts = np.zeros_like(histogram)
    for pattern, repeats in plan_patterns(histogram).items():
        assert sum(pattern) <= capacity and repeats > 0
        np.add.at(slot_counts, list(pattern), repeats)
    assert slot_counts.tolist() == histogram.tolist()


def test_query_preserves_all_tokens_with_near_optimal_packing(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = []
    for doc_id, ids in zip(docs["doc_id"], encode_texts(docs["text"])):
        ids = np.array([*ids, 0], "<u4")
        ends = range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = packed_pieces(spark, sample_dir).collect()
    assert_same_rows((row[:5] for row in rows), expected)
    min_sequences = math.ceil(sum(row.length for row in rows) / 2048)
    assert assert_contiguous_and_count_sequences(rows, 2048) <= min_sequences + 1


def test_documents_round_trip_through_sequences_after_task_retries(spark, as_if_large):
    rng = random.Random(5)
    texts = [None, "", "a" + " a" * 30, "a" + " a" * 31, generate_text(rng, 3000)]
    texts += [generate_text(rng, rng.randint(1, 12)) for _ in range(80)]
    pieces = split_into_pieces(create_docs_df(spark, texts), sequence_length=32)
    assigned_df = assign_pieces_to_sequences(inject_first_attempt_failure(pieces), 32)
    rows = sorted(assigned_df.collect())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(assigned_df).collect()
    }
    assert sorted(sequences) == list(
        range(assert_contiguous_and_count_sequences(rows, 32))
    )
    reconstructed = [[] for _ in texts]
    for row in rows:
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        reconstructed[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert reconstructed == [[*ids, 0] for ids in encode_texts(texts)]
    assert [row.length for row in rows if row.doc_id in (2, 3)] == [32, 1, 32]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    rows = [(None, "a", 5, 6), (1, None, 5, 6), (1, None, 5, 6)]
    docs = create_df(spark, "doc_id bigint, text string, length int, offset int", rows)
    layout = build_packing_layout(docs)
    assert values(layout, "doc_id", "length") == [(None, 2), (1, 1), (1, 1)]
    assert assert_contiguous_and_count_sequences(layout.collect(), 2048) == 1
    assert build_packing_layout(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        assign_pieces_to_sequences(split_into_pieces(docs), sequence_length=1)
