"""Pack tokenized documents into as few fixed-length training sequences as possible.

Tasks tokenize and split the documents, Spark counts the pieces by length, and packing patterns are
fitted to that histogram. When both are sorted by length, pattern slots and pieces match one to
one, so a task only needs a piece's rank in a distributed sort to assign it to a slot.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.corpus import get_column_type
from wardledger.llm.packing_patterns import Pattern, plan_patterns
from wardledger.llm.text_batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from wardledger.llm.tokenizing import BatchEncoder, read_tokenizer
from wardledger.operators.numbering import with_global_index
from wardledger.session import materialize

SEQUENCE_LENGTH = 2048

_ID_TYPE = np.dtype("<u4")
_SLICE_BYTES = 4 << 20


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and split documents into rows of document id, `piece`, `start`, `length` and `ids`.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than
    `sequence_length` are split, into pieces of that length; the first piece may be shorter. `ids`
    holds little-endian uint32 values. Special-token strings in a text are encoded as those tokens.

    Null and empty texts produce only `end_id`, and texts are never truncated. Every row produces
    pieces, even if its id is null or duplicated. Other columns are ignored.
    """
    split_fn = partial(
        _tokenize_and_split, read_tokenizer(tokenizer_path), sequence_length, end_id
    )
    schema = f"id {get_column_type(docs, id_column)}, piece int, start bigint, length bigint, ids binary"
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    return texts_df.mapInArrow(split_fn, schema).withColumnRenamed("id", id_column)


def assign_pieces_to_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, id_column: str = "doc_id"
) -> DataFrame:
    """Add each piece's `sequence_id` and in-sequence `offset` to the output of `split_into_pieces`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    ordered by a hash of id and piece number, which shuffles the documents deterministically. Empty
    input returns no rows. All columns pass through one sort, so drop unneeded ones first. The two
    output columns overwrite any of the same name.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = np.zeros(sequence_length + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, sequence_length), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"pieces must have 1 to {sequence_length} tokens")
        histogram[length] = count
    placement_udf = F.arrow_udf(
        _make_placement_fn(plan_patterns(histogram)),
        "sequence_id bigint, offset bigint",
    )
    ranked_pieces = with_global_index(
        pieces, "offset", "length", F.xxhash64(id_column, "piece"), id_column, "piece"
    )
    return ranked_pieces.withColumn("offset", placement_udf("offset")).select(
        *pieces.columns, "offset.*"
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return piece assignments, with checksum `ids_crc32` replacing `ids` to avoid shuffling them."""
    pieces = split_into_pieces(docs, tokenizer_path)
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def assemble_sequences(
    assigned_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per `sequence_id` with its unpadded `ids`, `documents` and piece `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", id_column, "ids"))
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts")[id_column].alias("documents"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    definition: str, sequence_length: int, end_id: int, batches: Batches
) -> Batches:
    encoder = None
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        encoder = encoder or BatchEncoder(definition)
        token_ids, doc_offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(
            _ID_TYPE, copy=False
        )
        doc_lengths = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_lengths // sequence_length)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * sequence_length
        )
        starts = np.maximum(ends - sequence_length, 0)
        byte_offsets = lengths_to_offsets((ends - starts) * _ID_TYPE.itemsize)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        piece_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(doc_indices), buffers
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": piece_bytes.cast(pa.binary()),
            }
        )


def _make_placement_fn(plan: Counter[Pattern]):
    """Return a function that maps a piece's rank by length to its sequence id and offset."""
    slots, first_sequence_id = [], 0
    for pattern, repeats in sorted(plan.items()):
        for length, offset in zip(pattern, lengths_to_offsets(pattern)):
            slots.append((length, repeats, first_sequence_id, offset))
        first_sequence_id += repeats
    _, repeats, first_sequence_ids, offsets = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    first_ranks = lengths_to_offsets(repeats)

    def assign_slots(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        slot_indices = np.searchsorted(first_ranks, ranks, side="right") - 1
        columns = (
            first_sequence_ids[slot_indices] + ranks - first_ranks[slot_indices],
            offsets[slot_indices],
        )
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return assign_slots
