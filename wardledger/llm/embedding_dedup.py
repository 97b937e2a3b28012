"""Find near-duplicate embeddings by joining on spherical cap filters and verifying the candidates.

Identical vectors are deduplicated first. Only ids are shuffled to find the filters shared by
multiple vectors, and vectors are then shuffled to those filters only. A large filter is split into
blocks, and each block pair is one tile of work, so no task holds a whole cluster and candidate
pairs are never materialized as rows.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.cap_filters import CapFilters, design_filters
from wardledger.llm.corpus import row_key
from wardledger.llm.grouping import apply_per_group
from wardledger.llm.links import (
    TILE_SUMMARY_SCHEMA,
    group_by_fingerprint,
    resolve_links,
    summarize_tile,
)
from wardledger.llm.text_batches import Batches, mix64
from wardledger.operators.joins import join_with_key_counts
from wardledger.session import materialize

MIN_COSINE = 0.95
BLOCK_VECTORS = 512

_VECTOR_BATCH_SIZE = 1024


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Link near duplicates and return the id, `n_links`, `component_id` and `kept` for each row.

    Two vectors are linked if they share a filter and their double-precision cosine similarity is
    at least `min_cosine`. A pair exactly at the threshold shares a filter with probability
    `recall`, and more similar pairs with higher probability. `n_links` counts direct neighbours,
    `component_id` is the smallest id in the connected component, and the row with that id is kept.

    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked,
    nor are vectors of different dimensions. Otherwise, identical vectors are always linked,
    including duplicate rows. Each input row produces one output row. `component_id` is null only
    if all ids in the component are null. Empty input gives empty output, and other columns are
    ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    rows = materialize(
        embeddings.select(
            row_key(id_column, vector).alias("key"),
            _fingerprint(F.col(vector)).alias("fingerprint"),
            F.col(vector).alias("vector"),
            F.monotonically_increasing_id().alias("node"),
        )
    )
    distinct_vectors = materialize(group_by_fingerprint(rows, "vector"))
    dimension_counts = (
        distinct_vectors.groupBy(F.size("vector")).count().filter(F.col("count") > 1)
    )
    filters = {
        dimension: design_filters(dimension, count, min_cosine, recall, seed)
        for dimension, count in dimension_counts.collect()
    }
    postings = distinct_vectors.select("node", "vector").mapInArrow(
        partial(_generate_postings, filters), "node bigint, filters array<bigint>"
    )
    postings = materialize(postings).select(
        "node", F.explode("filters").alias("filter")
    )
    tiles = _assign_tiles(postings, distinct_vectors)
    verify = partial(_verify_tile_pairs, min_cosine)
    summaries = apply_per_group(
        tiles, ["filter", "low", "high"], verify, TILE_SUMMARY_SCHEMA
    )
    return resolve_links(
        rows.select("key", "fingerprint"), distinct_vectors, summaries
    ).select(
        F.col("key.id").alias(id_column),
        "n_links",
        F.col("keeper.id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
    )


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    return F.when(
        is_valid, F.array(*(F.xxhash64(F.lit(salt), vector) for salt in range(2)))
    )


def _assign_tiles(postings: DataFrame, distinct_vectors: DataFrame) -> DataFrame:
    """Replicate each vector to its tiles, listing its shared filters with lower ids in `earlier`."""
    membership_hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), "node")) for salt in range(2)
    )
    # Near duplicates share many filters, so deduplicate filters that have identical members.
    shared_filters = materialize(
        postings.groupBy("filter")
        .agg(F.count("*").alias("members"), F.array(*membership_hashes).alias("mark"))
        .filter(F.col("members") > 1)
        .groupBy("members", "mark")
        .agg(F.min("filter").alias("filter"))
        .drop("mark")
    )
    n_blocks = F.ceil(F.col("members") / BLOCK_VECTORS).alias("blocks")
    filters_by_node = (
        join_with_key_counts(postings, shared_filters, "filter", "members")
        .groupBy("node")
        .agg(F.collect_list(F.struct("filter", n_blocks)).alias("places"))
    )
    return (
        distinct_vectors.join(filters_by_node, "node")
        .select("node", "copies", "vector", "places", F.inline("places"))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "filter",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            "block",
            "node",
            "copies",
            "vector",
            F.filter(
                "places.filter", lambda filter_id: filter_id < F.col("filter")
            ).alias("earlier"),
        )
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two so squares can't overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _generate_postings(filters: Mapping[int, CapFilters], batches: Batches) -> Batches:
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in filters.keys() & set(dimensions.tolist()):
            dimension_batch = batch.filter(dimensions == dimension)
            for start in range(0, len(dimension_batch), _VECTOR_BATCH_SIZE):
                chunk = dimension_batch.slice(start, _VECTOR_BATCH_SIZE)
                matrix = _to_scaled_matrix(chunk["vector"])
                unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                row_indices, filter_ids = filters[dimension].passed(unit_vectors)
                order = np.argsort(row_indices, kind="stable")
                offsets = (
                    row_indices[order]
                    .searchsorted(np.arange(len(chunk) + 1))
                    .astype(np.int32)
                )
                filter_ids = (
                    mix64(filter_ids[order].view(np.uint64)) + dimension
                ).view(np.int64)
                filters_by_row = pa.ListArray.from_arrays(offsets, filter_ids)
                yield pa.record_batch(
                    {"node": chunk["node"], "filters": filters_by_row}
                )


def _verify_tile_pairs(min_cosine: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Summarize links between a tile's two blocks, excluding those an earlier filter reports."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    blocks = tile["block"].to_numpy()
    left_rows = np.flatnonzero(blocks == low)
    right_rows = np.flatnonzero(blocks == high)
    matrix = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    is_linked = (
        matrix[left_rows]
        @ matrix[right_rows].T
        / np.outer(norms[left_rows], norms[right_rows])
        >= min_cosine
    )
    if low == high:
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        earlier_filters = tile["earlier"]
        filter_ids, column_indices = np.unique(
            earlier_filters.flatten().to_numpy(), return_inverse=True
        )
        membership = np.zeros((len(tile), len(filter_ids)), np.float32)
        membership[
            earlier_filters.value_parent_indices().to_numpy(), column_indices
        ] = 1
        is_linked &= membership[left_rows] @ membership[right_rows].T == 0
    left, right = np.nonzero(is_linked)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    return summarize_tile(nodes, copies, left_rows[left], right_rows[right])
