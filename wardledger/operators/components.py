"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.joins import skew_aware_join, join_with_key_counts
from wardledger.session import materialize

# Target number of edges that a task processes in memory per batch.
EDGES_AT_ONCE = 500_000

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component` and the component's `size`.

    A component is identified by its smallest node. Nodes with only self-loops are excluded.
    """
    labels = component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_with_key_counts(labels, materialize(components), "label", "size").drop(
        "label"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with a `label`, the representative node of its component.

    Each iteration contracts every node into the lowest-hash node reachable within one batch of
    edges, which always includes its direct neighbours. Rehashing on each iteration removes at least
    a quarter of the nodes on average, so even a long chain converges in a logarithmic number of
    progressively smaller iterations. Neighbours are only aggregated, never collected into lists.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    mappings = []
    while num_batches := math.ceil(edges.count() / EDGES_AT_ONCE):
        mappings.append(
            materialize(_choose_labels(edges.coalesce(num_batches), seed=len(mappings)))
        )
        if num_batches == 1:
            break
        edges = _normalize_edges(
            _apply_labels(_apply_labels(edges, "a", mappings[-1]), "b", mappings[-1])
        )

    # Compose the mappings in reverse, so that each join is only as large as that iteration's graph.
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = materialize(_apply_labels(mapping, "label", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    ranks = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
        for endpoint in edges.columns
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = edges.select("a", "b", *ranks).mapInArrow(
        partial(_label_local_components, EDGES_AT_ONCE),
        f"node {node_type}, rank bigint, label {node_type}",
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "label"))["label"].alias("label")
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least `rows` rows each. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def _label_local_components(
    edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node in its connected component within each batch."""
    for batch in _coalesce_batches(batches, edges):
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[node_indices] = np.concatenate([batch["rank_a"], batch["rank_b"]])
        rank_order = np.argsort(ranks)
        positions = np.argsort(rank_order)
        roots = rank_order[
            find_component_roots(*positions[node_indices].reshape(2, -1), len(nodes))[
                positions
            ]
        ]
        yield pa.record_batch(
            {"node": nodes, "rank": ranks[roots], "label": nodes.take(roots)}
        )


def find_component_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest connected node index for each node in `range(size)`, using union-find."""
    roots = np.arange(size)
    while not np.array_equal(roots[left], roots[right]):
        lower, higher = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, higher, lower)
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _apply_labels(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace values in `column` with their labels, leaving unmatched values unchanged."""
    joined = skew_aware_join(rows, labels.toDF(column, "_new"), [column], "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*rows.columns)
