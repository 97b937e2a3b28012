"""Compute link counts and connected components from tiles of verified links.

Identical rows form one group, identified by a `node` id. Each task compares two blocks of groups
(a tile) and emits one row per linked group, which avoids materializing a row per linked pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.components import component_labels, find_component_roots
from wardledger.operators.joins import join_with_key_counts
from wardledger.session import materialize

TILE_SUMMARY_SCHEMA = "node bigint, links bigint, root bigint"


def group_by_fingerprint(df: DataFrame, *shared_columns: str) -> DataFrame:
    """Return one row per non-null `fingerprint`.

    Each row has the group's minimum `node`, minimum key (`first`), row count (`copies`) and the
    `shared_columns`, which must be constant within the group.
    """
    return (
        df.filter(F.isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            F.min("node").alias("node"),
            F.min("key").alias("first"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in shared_columns),
        )
    )


def summarize_tile(
    nodes: np.ndarray, group_sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node's count of linked rows and its component root within the tile.

    `left` and `right` hold each link's endpoints as indices into `nodes`, listing every link once.
    """
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, group_sizes[right])
    np.add.at(link_counts, right, group_sizes[left])
    roots = nodes[find_component_roots(left, right, len(nodes))]
    return pa.record_batch({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def resolve_links(df: DataFrame, groups: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add each row's link count `n_links` and `keeper`, the minimum key in its connected component.

    Rows with the same fingerprint are linked to each other. Rows with a null fingerprint are
    singleton components.
    """
    summaries = materialize(
        summaries.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )
    labels = component_labels(summaries.select("node", "root"))
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    linked_groups = materialize(
        groups.join(link_counts.join(labels, "node"), "node", "left")
        .select(
            "fingerprint",
            "first",
            "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("label", "node").alias("label"),
        )
        .filter(F.col("n_links") > 0)
    )
    components = linked_groups.groupBy("label").agg(
        F.min("first").alias("keeper"), F.count("*").alias("classes")
    )
    resolved_groups = join_with_key_counts(
        linked_groups, materialize(components), "label", "classes"
    )
    resolved_groups = materialize(
        resolved_groups.select("fingerprint", "copies", "n_links", "keeper")
    )
    has_fingerprint = F.isnotnull("fingerprint")
    return (
        join_with_key_counts(
            df.filter(has_fingerprint), resolved_groups, "fingerprint", "copies", "left"
        )
        .unionByName(df.filter(~has_fingerprint), allowMissingColumns=True)
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("keeper", F.coalesce("keeper", "key"))
    )
