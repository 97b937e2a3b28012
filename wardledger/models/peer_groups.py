"""Cluster facilities that offer similar services into peer groups for fair comparison.

Runs k-means on binary vectors with one dimension per service. Vectors are stored sparsely as one
row per offered service, so no vocabulary is needed and the number of services is unbounded.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.facilities import records as views
from wardledger.functions.arrays import length_or_zero
from wardledger.operators.joins import join_with_key_counts
from wardledger.session import materialize
from wardledger.sources.tables import create_literal_df

# Clusters are initialized from the best of several restarts on a small weighted sample of vectors.
_SEED_VECTORS, _TRIES = 400, 30

# Lloyd's algorithm stops when the relative gain in explained sum of squares is at most this value.
_TOLERANCE = 0.002


def assign_peer_groups(records: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return the `peer_group` and squared distance to its centroid for each facility with services.

    Services come from each facility's latest valid record. Vectors are deduplicated and weighted by
    their count. With fewer distinct vectors than `num_clusters`, each gets its own cluster.
    """
    facilities = materialize(
        views.get_latest_records(records, views.service_set().alias("services"))
        .filter(F.array_size("services") > 0)
        .withColumn("vector", F.sha2(F.to_json("services"), 256))
    )
    weight = F.count("*").alias("weight")
    vectors = materialize(facilities.groupBy("vector", "services").agg(weight))
    entries = vectors.join(
        F.broadcast(_initialize_clusters(vectors, num_clusters)), "vector", "left"
    ).select(
        "vector",
        "weight",
        "peer_group",
        length_or_zero("services").alias("service_count"),
        F.posexplode("services").alias("place", "service"),
    )
    assignments = materialize(_refine_clusters(entries, num_clusters))
    return join_with_key_counts(
        facilities.drop("services"), assignments, "vector", "weight"
    ).select("facility_id", "service_count", "peer_group", "squared_distance")


def _refine_clusters(entries: DataFrame, num_clusters: int) -> DataFrame:
    """Run Lloyd's algorithm to convergence and return each vector's cluster and squared distance."""
    nearest_cluster = F.array_position("distances", F.array_min("distances")) - 1
    (distances_df, _), previous_ss = _with_distances(entries, num_clusters), 0.0
    while True:
        entries = materialize(
            distances_df.withColumn("peer_group", nearest_cluster).drop("distances")
        )
        distances_df, explained_ss = _with_distances(entries, num_clusters)
        if explained_ss <= previous_ss * (1 + _TOLERANCE):
            break
        previous_ss = explained_ss
    squared_distance = F.greatest(
        F.get("distances", F.col("peer_group").cast("int")), F.lit(0.0)
    )
    assignments = distances_df.filter(F.col("place") == 0).withColumn(
        "squared_distance", F.round(squared_distance, 10)
    )
    return assignments.select(
        "vector", "weight", "service_count", "peer_group", "squared_distance"
    )


def _with_distances(entries: DataFrame, num_clusters: int) -> tuple[DataFrame, float]:
    """Add the squared `distances` to all centroids, and compute the explained sum of squares.

    Uses |x - m|^2 = |x|^2 - 2 x.m + |m|^2, which needs only the non-zero entries of each vector.
    """

    def sum_cluster_weight(cluster: int, condition: Column) -> Column:
        return F.sum(
            F.when(
                (F.col("peer_group") == cluster) & condition, F.col("weight")
            ).otherwise(0)
        )

    provider_columns = [f"providers_{cluster}" for cluster in range(num_clusters)]
    # Count each vector only at its first service, so that the counts sum to the cluster sizes.
    partial_sizes = (
        sum_cluster_weight(cluster, F.col("place") == 0)
        for cluster in range(num_clusters)
    )
    service_stats = materialize(
        entries.groupBy("service").agg(
            F.count("*").alias("vectors"),
            F.array(*partial_sizes).alias("led"),
            *(
                sum_cluster_weight(cluster, F.lit(True)).alias(name)
                for cluster, name in enumerate(provider_columns)
            ),
        )
    )
    cluster_stats = service_stats.agg(
        *(
            F.struct(F.sum(F.col("led")[cluster]), F.sum(F.col(name) ** 2))
            for cluster, name in enumerate(provider_columns)
        )
    ).first()

    def compute_distance(name: str, size: int | None, sum_squares: float) -> Column:
        if not size:
            return F.lit(float("inf"))
        dot_product = F.sum(name).over(Window.partitionBy("vector"))
        return F.col("service_count") - 2 * dot_product / size + sum_squares / size**2

    distances = F.array(
        *(
            compute_distance(name, *stats)
            for name, stats in zip(provider_columns, cluster_stats)
        )
    )
    joined = join_with_key_counts(
        entries, service_stats.drop("led"), "service", "vectors"
    )
    explained_ss = sum(
        sum_squares / size for size, sum_squares in cluster_stats if size
    )
    return joined.select(*entries.columns, distances.alias("distances")), explained_ss


def _initialize_clusters(vectors: DataFrame, num_clusters: int) -> DataFrame:
    """Assign an initial `peer_group` to sampled vectors, collecting overlap counts, not services."""
    uniform = (F.shiftrightunsigned(F.xxhash64("vector"), 12) + 1) / 2.0**52
    ranked = vectors.withColumn("priority", F.col("weight") / uniform)
    sample = materialize(
        ranked.orderBy(F.desc("priority"), "vector").limit(_SEED_VECTORS)
    )
    entries = sample.select("vector", F.explode("services").alias("service"))
    overlaps = entries.join(entries.toDF("other", "service"), "service").groupBy(
        "vector", "other"
    )
    overlaps = overlaps.count().toArrow().to_pydict()
    rows = sorted(sample.drop("services").collect())

    index_by_vector = {row.vector: index for index, row in enumerate(rows)}
    gram_matrix = np.zeros((len(rows), len(rows)))
    for vector, other, overlap_count in zip(*overlaps.values()):
        gram_matrix[index_by_vector[vector], index_by_vector[other]] = overlap_count
    # Priority sampling raises low weights to the threshold to account for unsampled vectors.
    threshold = min(row.priority for row in rows) if len(rows) == _SEED_VECTORS else 0
    weights = np.array([max(row.weight, threshold) for row in rows], float)
    labels = (
        _fit_weighted_kmeans(gram_matrix, weights, num_clusters).tolist()
        if rows
        else []
    )
    seeds = (
        {"vector": row.vector, "peer_group": label} for row, label in zip(rows, labels)
    )
    return create_literal_df(
        vectors.sparkSession, seeds, "vector string, peer_group bigint"
    )


def _fit_weighted_kmeans(
    gram_matrix: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run weighted k-means++ using only pairwise inner products, and return the cluster labels."""
    rng = np.random.default_rng(0)
    squared_norms = gram_matrix.diagonal()

    def compute_distances(centroid_coefs: np.ndarray) -> np.ndarray:
        dot_products = gram_matrix @ centroid_coefs
        return (
            squared_norms[:, None]
            - 2 * dot_products
            + (centroid_coefs * dot_products).sum(axis=0)
        )

    def fit_once() -> tuple[float, np.ndarray]:
        centroid_coefs = np.empty((len(weights), 0))
        sampling_weights = weights
        while centroid_coefs.shape[1] < num_clusters and sampling_weights.any():
            seed_index = rng.choice(
                len(weights), p=sampling_weights / sampling_weights.sum()
            )
            centroid_coefs = np.column_stack(
                [centroid_coefs, np.arange(len(weights)) == seed_index]
            )
            sampling_weights = weights * compute_distances(centroid_coefs).min(axis=1)
        cost = np.inf
        while (
            new_cost := weights
            @ (distances := compute_distances(centroid_coefs)).min(axis=1)
        ) < cost - 1e-9:
            cost, labels = new_cost, distances.argmin(axis=1)
            member_weights = (labels[:, None] == np.unique(labels)) * weights[:, None]
            centroid_coefs = member_weights / member_weights.sum(axis=0)
        return round(cost, 6), labels

    return min((fit_once() for _ in range(_TRIES)), key=lambda result: result[0])[1]
