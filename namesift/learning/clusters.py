"""Cluster flagged names by their data quality issues."""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.operators.profile import PATTERN_BITS, metric_bitmask_counts
from namesift.operators.rows import where_computed
from namesift.operators.scoring import with_score
from namesift.sources.tables import create_small_df

CLUSTERS_SCHEMA = "pattern string, n bigint, cluster_id int, distance double"


def flag_pattern_clusters(features: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Run weighted k-means on the quality metric combinations of rows that score above 0.

    Spark aggregates the rows into at most 2^13 combinations. Clustering those, weighted by count,
    is equivalent to clustering the rows and needs only one pass over the data.
    """
    if num_clusters < 1:
        raise ValueError("at least one cluster is needed")
    flagged_df = where_computed(with_score(features), F.col("anomaly_score") > 0)
    patterns = []
    for bitmask, n in metric_bitmask_counts(flagged_df).collect():
        vector = [bitmask >> position & 1 for position in range(len(PATTERN_BITS))]
        patterns.append(("+".join(compress(PATTERN_BITS, vector)), n, vector))
    if not patterns:
        return create_small_df(features.sparkSession, [], CLUSTERS_SCHEMA)

    labels, counts, vectors = zip(
        *sorted(patterns, key=lambda p: (-p[1], p[0])), strict=True
    )
    assignments, distances = weighted_k_means(
        np.array(vectors, float), np.array(counts), num_clusters
    )
    rows = zip(labels, counts, assignments.tolist(), distances.tolist(), strict=True)
    return create_small_df(features.sparkSession, list(rows), CLUSTERS_SCHEMA)


def weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on distinct points until the assignments converge.

    The first `num_clusters` points are the initial centroids. Returns each point's cluster and its
    squared distance to that cluster's centroid. No cluster is left empty.
    """
    num_clusters = min(num_clusters, len(points))
    point_indices = np.arange(len(points))

    def compute_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    assignments = compute_distances(points[:num_clusters]).argmin(axis=1)
    while True:
        membership = (assignments == np.arange(num_clusters)[:, None]) * weights
        distances = compute_distances(
            membership @ points / membership.sum(axis=1, keepdims=True)
        )
        assigned_distances = distances[point_indices, assignments]
        should_reassign = distances.min(axis=1) < assigned_distances - 1e-12
        if not should_reassign.any():
            return assignments, assigned_distances
        assignments[should_reassign] = distances.argmin(axis=1)[should_reassign]
        for empty_cluster in np.setdiff1d(np.arange(num_clusters), assignments):
            can_reassign = np.bincount(assignments)[assignments] > 1
            cost = weights * distances[point_indices, assignments]
            assignments[np.where(can_reassign, cost, -1).argmax()] = empty_cluster
