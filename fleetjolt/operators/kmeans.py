"""Deterministic k-means that reinitializes empty clusters and runs to convergence."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row

from fleetjolt.functions.sql import columns
from fleetjolt.operators.materialize import materialize
from fleetjolt.operators.vectors import nearest

Centroids = list[Sequence[float]]

TOLERANCE = 1e-5
"""Convergence threshold on the change in mean distance to the nearest centroid between iterations."""

MAX_REMAINING_GAIN = 1e-4
"""Convergence also requires that another iteration reduce the sum of squared distances by at most this fraction."""

MLLIB_ITERATIONS = 100
MAX_REFINEMENT_ITERATIONS = 1_000
POINTS_PER_TASK = 25_000
MAX_TASKS = 20_000


def fit_centroids(
    points: DataFrame, key: Sequence[str], vector_expr: str, k: int, seed: int
) -> Centroids:
    """Fit ``k`` centroids to all points, or fewer if there are fewer than ``k`` distinct points.

    MLlib's initialization depends on partitioning and row order, so the points are first repartitioned and sorted by
    their unique ``key``, with a partition count that depends only on the row count. The centroids are returned sorted.
    """
    count = points.count()
    if not count:
        return []
    num_partitions = min(math.ceil(count / POINTS_PER_TASK), MAX_TASKS)
    sorted_points = points.repartition(num_partitions, *key).sortWithinPartitions(*key)
    checkpointed = materialize(sorted_points.selectExpr(f"{vector_expr} AS point"))
    features = checkpointed.select(array_to_vector("point").alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=k, seed=seed, tol=TOLERANCE, maxIter=MLLIB_ITERATIONS, solver="row"
    ).fit(features)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # MLlib stops when no centroid moves by more than the tolerance, which also bounds the change in any distance.
    converged = model.summary.numIter < MLLIB_ITERATIONS
    if not (converged and all(model.summary.clusterSizes)):
        centroids = refine_centroids(checkpointed, centroids, k)
    return sorted(centroids)


def refine_centroids(points: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Run Lloyd's algorithm on the ``point`` column, starting from the given centroids.

    A missing or empty cluster is reinitialized at the point farthest from its nearest centroid.
    """
    prev_mean_distance = math.inf
    for _ in range(MAX_REFINEMENT_ITERATIONS):
        clusters = _cluster_totals(points, centroids)
        centroids = [centroids[cluster.cluster] for cluster in clusters]
        inertia = sum(cluster.squares for cluster in clusters)
        if inertia == 0:
            return centroids
        if len(centroids) < k:
            centroids.append(max(cluster.farthest for cluster in clusters).point)
            prev_mean_distance = math.inf
            continue
        means = [cluster.mean.toArray().tolist() for cluster in clusters]
        mean_distance = sum(cluster.distances for cluster in clusters) / sum(
            cluster.members for cluster in clusters
        )
        gain = sum(
            cluster.members * math.dist(centroid, mean) ** 2
            for cluster, centroid, mean in zip(clusters, centroids, means, strict=True)
        )
        if (
            abs(prev_mean_distance - mean_distance) <= TOLERANCE
            and gain <= MAX_REMAINING_GAIN * inertia
        ):
            return centroids
        centroids, prev_mean_distance = means, mean_distance
    raise RuntimeError(
        f"k-means has not converged after {MAX_REFINEMENT_ITERATIONS} further iterations"
    )


def _cluster_totals(points: DataFrame, centroids: Centroids) -> list[Row]:
    aggregates = columns(
        members="count(*)",
        distances="sum(distance)",
        squares="sum(distance * distance)",
        farthest="max(struct(distance, point))",
    )
    return (
        points.withColumn(
            "best", nearest(points.sparkSession, "point", dict(enumerate(centroids)))
        )
        .selectExpr("point", "best.*")
        .groupBy("cluster")
        .agg(*aggregates, Summarizer.mean(array_to_vector("point")).alias("mean"))
        .orderBy("cluster")
        .take(len(centroids))
    )
