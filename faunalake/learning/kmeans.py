"""K-means clustering whose result is independent of the input partitioning.

Candidate centroids are sampled by hash, favouring points far from earlier ones (Bahmani et al.,
"Scalable k-means++"). The means and sizes of their Voronoi cells summarize the dataset and are
clustered to get the initial centroids. Lloyd's algorithm then runs on all points until it
converges, with one aggregation per iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    mean,
    sqrt,
)

from faunalake.functions.values import bind, uniform_hash

SEEDING_PASSES = 3
CANDIDATES_PER_PASS_AND_CLUSTER = 6
N_STARTS = 12
# Stop iterating once at most this fraction of the points would change cluster.
CONVERGENCE_TOLERANCE = 0.005


def kmeans(
    points: DataFrame, features: Sequence[str], k: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the points with `cluster_no` and `distance` to the cluster mean, plus the means.

    `points` is read once per iteration. Given at least `k` distinct points, no cluster is empty.
    """
    centroids = _starting_centres(points, features, k)
    means, _ = _lloyd_step(points, features, centroids, centroids)
    while True:
        if len(means) < len(centroids):
            # Reseed empty clusters at points far from the remaining means.
            centroids = np.vstack(
                [
                    means,
                    _sample_candidates(
                        points, features, means, len(centroids) - len(means)
                    ),
                ]
            )
            means, _ = _lloyd_step(points, features, centroids, centroids)
            continue
        next_means, reassigned_fraction = _lloyd_step(
            points, features, means, centroids
        )
        if reassigned_fraction <= CONVERGENCE_TOLERANCE:
            break
        centroids, means = means, next_means
    clustered = points.withColumn("cluster_no", _nearest_centroid(features, centroids))
    distance = sqrt(_squared_distances(features, means)[col("cluster_no")])
    return clustered.withColumn("distance", distance), means


def _lloyd_step(
    points: DataFrame,
    features: Sequence[str],
    centroids: np.ndarray,
    prev_centroids: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return the new cluster means and the fraction of points reassigned since `prev_centroids`."""
    assigned = points.select(
        *features,
        _nearest_centroid(features, centroids).alias("now"),
        _nearest_centroid(features, prev_centroids).alias("before"),
    )
    clusters = assigned.groupBy("now").agg(
        count("*").alias("n"),
        count_if(col("now") != col("before")).alias("moved"),
        array(*map(mean, features)).alias("mean"),
    )
    rows = sorted(clusters.collect())
    reassigned_fraction = sum(row.moved for row in rows) / max(
        sum(row.n for row in rows), 1
    )
    return np.array([row.mean for row in rows]), reassigned_fraction


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    terms = " + ".join(
        f"(`{name}` - c[{i}]) * (`{name}` - c[{i}])" for i, name in enumerate(features)
    )
    centroids_sql = f"from_json('{centroids.tolist()}', 'array<array<double>>')"
    return expr(f"transform({centroids_sql}, c -> {terms})")


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    position = bind(
        _squared_distances(features, centroids),
        lambda d: array_position(d, array_min(d)),
    )
    return (position - 1).cast("int")


def _sample_candidates(
    points: DataFrame, features: Sequence[str], centroids: np.ndarray, n: int
) -> np.ndarray:
    """Sample up to `n` new points, weighted by squared distance to the nearest of `centroids`."""
    min_sq_distance = coalesce(
        array_min(_squared_distances(features, centroids)), lit(1.0)
    )
    priority = (
        col("count") * min_sq_distance / uniform_hash(lit(len(centroids)), *features)
    )
    ranked = (
        points.groupBy(*features).count().select(priority.alias("priority"), *features)
    )
    sampled = [
        row[1:]
        for row in ranked.orderBy(desc("priority"), *features).take(n)
        if row.priority
    ]
    return np.array(sampled, np.float64).reshape(-1, len(features))


def _starting_centres(points: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    candidates = np.empty((0, len(features)))
    for _ in range(SEEDING_PASSES):
        sampled = _sample_candidates(
            points, features, candidates, CANDIDATES_PER_PASS_AND_CLUSTER * k
        )
        candidates = np.vstack([candidates, sampled])
    if not len(candidates):
        return candidates
    by_cell = points.groupBy(_nearest_centroid(features, candidates).alias("cell"))
    cells = np.array(
        sorted(by_cell.agg(count("*"), *map(mean, features)).collect()), np.float64
    )
    fits = [
        _fit_weighted_kmeans(cells[:, 2:], cells[:, 1], k, seed)
        for seed in range(N_STARTS)
    ]
    return min(fits, key=lambda fit: fit[0])[1]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple:
    """Return the cost and centroids of one weighted k-means++ run. No cluster is left empty."""

    def squared_distances_to(centroids: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.square(points - centroid).sum(axis=1) for centroid in centroids]
        )

    rng = np.random.default_rng(seed)
    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances_to(centroids).min(axis=1)

    labels = squared_distances_to(centroids).argmin(axis=1)
    while True:
        sums = np.column_stack(
            [np.bincount(labels, weights * column) for column in points.T]
        )
        means = sums / np.bincount(labels, weights)[:, None]
        next_labels = squared_distances_to(means).argmin(axis=1)
        if len(np.unique(next_labels)) < len(centroids):
            break
        centroids, labels, reassigned_fraction = (
            means,
            next_labels,
            np.average(next_labels != labels, weights=weights),
        )
        if reassigned_fraction <= CONVERGENCE_TOLERANCE:
            break
    return weights @ squared_distances_to(centroids).min(axis=1), centroids
