"""K-means clustering of all symbols' sessions into types of trading day, such as calm, choppy or trending.

MLlib's k-means initialization depends on partitioning and has no restarts, so its clusters vary between runs and
can be poor. This module aggregates the sessions into a fixed grid, picks initial centroids from multiple seeded
restarts on that small summary, and refines them with Lloyd iterations over the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.functions.statistics import share
from daybreak.functions.values import clamp
from daybreak.models.scaling import fit_scalers

INPUTS = ("vol_zscore", "vol_change", "trendiness")

# Grid cells are 1/6 of a standard deviation wide near the mean and wider in the tails. There are at most 48^3 cells.
CELLS_PER_UNIT = 6
CELLS_PER_SIDE = 24

NUM_RESTARTS = 24
MAX_ITERATIONS = 100
REASSIGNMENT_TOLERANCE = 0.004


def session_traits(sessions: DataFrame) -> DataFrame:
    """Compute the `INPUTS` features for sessions with a `vol_zscore` and positive current and previous volatility."""
    gap = F.coalesce("gap_ret", F.lit(0.0))
    trendiness = F.try_divide(
        F.abs(F.col("sum_ret") + gap), F.col("sum_abs_ret") + F.abs(gap)
    )
    valid_sessions = sessions.filter(
        F.col("vol_zscore").isNotNull()
        & (F.col("daily_rv") > 0)
        & (F.col("prev_rv") > 0)
    )
    vol_change = F.log(F.col("daily_rv") / F.col("prev_rv"))
    return valid_sessions.select(
        "symbol",
        "date",
        "vol_zscore",
        vol_change.alias("vol_change"),
        trendiness.alias("trendiness"),
    )


def cluster_sessions(
    features: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a `cluster` id, numbered from 0 by ascending mean `vol_change`. `features` is rescanned on every iteration."""
    point = F.array(
        *(scaler.standardized() for scaler in fit_scalers(features, INPUTS))
    )
    points = features.withColumn("point", point)
    cells, weights = _aggregate_to_grid(points)
    if not len(cells):
        return features.withColumn("cluster", F.lit(0).cast("long"))
    rng = np.random.default_rng(seed)
    runs = [
        weighted_kmeans(cells, weights, n_clusters, rng) for _ in range(NUM_RESTARTS)
    ]
    centroids, means = _run_lloyd_iterations(
        points, min(runs, key=lambda run: run[1])[0], n_clusters
    )
    cluster_ids = np.argsort(
        np.argsort(means[:, INPUTS.index("vol_change")], kind="stable")
    ).tolist()
    return points.withColumn(
        "cluster", F.get(F.lit(cluster_ids), _nearest_cluster(centroids)).cast("long")
    ).drop("point")


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size, centroid and mean `daily_pnl`, ignoring nulls."""
    means = (F.avg(name).alias(f"mean_{name}") for name in (*INPUTS, "daily_pnl"))
    return clustered.groupBy("cluster").agg(F.count("*").alias("n_sessions"), *means)


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run weighted k-means from a single k-means++ initialization and return the centroids and cost."""

    def squared_distances_to(centroids: np.ndarray) -> np.ndarray:
        return np.stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    while len(centroids) < n_clusters and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances_to(centroids).min(axis=0)
    cost = np.inf
    for _ in range(MAX_ITERATIONS):
        distances = squared_distances_to(centroids)
        prev_cost = cost
        cost = weights @ distances.min(axis=0)
        if cost >= prev_cost * (1 - 1e-5):
            break
        membership = (
            distances.argmin(axis=0) == np.arange(len(centroids))[:, np.newaxis]
        ) * weights
        membership = membership[membership.any(axis=1)]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids, cost


def _aggregate_to_grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and point count of each non-empty grid cell."""
    indices = [
        F.floor(F.asinh(coord) * CELLS_PER_UNIT) for coord in _point_coordinates()
    ]
    cell = F.array(
        *(clamp(index, -CELLS_PER_SIDE, CELLS_PER_SIDE - 1) for index in indices)
    )
    cells = sorted(
        points.groupBy(cell.alias("cell"))
        .agg(_rounded_centroid(), F.count("*").alias("n"))
        .collect()
    )
    return np.array([row.mean for row in cells]), np.array(
        [row.n for row in cells], dtype=float
    )


def _run_lloyd_iterations(
    points: DataFrame, centroids: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until the reassignment rate is within tolerance. Return the centroids and the means of their clusters.

    While there are fewer than `n_clusters` clusters, the point farthest from its centroid seeds a new one.
    """
    for _ in range(MAX_ITERATIONS):
        clusters = sorted(
            points.groupBy(_nearest_cluster(centroids).alias("number"))
            .agg(_rounded_centroid())
            .collect()
        )
        centroids = centroids[[row.number for row in clusters]]
        means = np.array([row.mean for row in clusters])
        outlier = (
            _farthest_point(points, centroids) if len(centroids) < n_clusters else None
        )
        if outlier:
            centroids = np.vstack([centroids, outlier])
        elif (
            points.agg(
                share(_nearest_cluster(centroids) != _nearest_cluster(means))
            ).first()[0]
            <= REASSIGNMENT_TOLERANCE
        ):
            return centroids, means
        else:
            centroids = means
    raise RuntimeError(f"The clusters did not settle in {MAX_ITERATIONS} steps")


def _farthest_point(points: DataFrame, centroids: np.ndarray) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if every point coincides with a centroid."""
    distance = F.array_min(_squared_distances(centroids))
    return (
        points.filter(distance > 0)
        .agg(F.max_by("point", F.struct(distance, "point")))
        .first()[0]
    )


def _point_coordinates() -> list[Column]:
    return [F.col("point")[index] for index in range(len(INPUTS))]


def _rounded_centroid() -> Column:
    """Return the mean point, rounded so that floating-point summation order cannot affect the random sampling."""
    return F.array(
        *(F.round(F.avg(coord), 10) for coord in _point_coordinates())
    ).alias("mean")


def _squared_distances(centroids: Sequence[np.ndarray]) -> Column:
    coords = _point_coordinates()
    return F.array(
        *(
            sum((coord - value) ** 2 for coord, value in zip(coords, centroid.tolist()))
            for centroid in centroids
        )
    )


def _nearest_cluster(centroids: Sequence[np.ndarray]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1
