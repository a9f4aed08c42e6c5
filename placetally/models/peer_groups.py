"""K-means clustering of cities into peer groups by size, cafe share and top-rated shares.

Small towns produce outliers, on which a single k-means run often wastes entire clusters. To avoid this, multiple
restarts run on a grid summary of bounded size, and the best result is then refined on all cities.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    log,
    rint,
    stddev_pop,
    struct,
    transform,
)

from placetally.models.shrinkage import plausible_counts
from placetally.operators.dashboard import when_place_type

FEATURES = ["log_venues", "cafe_share", "cafe_ratio", "restaurant_ratio"]

# Grid cells are half a standard deviation wide, and there are at most 13 ** 4 of them.
_CELL_WIDTH = 0.5
_OUTERMOST_CELL = 6

_NUM_RESTARTS = 40
_MAX_ITERATIONS = 1000

# Clustering has converged once at most this fraction of cities would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01


def city_profiles(metrics: DataFrame) -> DataFrame:
    """Compute clustering features for each city with valid counts of both cafes and restaurants."""
    cafe_count, restaurant_count = (
        F.max(when_place_type(place_type, "total_count")).cast("double")
        for place_type in ("cafe", "restaurant")
    )
    profiles = (
        plausible_counts(metrics)
        .groupBy("city")
        .agg(
            log(cafe_count + restaurant_count).alias("log_venues"),
            (cafe_count / (cafe_count + restaurant_count)).alias("cafe_share"),
            (F.max(when_place_type("cafe", "excellent_count")) / cafe_count).alias(
                "cafe_ratio"
            ),
            (
                F.max(when_place_type("restaurant", "excellent_count"))
                / restaurant_count
            ).alias("restaurant_ratio"),
        )
    )
    return profiles.filter("log_venues IS NOT NULL")


def city_peer_clusters(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Assign each city a ``cluster`` using standardized features. ``profiles`` is scanned multiple times."""
    moments = (array(*map(agg_fn, FEATURES)) for agg_fn in (avg, stddev_pop))
    num_cities, means, stddevs = profiles.agg(count("*"), *moments).first()
    if num_cities == 0:
        return profiles.withColumn("cluster", lit(0))
    scaled_features = (
        (col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    )
    points = profiles.withColumn("point", array(*scaled_features))
    centroids = _refine_centroids(
        points, _initialize_centroids(points, num_clusters, seed), num_clusters
    )
    return points.select(
        *profiles.columns, _nearest_centroid(centroids).cluster.alias("cluster")
    )


def _centroid() -> Column:
    return array(*(avg(col("point")[axis]) for axis in range(len(FEATURES))))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and that centroid's ``cluster`` index."""
    point = col("point")
    distances = (
        sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid))
        for centroid in centroids
    )
    candidates = (
        struct(d.alias("distance"), lit(cluster).alias("cluster"))
        for cluster, d in enumerate(distances)
    )
    return array_min(array(*candidates))


def _initialize_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from multiple k-means restarts on grid cells weighted by city count."""
    limit = lit(_OUTERMOST_CELL)
    cell = transform(
        "point", lambda value: greatest(-limit, least(limit, rint(value / _CELL_WIDTH)))
    )
    summary = (
        points.groupBy(cell.alias("cell")).agg(_centroid(), count("*")).drop("cell")
    )
    cells, weights = map(np.array, zip(*sorted(summary.collect())))

    rng = np.random.default_rng(seed)
    num_centroids = min(num_clusters, len(cells))
    initializations = (
        rng.choice(cells, num_centroids, replace=False, p=weights / weights.sum())
        for _ in range(_NUM_RESTARTS)
    )
    return min(
        _run_weighted_kmeans(cells, weights, centroids) for centroids in initializations
    )[1]


def _run_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, list[list[float]]]:
    """Run Lloyd's algorithm on weighted cells. Return the cost (up to an additive constant) and the centroids."""
    for _ in range(_MAX_ITERATIONS):
        distances = (centroids**2).sum(axis=1) - 2 * cells @ centroids.T
        labels = distances.argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        previous_centroids = centroids
        centroids = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(previous_centroids, centroids):
            return float(weights @ distances.min(axis=1)), centroids.tolist()
    raise RuntimeError(
        f"the grid's clusters did not settle in {_MAX_ITERATIONS} passes"
    )


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all cities, one aggregation per pass. Reseed empty clusters with the farthest city."""
    previous_centroids = None
    for _ in range(_MAX_ITERATIONS):
        is_reassigned = (
            col("cluster") != _nearest_centroid(previous_centroids).cluster
            if previous_centroids
            else lit(True)
        )
        cluster_stats = sorted(
            points.select("point", inline(array(_nearest_centroid(centroids))))
            .groupBy("cluster")
            .agg(
                _centroid().alias("mean"),
                count("*").alias("cities"),
                count_if(is_reassigned).alias("moved"),
                F.max(struct("distance", "point")).alias("farthest"),
            )
            .collect()
        )
        if sum(row.moved for row in cluster_stats) <= _CONVERGENCE_TOLERANCE * sum(
            row.cities for row in cluster_stats
        ):
            # The current centroids are the means of the previous clusters, so the check shows those to be stable.
            return previous_centroids
        previous_centroids = centroids
        centroids = [row.mean for row in cluster_stats]
        farthest = max(row.farthest for row in cluster_stats)
        if len(centroids) < num_clusters and farthest.distance > 1e-18:
            previous_centroids = None
            centroids = [*centroids, farthest.point]
    raise RuntimeError(f"the peer groups did not settle in {_MAX_ITERATIONS} passes")
