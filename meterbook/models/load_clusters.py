"""Cluster warehouses by hourly load profile to find candidates for a shared pool."""

from __future__ import annotations

from collections.abc import Sequence
from math import dist

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.models.profiles import build_load_profiles
from meterbook.operators.frames import WAREHOUSE_KEY
from meterbook.sinks.scratch import materialize

HOURS = 24

# K-means has converged once no centroid moves further than the tolerance.
MAX_STEPS, TOLERANCE = 100, 1e-3

Centroid = Sequence[float]


def cluster_warehouses(
    metering: DataFrame, groups: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster hourly load profiles with k-means.

    Returns each active warehouse's ``peak_hour``, its ``cluster_id`` and the squared ``distance``
    from its profile to its cluster mean. No cluster is left empty while another contains two
    distinct profiles, and the clustering cost never exceeds that of bucketing by peak hour.
    """
    profiles = materialize(
        build_load_profiles(metering, F.hour("start_time"), HOURS), "profiles"
    )
    centroids: list[Centroid] = [[0.0] * HOURS]
    if not profiles.isEmpty():
        kmeans = KMeans(k=groups, seed=seed, maxIter=MAX_STEPS, tol=TOLERANCE)
        model = kmeans.fit(
            profiles.select(array_to_vector("profile").alias("features"))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        peak_bucket = F.floor(F.col("peak_slot") * groups / HOURS)
        peak_centroids = list(
            _means(profiles.withColumn("cluster_id", peak_bucket)).values()
        )
        if _clustering_cost(profiles, peak_centroids) < _clustering_cost(
            profiles, centroids
        ):
            centroids = _refine_centroids(profiles, peak_centroids)
    centroids, means = _reseed_empty_clusters(profiles, centroids, groups)
    return _assign_clusters(profiles, centroids).select(
        *WAREHOUSE_KEY,
        F.col("peak_slot").alias("peak_hour"),
        "cluster_id",
        _squared_distance(F.get(_centroids_literal(means), "cluster_id")).alias(
            "distance"
        ),
    )


def _means(assignments: DataFrame) -> dict[int, Centroid]:
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS))})"
    )
    return dict(sorted(assignments.groupBy("cluster_id").agg(mean_profile).collect()))


def _clustering_cost(profiles: DataFrame, centroids: Sequence[Centroid]) -> float:
    return _assign_clusters(profiles, centroids).agg(F.sum("miss")).first()[0]


def _refine_centroids(profiles: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Run k-means from the given initial centroids, which Spark ML's ``KMeans`` does not support."""
    for _ in range(MAX_STEPS):
        previous = centroids
        centroids = list(_means(_assign_clusters(profiles, centroids)).values())
        if max(map(dist, previous, centroids)) <= TOLERANCE:
            break
    return centroids


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[Centroid], groups: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Reseed empty clusters one at a time with the profile farthest from its centroid.

    Returns the centroids and the cluster means. Each reseed lowers the clustering cost, so the
    loop terminates; normally the first iteration finds no empty cluster.
    """
    while True:
        assignments = _assign_clusters(profiles, centroids)
        means = _means(assignments)
        if not means:
            return centroids, centroids
        centroids = [centroids[cluster_id] for cluster_id in sorted(means)]
        candidates = assignments.filter(F.col("miss") > 0).orderBy(
            F.desc("miss"), *WAREHOUSE_KEY
        )
        farthest = candidates.first() if len(centroids) < groups else None
        if farthest is None:
            return centroids, [means[cluster_id] for cluster_id in sorted(means)]
        centroids.append(farthest.profile)


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the nearest centroid as ``cluster_id`` and the squared distance to it as ``miss``."""
    min_distance = F.array_min("misses")
    return profiles.withColumn(
        "misses", F.transform(_centroids_literal(centroids), _squared_distance)
    ).withColumns(
        {
            "cluster_id": (F.array_position("misses", min_distance) - 1).cast("int"),
            "miss": min_distance,
        }
    )


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _centroids_literal(centroids: Sequence[Centroid]) -> Column:
    rows = (", ".join(f"{value!r}D" for value in centroid) for centroid in centroids)
    return F.expr(f"array({', '.join(f'array({row})' for row in rows)})")
