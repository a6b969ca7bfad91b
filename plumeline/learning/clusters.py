"""K-means clustering of cities by their distribution of days across the PM2.5 risk bands."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import CITY, RISK_BANDS
from plumeline.operators.ranking import with_row_index

SHARE_COLUMNS = {f"share_{band.score}": band.score for band in RISK_BANDS}

# K-means has converged once every centroid moves less than this distance.
_TOLERANCE = 1e-4


def cluster_cities(
    daily_risk: DataFrame, num_clusters: int = 4, min_days: int = 7
) -> DataFrame:
    """Return each city's share of days in each risk band and its k-means ``cluster``.

    Clusters are initialized by splitting the cities evenly by mean risk. Unlike Spark ML's random
    initialization, this gives deterministic clusters, numbered from clean to polluted, and
    iterations can only improve on that split. Each iteration is a single aggregation, and only
    the centroids are collected to the driver.
    """
    profiles = daily_risk.groupBy(*CITY).agg(
        F.count("*").alias("days"),
        *(
            F.expr(f"avg(int(risk_score = {score})) AS {name}")
            for name, score in SHARE_COLUMNS.items()
        ),
        F.avg("risk_score").alias("mean_risk"),
    )
    order_by = ["mean_risk", *map(F.asc_nulls_last, CITY)]
    ranked = with_row_index(
        profiles.filter(F.col("days") >= min_days), order_by, "position"
    )

    cluster = F.expr(f"int({num_clusters} * position DIV {max(ranked.count(), 1)})")
    centroids = _compute_centroids(ranked, cluster)
    while centroids:
        cluster = _nearest_cluster(centroids)
        previous, centroids = centroids, _compute_centroids(ranked, cluster)
        if all(
            math.dist(centroids[cluster_id], previous[cluster_id]) < _TOLERANCE
            for cluster_id in centroids
        ):
            break
    return ranked.select(*CITY, "days", *SHARE_COLUMNS, cluster.alias("cluster"))


def _compute_centroids(profiles: DataFrame, cluster: Column) -> dict[int, list[float]]:
    means = (
        profiles.withColumn("cluster", cluster).groupBy("cluster").avg(*SHARE_COLUMNS)
    )
    return {cluster_id: centroid for cluster_id, *centroid in means.collect()}


def _nearest_cluster(centroids: dict[int, list[float]]) -> Column:
    def build_candidate_sql(cluster_id: int, centroid: list[float]) -> str:
        squared_diffs = (
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(SHARE_COLUMNS, centroid, strict=True)
        )
        return (
            f"struct({' + '.join(squared_diffs)} AS distance, {cluster_id} AS cluster)"
        )

    candidates = ", ".join(build_candidate_sql(*entry) for entry in centroids.items())
    return F.expr(f"array_min(array({candidates})).cluster")
