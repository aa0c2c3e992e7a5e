"""Station clustering by the hourly distribution of trip starts."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import HOURS_PER_DAY, utc_hour
from tripmart.schema import STATION
from tripmart.sources.scratch import materialize

logger = logging.getLogger(__name__)

NUM_STATION_CLUSTERS = 4
MAX_ITERATIONS = 100
# A single run often assigns a whole cluster to one low-volume station with an outlier profile.
KMEANS_ATTEMPTS = 3


def station_profiles(trips: DataFrame) -> DataFrame:
    """Return each station's `row_count` and `profile`, the share of its trip starts in each of the 24 hours."""
    counts = (
        trips.dropna(subset=[STATION, "start_time"])
        .groupBy(STATION, utc_hour("start_time").alias("hour"))
        .count()
    )
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
        "by_hour"
    )
    hours = F.sequence(F.lit(0).cast("bigint"), F.lit(HOURS_PER_DAY - 1))
    shares = F.transform(
        hours,
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0)) / F.col("row_count"),
    )
    stations = counts.groupBy(STATION).agg(F.sum("count").alias("row_count"), by_hour)
    return stations.select(STATION, "row_count", shares.alias("profile"))


def cluster_station_profiles(
    trips: DataFrame, kinds: int = NUM_STATION_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Assign each station a zero-based `cluster` by k-means on its profile, which is independent of trip volume."""
    profiles = materialize(station_profiles(trips)).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        return profiles.select(STATION, "row_count", F.lit(0).alias("cluster"))
    # The default solver fails if there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=kinds, maxIter=MAX_ITERATIONS, solver="row", predictionCol="cluster"
    )
    candidate_models = (
        kmeans.setSeed(seed + attempt).fit(profiles)
        for attempt in range(KMEANS_ATTEMPTS)
    )
    model = min(candidate_models, key=lambda candidate: candidate.summary.trainingCost)
    if model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "K-means was stopped after %d iterations and may not have converged",
            MAX_ITERATIONS,
        )
    clustered = model.transform(profiles)
    centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
    for empty_cluster in (
        cluster for cluster, size in enumerate(model.summary.clusterSizes) if size == 0
    ):
        clustered = _fill_empty_cluster(clustered, centroids, empty_cluster)
    return clustered.select(STATION, "row_count", "cluster")


def _fill_empty_cluster(
    clustered: DataFrame, centroids: Column, empty_cluster: int
) -> DataFrame:
    """Reassign the profile farthest from its centroid to a cluster that k-means left empty.

    Only profiles from clusters with more than one distinct profile are eligible.
    """
    distinct_profiles = clustered.select("cluster", "profile").distinct()
    donor_clusters = (
        distinct_profiles.groupBy("cluster").count().filter(F.col("count") > 1)
    )
    squared_diffs = F.zip_with(
        "profile", F.get(centroids, "cluster"), lambda share, mean: (share - mean) ** 2
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    farthest = (
        distinct_profiles.join(donor_clusters, "cluster", "semi")
        .orderBy(distance.desc(), "profile")
        .first()
    )
    if farthest is None:
        return clustered
    is_farthest = F.col("profile") == F.lit(farthest.profile)
    return clustered.withColumn(
        "cluster", F.when(is_farthest, empty_cluster).otherwise(F.col("cluster"))
    )
