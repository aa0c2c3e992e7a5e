"""Shortest paths by ride time over observed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.network.links import (
    build_station_edges,
    get_station_nodes,
    with_zero_weight_self_loops,
)
from tripmart.operators.ranking import top_n
from tripmart.operators.skew import SkewedKeys
from tripmart.sources.scratch import materialize

STEPS_PER_JOB = 5


def ride_time_from_hub(trips: DataFrame) -> DataFrame:
    """Compute the shortest `ride_minutes` from the busiest station to each station, or null if unreachable.

    An edge's weight is the mean duration of its trips lasting at least a minute. Each Bellman-Ford iteration
    extends the paths by one edge, until no distance improves.
    """
    valid_trips = trips.filter(F.col("duration_minutes") >= 1)
    routes = build_station_edges(
        valid_trips, minutes=F.col("duration_minutes").cast("double")
    )
    departures = routes.groupBy("source").agg(F.sum("trips").alias("trips"))
    busiest = top_n(departures, F.desc("trips"), ["source"]).first()
    hub_id = F.lit(busiest.source if busiest else None).cast("bigint")

    mean_duration = (F.col("minutes") / F.col("trips")).alias("weight")
    edges = materialize(
        with_zero_weight_self_loops(routes.select("source", "target", mean_duration))
    )
    distances = get_station_nodes(edges).withColumn(
        "minutes", F.when(F.col("station_id") == hub_id, 0.0)
    )
    hot_keys = SkewedKeys.of(edges, ["source"])
    while True:
        for _ in range(STEPS_PER_JOB):
            distances = _relax_edges(distances, edges, hot_keys)
        distances = materialize(distances)
        if distances.filter(
            ~F.col("minutes").eqNullSafe(F.col("minutes_before"))
        ).isEmpty():
            return distances.select(
                "station_id",
                hub_id.alias("hub_station_id"),
                F.col("minutes").alias("ride_minutes"),
            )


def _relax_edges(
    distances: DataFrame, edges: DataFrame, hot_keys: SkewedKeys
) -> DataFrame:
    candidates = hot_keys.join(
        edges,
        distances.select(F.col("station_id").alias("source"), "minutes"),
        ["source"],
    )
    return candidates.groupBy(F.col("target").alias("station_id")).agg(
        F.min(F.col("minutes") + F.col("weight")).alias("minutes"),
        F.min(F.when(F.col("source") == F.col("target"), F.col("minutes"))).alias(
            "minutes_before"
        ),
    )
