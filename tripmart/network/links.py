"""Edges and nodes of the station graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.cleaning import parse_station_id
from tripmart.schema import ROUTE
from tripmart.sources.scratch import materialize


def build_station_edges(trips: DataFrame, **sums: Column) -> DataFrame:
    """Materialize one edge per directed station pair, with `source`, `target`, `trips` and any additional `sums`.

    Trips without a valid start or end station id are ignored.
    """
    sums = {"trips": F.lit(1), **sums}
    # Group by the raw id first so that it is parsed once per route instead of once per trip.
    routes = trips.groupBy(*ROUTE).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    endpoints = [
        F.col("start_station_id").alias("source"),
        parse_station_id(F.col("end_station_id")).alias("target"),
    ]
    edges = routes.groupBy(*endpoints).agg(*(F.sum(name).alias(name) for name in sums))
    return materialize(edges).dropna(subset=["source", "target"])


def get_station_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct `station_id` that appears as a source or target."""
    return edges.select(
        F.explode(F.array("source", "target")).alias("station_id")
    ).distinct()


def with_zero_weight_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop with `weight` 0 to every station.

    An iteration that groups by target then retains every station and can read its previous value without a join.
    """
    loops = (
        get_station_nodes(edges)
        .select("station_id", "station_id", F.lit(0.0))
        .toDF("source", "target", "weight")
    )
    return edges.unionByName(loops)
