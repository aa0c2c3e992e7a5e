"""Connected components of the station graph: networks with no trips between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.network.links import build_station_edges, get_station_nodes
from tripmart.operators.components import connected_components
from tripmart.operators.skew import lookup_join
from tripmart.sources.scratch import materialize


def station_networks(trips: DataFrame) -> DataFrame:
    """Return each station's `network_id` (the lowest station id in its connected component) and `network_size`."""
    edges = build_station_edges(trips)
    roots = connected_components(edges.select("source", "target")).withColumnRenamed(
        "node", "station_id"
    )
    stations = get_station_nodes(edges).join(roots, "station_id", "left")
    labelled = materialize(
        stations.select(
            "station_id", F.coalesce("root", "station_id").alias("network_id")
        )
    )
    sizes = labelled.groupBy("network_id").agg(F.count("*").alias("network_size"))
    return lookup_join(labelled, sizes, ["network_id"]).select(
        "station_id", "network_id", "network_size"
    )
