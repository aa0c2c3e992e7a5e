"""Community detection for service districts: groups of stations that most trips stay within.

Uses the Louvain method (Blondel et al., 2008) with synchronous node moves. It maximises modularity, the share of
trips within districts in excess of that expected from district sizes alone, which avoids the trivial solution of
a single district.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.network.links import (
    build_station_edges,
    get_station_nodes,
    with_zero_weight_self_loops,
)
from tripmart.operators.skew import SkewedKeys, lookup_join
from tripmart.sources.scratch import materialize

MIN_GAIN = 0.002


def station_communities(
    trips: DataFrame, resolution: float = 1.0, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return one row per station with its district. A higher `resolution` gives more, smaller districts.

    `district_id` is the district's lowest station id and `district_size` is its station count.
    `departures_within` counts the station's `departures` that end in the same district. Moving nodes and merging
    districts each stop once the modularity gain falls below `min_gain`.
    """
    if not min_gain > 0:
        raise ValueError(f"min_gain must be positive, not {min_gain!r}")
    edges = build_station_edges(trips)
    forward = edges.select(
        "source", "target", F.col("trips").cast("double").alias("weight")
    )
    graph = _sum_edge_weights(
        with_zero_weight_self_loops(
            forward.union(forward.select("target", "source", "weight"))
        )
    )
    total_weight = graph.agg(F.sum("weight")).first()[0]

    assignments = get_station_nodes(edges).withColumn("node", F.col("station_id"))
    while total_weight:
        # Edges are symmetric, so source and target have the same skewed keys.
        hot_keys = SkewedKeys.of(graph, ["source"])
        districts, gain = _optimize_modularity(
            graph, hot_keys, total_weight, resolution, min_gain
        )
        assignments = _relabel(assignments, districts, "node", hot_keys)
        if gain < min_gain:
            break
        # Contract each district into a single node so that the next pass can merge whole districts.
        graph = _sum_edge_weights(
            _relabel(
                _relabel(graph, districts, "source", hot_keys),
                districts,
                "target",
                hot_keys,
            )
        )
    return _summarize_districts(materialize(assignments), edges)


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )


def _relabel(
    df: DataFrame, districts: DataFrame, column: str, hot_keys: SkewedKeys
) -> DataFrame:
    """Replace each node id in `column` with its district id."""
    labelled = hot_keys.join(
        df, districts.select(F.col("node").alias(column), "district"), [column]
    )
    return labelled.withColumn(column, F.col("district")).select(*df.columns)


def _optimize_modularity(
    graph: DataFrame,
    hot_keys: SkewedKeys,
    total_weight: float,
    resolution: float,
    min_gain: float,
) -> tuple[DataFrame, float]:
    """Run the local moving phase from singleton districts. Return the node assignments and modularity gain."""
    degrees = graph.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes, initial_modularity = _propose_moves(
        graph,
        hot_keys,
        degrees.withColumn("district", F.col("node")),
        total_weight,
        resolution,
    )
    modularity = initial_modularity
    while True:
        new_nodes, new_modularity = _propose_moves(
            graph,
            hot_keys,
            nodes.withColumn("district", F.col("wish")),
            total_weight,
            resolution,
        )
        gain = new_modularity - modularity
        if gain > 0:
            nodes, modularity = new_nodes, new_modularity
        if gain < min_gain:
            return nodes, modularity - initial_modularity


def _propose_moves(
    graph: DataFrame,
    hot_keys: SkewedKeys,
    nodes: DataFrame,
    total_weight: float,
    resolution: float,
) -> tuple[DataFrame, float]:
    """Return the nodes with their proposed district (`wish`), and the modularity of the current assignment."""
    sizes = nodes.groupBy("district").agg(
        F.sum("degree").alias("volume"), (F.count("*") == 1).alias("single")
    )
    # Field order matters: districts compare by volume, with a hash as the tie-breaker.
    current_district = F.struct(
        "volume", F.xxhash64("district").alias("lot"), "district", "single"
    ).alias("home")
    members = nodes.join(sizes, "district").select("node", "degree", current_district)
    is_self_loop = F.col("source") == F.col("target")
    district_weights = (
        hot_keys.join(
            graph,
            members.select(
                F.col("node").alias("target"), F.col("home").alias("option")
            ),
            ["target"],
        )
        .groupBy(F.col("source").alias("node"), "option")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.when(is_self_loop, 0.0).otherwise(F.col("weight"))).alias("pull"),
        )
    )
    candidates = hot_keys.join(district_weights, members, ["node"])

    degree = F.col("degree")
    volume = F.col("option.volume")
    is_current = F.col("option.district") == F.col("home.district")
    expected_share = resolution * degree / total_weight
    gain = F.col("pull") - expected_share * F.when(
        is_current, volume - degree
    ).otherwise(volume)
    # Two singletons that choose each other would just swap districts, so only the lower-degree one may move.
    would_swap = (
        F.col("home.single") & F.col("best.single") & (F.col("best") < F.col("home"))
    )
    proposals = materialize(
        candidates.groupBy("node", "degree", "home")
        .agg(
            F.max_by("option", F.struct(gain, is_current, "option")).alias("best"),
            F.sum(F.when(is_current, F.col("weight") - expected_share * volume)).alias(
                "surplus"
            ),
        )
        .withColumn(
            "wish",
            F.when(would_swap, F.col("home.district")).otherwise(
                F.col("best.district")
            ),
        )
        .select("node", "degree", "home.district", "wish", "surplus")
    )
    return proposals, proposals.agg(F.sum("surplus")).first()[0] / total_weight


def _summarize_districts(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    districts = assignments.groupBy("node").agg(
        F.min("station_id").alias("district_id"), F.count("*").alias("district_size")
    )
    is_internal = F.col("from_node") == F.col("to_node")
    outgoing_edges = lookup_join(
        edges, assignments.toDF("source", "from_node"), ["source"]
    )
    departures = (
        lookup_join(outgoing_edges, assignments.toDF("target", "to_node"), ["target"])
        .groupBy(F.col("source").alias("station_id"))
        .agg(
            F.sum("trips").alias("departures"),
            F.sum(F.when(is_internal, F.col("trips"))).alias("departures_within"),
        )
    )
    summary = (
        lookup_join(assignments, districts, ["node"])
        .join(departures, "station_id", "left")
        .fillna(0)
    )
    return summary.select(
        "station_id", "district_id", "district_size", "departures", "departures_within"
    )
