"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the lowest node in its connected component.

    Roots have no row of their own. Alternating large-star and small-star steps (Kiveris et al., 2014) turn each
    component into a star. The iteration count grows with the logarithm of a component's size, not with its
    diameter, and no step collects a node's adjacency list.
    """
    src, dst = map(F.col, edges.columns)
    pairs = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    while True:
        pairs = materialize(_small_star(_large_star(pairs)))
        if _is_star_forest(pairs):
            return pairs.toDF("node", "root")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood, including itself."""
    min_neighbours = pairs.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    # Materialize the right side so that adaptive query execution can split a high-degree node's edges across tasks.
    joined = pairs.join(materialize(min_neighbours), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    joined = pairs.join(pairs.groupBy("high").agg(F.min("low").alias("lowest")), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = pairs.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "is_high"
        )
    )
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()
