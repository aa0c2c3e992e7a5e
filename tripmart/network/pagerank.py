"""Trip-weighted PageRank on the station graph."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.network.links import (
    build_station_edges,
    get_station_nodes,
    with_zero_weight_self_loops,
)
from tripmart.operators.skew import SkewedKeys
from tripmart.sources.scratch import materialize

DAMPING = 0.85
TOLERANCE = 0.001
STEPS_PER_JOB = 6
# Regularization that keeps the extrapolation's linear system solvable when the deltas are nearly collinear.
_RIDGE = 1e-14


def station_rank(
    trips: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each station's trip-weighted PageRank `score`, with a relative error of at most `tolerance`.

    Dangling nodes (stations without departures) distribute their score uniformly, as teleportation does. Both only
    scale the solution, so it is enough to solve `mass = 1 + damping * inflow` and normalize at the end.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the damping must be from 0 up to 1, and the tolerance positive"
        )
    routes = build_station_edges(trips)
    if routes.isEmpty():
        return get_station_nodes(routes).withColumn("score", F.lit(0.0))
    departures = routes.groupBy("source").agg(F.sum("trips").alias("departures"))
    weight = (damping * F.col("trips") / F.col("departures")).alias("weight")
    hot_keys = SkewedKeys.of(routes, ["source"])
    edges = materialize(
        with_zero_weight_self_loops(
            hot_keys.join(routes, departures, ["source"]).select(
                "source", "target", weight
            )
        )
    )

    # If an iteration changes no mass by more than c, every mass, and so their total, has a relative error of at most c.
    convergence_threshold = tolerance / (2 + tolerance)
    masses = get_station_nodes(edges).withColumn("mass_0", F.lit(1 / (1 - damping)))
    while True:
        for _ in range(STEPS_PER_JOB):
            masses = _power_iteration_step(masses, edges, hot_keys)
        masses, max_delta, total_mass = _extrapolate(materialize(masses))
        if max_delta <= convergence_threshold:
            return masses.select(
                "station_id", (F.col("mass_0") / total_mass).alias("score")
            )


def _power_iteration_step(
    masses: DataFrame, edges: DataFrame, hot_keys: SkewedKeys
) -> DataFrame:
    """Run one power iteration, appending the result as the next `mass_N` column."""
    mass_columns = masses.columns[1:]
    contributions = hot_keys.join(
        edges, masses.withColumnRenamed("station_id", "source"), ["source"]
    )
    is_self_loop = F.col("source") == F.col("target")
    return contributions.groupBy(F.col("target").alias("station_id")).agg(
        *(
            F.max(F.when(is_self_loop, F.col(name))).alias(name)
            for name in mass_columns
        ),
        (1 + F.sum(F.col("weight") * F.col(mass_columns[-1]))).alias(
            f"mass_{len(mass_columns)}"
        ),
    )


def _extrapolate(masses: DataFrame) -> tuple[DataFrame, float, float]:
    """Extrapolate from recent iterates. Return the new masses, their maximum absolute delta and their total.

    Bikes rarely leave their district, so plain power iteration converges slowly. Reduced rank extrapolation takes
    the combination of iterates that minimises the residual, and needs about a third as many iterations. It is used
    only when it improves on the last iterate, so convergence is still guaranteed.
    """
    iterates = [F.col(name) for name in masses.columns[1:]]
    deltas = [after - before for before, after in pairwise(iterates)]
    dot_products = F.array(
        *(F.sum(left * right) for left in deltas for right in deltas)
    )
    gram = np.reshape(masses.agg(dot_products).first()[0], (len(deltas), len(deltas)))
    ridge = (_RIDGE * gram.trace() or 1) * np.eye(len(deltas))
    weights = np.linalg.solve(gram + ridge, np.ones(len(deltas)))

    def compute_stats(mass: Column, delta: Column) -> Column:
        abs_delta = F.abs(delta)
        return F.struct(
            F.sum(abs_delta).alias("moved"),
            F.max(abs_delta).alias("largest"),
            F.sum(mass).alias("total"),
        )

    extrapolated_mass = _weighted_average(iterates[1:], weights)
    plain, extrapolated = masses.agg(
        compute_stats(iterates[-1], deltas[-1]),
        compute_stats(extrapolated_mass, _weighted_average(deltas, weights)),
    ).first()
    mass, stats = (
        (extrapolated_mass, extrapolated)
        if extrapolated.moved < plain.moved
        else (iterates[-1], plain)
    )
    return masses.select("station_id", mass.alias("mass_0")), stats.largest, stats.total


def _weighted_average(columns: Sequence[Column], weights: np.ndarray) -> Column:
    return sum(
        column * float(weight)
        for column, weight in zip(columns, weights / weights.sum())
    )
