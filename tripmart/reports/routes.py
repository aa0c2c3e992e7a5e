"""Trip duration reports per route, using exact quantiles that are robust to outliers from unreturned bikes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.quantiles import exact_quantiles
from tripmart.operators.skew import lookup_join
from tripmart.schema import ROUTE
from tripmart.sources.scratch import materialize

# Tukey's "far out" fence lies this many interquartile ranges above the third quartile.
IQR_MULTIPLIER = 3


def route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Return the median, 90th percentile and mean duration per route."""
    quantiles = {"p50_minutes": Fraction(1, 2), "p90_minutes": Fraction(9, 10)}
    route_stats = exact_quantiles(
        _filter_trips_with_route_and_duration(trips),
        ROUTE,
        "duration_minutes",
        quantiles,
    )
    return route_stats.withColumnRenamed("mean", "mean_minutes")


def duration_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose duration exceeds their route's upper Tukey fence, along with that threshold."""
    valid_trips = _filter_trips_with_route_and_duration(trips).select(
        "trip_id", "start_time", *ROUTE, "duration_minutes"
    )
    quantiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4), "longest": Fraction(1)}
    # Use decimals because extreme durations can make the fence overflow a 64-bit integer.
    q1 = F.col("q1").cast("decimal(20, 0)")
    q3 = F.col("q3").cast("decimal(20, 0)")
    upper_fence = q3 + IQR_MULTIPLIER * (q3 - q1)
    routes_with_outliers = (
        exact_quantiles(valid_trips, ROUTE, "duration_minutes", quantiles)
        .filter(F.col("longest") > upper_fence)
        .select(*ROUTE, upper_fence.cast("bigint").alias("fence_minutes"))
    )
    joined = lookup_join(valid_trips, materialize(routes_with_outliers), ROUTE)
    return joined.filter(F.col("duration_minutes") > F.col("fence_minutes")).select(
        *valid_trips.columns, "fence_minutes"
    )


def _filter_trips_with_route_and_duration(trips: DataFrame) -> DataFrame:
    return trips.dropna(subset=[*ROUTE, "duration_minutes"])
