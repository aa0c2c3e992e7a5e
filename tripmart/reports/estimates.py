"""Approximate reports from bounded-size sketches and samples, for when the exact reports are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import utc_day
from tripmart.operators.capping import DEFAULT_ROW_CAP
from tripmart.operators.sampling import sample_per_group
from tripmart.schema import ROUTE
from tripmart.sources.lake import Lake
from tripmart.sources.scratch import materialize

# 2^15 registers: 32 KB per day, and a standard error below 0.6%.
SKETCH_PRECISION = 15
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# A route is frequent if it accounts for at least 1 / FREQUENT_ONE_IN of the trips.
FREQUENT_ONE_IN = 10_000
COUNTERS_PER_FREQUENT_ROUTE = 16


def store_trip_sketches(trips: DataFrame, root: str) -> None:
    """Write a HyperLogLog sketch of the trip ids for each day in `trips`. Other days are left unchanged."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("trip_id"), SKETCH_PRECISION)
    trips_by_day = _with_start_date(trips.filter(F.isnotnull("trip_id"))).groupBy(
        "date"
    )
    Lake.by_day(trips.sparkSession, root).replace_days(
        trips_by_day.agg(F.count("*").alias("rows"), sketch.alias("sketch"))
    )


def estimate_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct trips per day, per month and overall, using only the stored sketches."""

    def rollup_level(name: str, period_start: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), period_start.alias("period_start"))

    levels = F.array(
        rollup_level("day", F.col("date")),
        rollup_level("month", F.trunc("date", "month")),
        rollup_level("all", F.lit(None).cast("date")),
    )
    sketches = Lake.by_day(spark, root).read("rows bigint, sketch binary, date date")
    return (
        sketches.select("rows", "sketch", F.inline(levels))
        .groupBy("level", "period_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_trip_count"),
        )
    )


def approx_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate each day's p50, p90 and p99 duration, using one mergeable sketch per task and day."""
    probabilities = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    quantiles = F.percentile_approx(
        "duration_minutes", list(probabilities.values()), QUANTILE_ACCURACY
    )
    trips_by_day = _with_start_date(
        trips.filter(F.isnotnull("duration_minutes"))
    ).groupBy("date")
    return trips_by_day.agg(
        F.count("*").alias("row_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )


def approx_frequent_routes(
    trips: DataFrame, one_in: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Find the routes with at least 1 / `one_in` of the trips (heavy hitters), without counting every route.

    The first pass counts trips in a fixed number of hash buckets. A frequent route's bucket always reaches the
    threshold, and at most `one_in` buckets can, so those are broadcast. The second pass counts only the routes in
    those buckets. There are no false negatives, and the counts are exact.
    """
    hash_bucket = F.pmod(F.xxhash64(*ROUTE), COUNTERS_PER_FREQUENT_ROUTE * one_in)
    rides = trips.select(*ROUTE).dropna().withColumn("counter", hash_bucket)
    bucket_counts = materialize(rides.groupBy("counter").count())
    total = bucket_counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
    is_frequent = F.col("count") * one_in >= total
    candidates = rides.join(
        F.broadcast(bucket_counts.filter(is_frequent)), "counter", "semi"
    )
    return (
        candidates.groupBy(*ROUTE)
        .count()
        .filter(is_frequent)
        .select(
            *ROUTE,
            F.col("count").alias("approx_route_count"),
            F.lit(total).cast("bigint").alias("total_rows"),
        )
    )


def sample_trips_per_day(
    trips: DataFrame, size: int = DEFAULT_ROW_CAP, seed: int = 0
) -> DataFrame:
    """Sample `size` trips per day as an unbiased alternative to the row cap, with daily row counts for weighting."""
    dated_trips = _with_start_date(trips)
    daily_counts = dated_trips.groupBy("date").agg(F.count("*").alias("day_rows"))
    return (
        sample_per_group(dated_trips, ["date"], size, seed)
        .join(daily_counts, "date")
        .select(*dated_trips.columns, "day_rows")
    )


def _with_start_date(trips: DataFrame) -> DataFrame:
    return trips.filter(F.isnotnull("start_time")).withColumn(
        "date", utc_day("start_time")
    )
