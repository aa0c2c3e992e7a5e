"""Seasonal demand baseline: expected hourly trip starts per station on weekdays and weekends."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    HOURS_PER_DAY,
    add_hours,
    day_start,
    is_weekend,
    utc_day,
    utc_hour,
)
from tripmart.schema import STATION
from tripmart.sources.scratch import materialize

# Shrinkage strength: the start count at which a station's hourly profile and the network's have equal weight.
PRIOR_STARTS = 30
# A station is treated as closed outside its active period if the probability of no starts there is below this.
CLOSURE_PROBABILITY_THRESHOLD = 1e-9
DECIMALS = 6

_TIME_SLOT_KEYS = [STATION, "weekend", "hour"]


def count_hourly_starts(trips: DataFrame) -> DataFrame:
    """Count and materialize `starts` per station, date and hour. This is the only step that scans the trips."""
    return materialize(
        trips.dropna(subset=[STATION, "start_time"])
        .groupBy(
            STATION,
            utc_day("start_time").alias("date"),
            utc_hour("start_time").alias("hour"),
        )
        .agg(F.count("*").alias("starts"))
    )


def fit_seasonal_baseline(
    starts: DataFrame, half_life_days: float | None = None, all_still_open: bool = False
) -> DataFrame:
    """Estimate the `expected` hourly starts per station for a typical weekday and weekend day.

    A typical day has the median number of starts. Busier days are scaled down to the median, so a spike such as
    a festival gets no extra weight, while days with missing data get less. Low-volume stations are shrunk towards
    the network's hourly profile. All days are used. With `half_life_days`, weights decay exponentially with age.

    Days before a station opened don't affect its baseline, nor do days after it closed unless `all_still_open`.
    """
    # The broadcasts are bounded regardless of trip count: one weight row per day, and 48 network profile rows.
    slot_stats = materialize(
        starts.join(F.broadcast(_compute_day_weights(starts, half_life_days)), "date")
        .groupBy(_TIME_SLOT_KEYS)
        .agg(
            F.sum(F.col("starts") * F.col("scale") * F.col("share")).alias("usual"),
            F.sum("starts").alias("seen"),
            F.min(F.col("share_so_far") - F.col("share")).alias("opened"),
            F.max("share_so_far").alias("closed"),
        )
    )
    network_totals = slot_stats.groupBy("weekend", "hour").agg(
        F.sum("usual").alias("usual")
    )
    hour_share = F.col("usual") / F.sum("usual").over(Window.partitionBy("weekend"))
    network_profile = F.broadcast(
        network_totals.select("weekend", "hour", hour_share.alias("shape"))
    )

    start_count = F.sum("seen")
    active_share = (F.lit(1) if all_still_open else F.max("closed")) - F.min("opened")
    stations = slot_stats.groupBy(STATION, "weekend").agg(
        F.sum("usual").alias("per_day"),
        (start_count / (start_count + PRIOR_STARTS)).alias("trust"),
        # A low-volume station's starts may all fall within a short period by chance.
        F.when(active_share**start_count < CLOSURE_PROBABILITY_THRESHOLD, active_share)
        .otherwise(1)
        .alias("in_service"),
    )
    smoothed = F.col("trust") * F.zeroifnull("usual") + (1 - F.col("trust")) * F.col(
        "per_day"
    ) * F.col("shape")
    expected = (smoothed / F.col("in_service")).alias("expected")
    return (
        stations.join(network_profile, "weekend")
        .join(slot_stats, _TIME_SLOT_KEYS, "left")
        .select(*_TIME_SLOT_KEYS, expected)
    )


def compare_with_baseline(
    date_ranges: DataFrame, starts: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Return actual and expected hourly starts over each station's date ranges, `first` to `last` inclusive."""
    days = F.explode(F.sequence(F.unix_date("first"), F.unix_date("last"))).alias("day")
    hours = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(HOURS_PER_DAY - 1))
    ).alias("hour")
    return (
        date_ranges.select(STATION, days)
        .select(STATION, F.date_from_unix_date("day").alias("date"), hours)
        .join(starts, [STATION, "date", "hour"], "left")
        .withColumn("weekend", is_weekend("date"))
        .join(baseline, _TIME_SLOT_KEYS, "left")
        .select(
            STATION,
            add_hours(day_start("date"), F.col("hour")).alias("hour_start"),
            F.zeroifnull("starts").alias("actual_starts"),
            F.round(F.zeroifnull("expected"), DECIMALS).alias("expected_starts"),
        )
    )


def _compute_day_weights(starts: DataFrame, half_life_days: float | None) -> DataFrame:
    """Compute each day's `scale` to the median and normalized weight (`share`), separately for weekdays and weekends."""
    days = (
        starts.groupBy("date")
        .agg(F.sum("starts").alias("total"))
        .withColumn("weekend", is_weekend("date"))
    )
    by_day_type = Window.partitionBy("weekend")
    age = F.datediff(F.max("date").over(by_day_type), "date")
    weight = F.least("total", "typical") * F.pow(
        0.5, F.col("age") / (half_life_days or math.inf)
    )
    return (
        days.withColumns({"typical": F.median("total").over(by_day_type), "age": age})
        .withColumns(
            {
                "scale": F.col("typical") / F.col("total"),
                "share": weight / F.sum(weight).over(by_day_type),
            }
        )
        .withColumn("share_so_far", F.sum("share").over(by_day_type.orderBy("date")))
        .select("date", "weekend", "scale", "share", "share_so_far")
    )
