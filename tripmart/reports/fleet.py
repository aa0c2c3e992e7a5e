"""Fleet reports based on the order and overlap of the bikes' trips.

A bike's rides are normally sorted in a single task. The rides of a skewed bike id, such as a placeholder that
appears on a large share of all trips, are split across tasks instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tripmart.functions.cleaning import parse_station_id
from tripmart.functions.clock import (
    MICROS_PER_SECOND,
    epoch_minute,
    minute_start,
    utc_day,
)
from tripmart.functions.rows import ascending, sort_key_struct
from tripmart.operators.ranking import top_per_group
from tripmart.operators.running import preceding_rows_window, max_before
from tripmart.operators.skew import lookup_join, transform_with_skew_handling
from tripmart.sources.scratch import materialize

BIKE_KEYS = ["bikeid"]


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations per station pair, where a bike ends a trip at one station and starts its next at another."""
    sort_columns = ("start_time", "start_station_id", "end_station")
    rides = (
        trips.dropna(subset=[*BIKE_KEYS, "start_time"])
        .withColumn("end_station", parse_station_id(F.col("end_station_id")))
        .select(*BIKE_KEYS, *sort_columns)
    )

    def transform_regular_keys(df: DataFrame) -> DataFrame:
        return _deduplicate_with_lookback(
            df,
            sort_columns,
            F.lag("end_station").over(_bike_window(sort_columns)).alias("left_at"),
        )

    def transform_skewed_keys(df: DataFrame) -> DataFrame:
        # The max sort key among a bike's earlier rides is its previous ride, so this is equivalent to a lag.
        with_previous = max_before(
            df.distinct(),
            BIKE_KEYS,
            ascending(*sort_columns),
            sort_key_struct(*sort_columns),
            "previous",
        )
        return with_previous.select(
            *df.columns, F.col("previous.end_station").alias("left_at")
        )

    previous_end_station = F.col("left_at")
    start_station = F.col("start_station_id")
    return (
        transform_with_skew_handling(
            rides, BIKE_KEYS, transform_regular_keys, transform_skewed_keys
        )
        .filter(previous_end_station != start_station)
        .groupBy(
            previous_end_station.alias("from_station_id"),
            start_station.alias("to_station_id"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct(*BIKE_KEYS).alias("bike_count"),
        )
    )


def bike_usage(trips: DataFrame) -> DataFrame:
    """Return each bike's time in use and longest idle period, without double-counting overlapping rides."""
    sort_columns = ("start", "end")
    valid_trips = _filter_completed_trips(trips).dropna(subset=BIKE_KEYS)
    rides = valid_trips.select(
        *BIKE_KEYS,
        F.unix_micros("start_time").alias("start"),
        F.unix_micros("end_time").alias("end"),
    )

    def transform_regular_keys(df: DataFrame) -> DataFrame:
        return _deduplicate_with_lookback(
            df,
            sort_columns,
            F.max("end")
            .over(preceding_rows_window(BIKE_KEYS, ascending(*sort_columns)))
            .alias("busy_until"),
        )

    def transform_skewed_keys(df: DataFrame) -> DataFrame:
        return max_before(
            df.distinct(),
            BIKE_KEYS,
            ascending(*sort_columns),
            F.col("end"),
            "busy_until",
        )

    non_overlapping_micros = F.greatest(
        F.col("end") - F.greatest("start", "busy_until"), F.lit(0)
    )
    idle_micros = F.greatest(F.col("start") - F.col("busy_until"), F.lit(0))
    return (
        transform_with_skew_handling(
            rides, BIKE_KEYS, transform_regular_keys, transform_skewed_keys
        )
        .groupBy(*BIKE_KEYS)
        .agg(
            F.count("*").alias("ride_count"),
            (F.sum(non_overlapping_micros) / MICROS_PER_SECOND).alias("busy_seconds"),
            (F.max(idle_micros) / MICROS_PER_SECOND).alias("longest_idle_seconds"),
        )
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent rides and the time it was first reached.

    Concurrency is a running total of starts minus ends over the full history, computed without a global sort.
    Per-minute counts identify the few minutes that could contain a day's peak, and only their events are evaluated.
    """
    rides = _filter_completed_trips(trips).select("trip_id", "start_time", "end_time")
    candidate_minutes = materialize(
        _find_candidate_peak_minutes(_to_start_end_events(rides.distinct()))
    )
    net_changes = (
        lookup_join(_to_start_end_events(rides), candidate_minutes, ["minute"])
        .distinct()
        .groupBy("minute", "opening", "at")
        .agg(F.sum("step").alias("net"), (F.max("step") > 0).alias("has_start"))
    )
    # Partition by second to spread a busy minute across tasks, then combine only the per-second peaks.
    changes_with_second = net_changes.withColumn("second", F.unix_seconds("at"))
    peak_sort_key = F.when(
        F.col("has_start"),
        F.struct("rise", (-F.unix_micros("at")).alias("earliness"), "at"),
    )
    peaks_by_second = (
        changes_with_second.withColumn(
            "rise", _preceding_net_sum(["second"], "at") + F.col("net")
        )
        .groupBy("second", "minute", "opening")
        .agg(F.sum("net").alias("net"), F.max(peak_sort_key).alias("peak"))
    )
    candidate_peaks = (
        peaks_by_second.withColumn(
            "peak_rides",
            F.col("opening")
            + _preceding_net_sum(["minute"], "second")
            + F.col("peak.rise"),
        )
        .filter(F.isnotnull("peak"))
        .select(
            utc_day("peak.at").alias("date"),
            "peak_rides",
            F.col("peak.at").alias("peak_time"),
        )
    )
    return top_per_group(
        candidate_peaks, ["date"], [F.desc("peak_rides"), F.asc("peak_time")], 1
    ).drop("place")


def _bike_window(sort_columns: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*BIKE_KEYS).orderBy(*ascending(*sort_columns))


def _deduplicate_with_lookback(
    rides: DataFrame, sort_columns: Sequence[str], lookback_column: Column
) -> DataFrame:
    """Deduplicate rides and add a window column over each bike's earlier rides, using a single sort."""
    is_first = F.row_number().over(_bike_window(sort_columns)) == F.rank().over(
        _bike_window(sort_columns)
    )
    return (
        rides.select("*", lookback_column, is_first.alias("_is_first"))
        .filter("_is_first")
        .drop("_is_first")
    )


def _to_start_end_events(rides: DataFrame) -> DataFrame:
    """Expand each ride into a start event (`step` 1) and an end event (`step` -1), with time `at` and `minute`."""
    event_columns = F.stack(
        F.lit(2), "start_time", F.lit(1), "end_time", F.lit(-1)
    ).alias("at", "step")
    return rides.select("*", event_columns).withColumn("minute", epoch_minute("at"))


def _find_candidate_peak_minutes(events: DataFrame) -> DataFrame:
    """Return the minutes that could contain their day's peak, with the concurrency at their start as `opening`."""
    minute_totals = (
        events.groupBy("minute")
        .agg(F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("starts"))
        .withColumn("date", utc_day(minute_start(F.col("minute"))))
        .withColumn("rise", _preceding_net_sum(["date"], "minute"))
    )
    # Concurrency only falls after a minute's last start, so its end-of-minute value is a lower bound on the peak.
    has_starts = F.col("starts") > 0
    net_since_midnight = F.col("rise")
    peak_lower_bound = F.max(
        F.when(has_starts, net_since_midnight + F.col("net"))
    ).over(Window.partitionBy("date"))
    candidate = F.when(
        has_starts & (net_since_midnight + F.col("starts") >= peak_lower_bound),
        F.struct("minute", "rise"),
    )
    # Each collected list holds at most 1,440 minutes, and the unpartitioned window has only one row per day.
    daily_totals = (
        minute_totals.withColumn("contender", candidate)
        .groupBy("date")
        .agg(F.sum("net").alias("net"), F.collect_list("contender").alias("contenders"))
        .withColumn("at_midnight", _preceding_net_sum([], "date"))
    )
    candidate_minutes = daily_totals.select("at_midnight", F.inline("contenders"))
    return candidate_minutes.select(
        "minute", (F.col("at_midnight") + net_since_midnight).alias("opening")
    )


def _preceding_net_sum(partition_columns: Sequence[str], sort_column: str) -> Column:
    return F.zeroifnull(
        F.sum("net").over(preceding_rows_window(partition_columns, [sort_column]))
    )


def _filter_completed_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("end_time") > F.col("start_time"))
