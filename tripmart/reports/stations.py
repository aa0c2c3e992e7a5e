"""Station reports.

Trips are pre-aggregated before windowing, so a station's window partition has one row per hour, per day or per timestamp
within a minute, regardless of trip volume. Raw events are sorted only for station-days known not to be skewed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.cleaning import parse_station_id
from tripmart.functions.clock import (
    epoch_minute,
    hour_start,
    minute_start,
    utc_day,
    utc_hour,
)
from tripmart.functions.rows import ascending
from tripmart.operators.ranking import mode_per_group, top_per_group
from tripmart.operators.skew import transform_with_skew_handling
from tripmart.reports.standard import TOP_STATIONS
from tripmart.schema import STATION

MOVES_PER_TASK = 1_000_000


def top_stations_per_day(trips: DataFrame, count: int = TOP_STATIONS) -> DataFrame:
    """Return the busiest start stations per day, with their rank and share of the day's trips."""
    station_counts = (
        trips.filter(F.isnotnull("start_time"))
        .groupBy(utc_day("start_time").alias("date"), STATION)
        .agg(F.count("*").alias("trip_count"))
    )
    day_totals = station_counts.groupBy("date").agg(
        F.sum("trip_count").alias("day_rows")
    )
    top_stations = top_per_group(
        station_counts, ["date"], [F.desc("trip_count"), *ascending(STATION)], count
    )
    day_share = (F.col("trip_count") / F.col("day_rows")).alias("day_share")
    return top_stations.join(day_totals, "date").select(
        "date", "place", STATION, "trip_count", day_share
    )


def station_scorecard(trips: DataFrame) -> DataFrame:
    """Return trip volume, mean duration, peak hour and most frequent destination per start station."""
    departures = trips.filter(F.isnotnull(STATION))
    station_stats = departures.groupBy(STATION).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("trip_id").alias("trip_count"),
        F.avg("duration_minutes").alias("average_duration_minutes"),
    )
    # Stack each trip into an hour row and a destination row so both modes share one count aggregation.
    stacked = F.stack(
        F.lit(2), utc_hour("start_time"), F.lit(None), F.lit(None), "end_station_id"
    )
    mode_cols = ("peak_hour", "top_end_station_id")
    counts = (
        departures.select(STATION, stacked.alias(*mode_cols))
        .groupBy(STATION, *mode_cols)
        .count()
    )
    mode_exprs = (
        F.min_by(col, F.when(F.isnotnull(col), F.struct(-F.col("count"), col)))
        for col in mode_cols
    )
    return station_stats.join(
        counts.groupBy(STATION).agg(*mode_exprs).toDF(STATION, *mode_cols), STATION
    )


def station_name_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names; `valid_to` is null for the current version.

    Each day uses the station's most frequent name, so an occasional misspelling doesn't create a new version.
    """
    station_names = trips.dropna(subset=[STATION, "start_time"]).select(
        STATION,
        utc_day("start_time").alias("valid_from"),
        F.col("start_station_name").alias("station_name"),
    )
    station_window = Window.partitionBy(STATION).orderBy("valid_from")
    return (
        mode_per_group(station_names, [STATION, "valid_from"], "station_name")
        .withColumn("name_before", F.lag("station_name").over(station_window))
        .filter(~F.col("station_name").eqNullSafe(F.col("name_before")))
        .select(
            STATION,
            "valid_from",
            F.lead("valid_from").over(station_window).alias("valid_to"),
            "station_name",
        )
    )


def station_hourly_flow(trips: DataFrame) -> DataFrame:
    """Return departures, arrivals and running balance per station and hour to show bike surpluses and shortages."""
    running_window = (
        Window.partitionBy("station_id")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _to_station_events(trips)
        .groupBy("station_id", hour_start("at").alias("hour_start"))
        .agg(
            F.count_if(~F.col("arrival")).alias("departures"),
            F.count_if("arrival").alias("arrivals"),
        )
        .withColumn(
            "running_balance",
            F.sum(F.col("arrivals") - F.col("departures")).over(running_window),
        )
    )


def station_stock_needs(trips: DataFrame) -> DataFrame:
    """Return the bikes and docks each station needs per day to operate without rebalancing.

    `bikes_needed` is the inventory required at midnight, and `docks_needed` is that inventory plus the peak surplus.
    Both use the running balance after each arrival or departure; events with the same timestamp are netted.
    `net_gain` is the day's arrivals minus its departures.

    Sort parallelism scales with the event count. Skewed station-days avoid a full sort: the minimum and maximum
    balance are computed per minute, then combined into daily values.
    """
    # Spark would size partitions by compressed bytes, which are few per event, and cap them at the shuffle partition count.
    num_partitions = max(
        math.ceil(2 * trips.count() / MOVES_PER_TASK),
        trips.sparkSession.sparkContext.defaultParallelism,
    )

    def aggregate_balances(
        df: DataFrame,
        period_col: str,
        order_col: str,
        min_col: str = "net_gain",
        max_col: str = "net_gain",
    ) -> DataFrame:
        keys = ["station_id", period_col]
        # The default RANGE frame includes ties, so events with the same timestamp share one balance.
        closing_balance = F.sum("net_gain").over(
            Window.partitionBy(*keys).orderBy(order_col)
        )
        balances = df.repartition(num_partitions, *keys).withColumn(
            "opening", closing_balance - F.col("net_gain")
        )
        return balances.groupBy(*keys).agg(
            F.min(F.col("opening") + F.col(min_col)).alias("lowest"),
            F.max(F.col("opening") + F.col(max_col)).alias("highest"),
            F.sum("net_gain").alias("net_gain"),
        )

    def aggregate_directly(events: DataFrame) -> DataFrame:
        return aggregate_balances(events, "date", "at")

    def aggregate_in_stages(events: DataFrame) -> DataFrame:
        per_timestamp = events.groupBy("station_id", "at").agg(
            F.sum("net_gain").alias("net_gain")
        )
        per_minute = aggregate_balances(
            per_timestamp.withColumn("minute", epoch_minute("at")), "minute", "at"
        )
        with_date = per_minute.withColumn(
            "date", utc_day(minute_start(F.col("minute")))
        )
        return aggregate_balances(with_date, "date", "minute", "lowest", "highest")

    delta = F.when(F.col("arrival"), 1).otherwise(-1)
    deltas = _to_station_events(trips).select(
        "station_id", utc_day("at").alias("date"), "at", delta.alias("net_gain")
    )
    daily_stats = transform_with_skew_handling(
        deltas, ["station_id", "date"], aggregate_directly, aggregate_in_stages
    )
    shortage = F.greatest(-F.col("lowest"), F.lit(0))
    surplus = F.greatest("highest", F.lit(0))
    return daily_stats.select(
        "station_id",
        "date",
        shortage.alias("bikes_needed"),
        (shortage + surplus).alias("docks_needed"),
        "net_gain",
    )


def _to_station_events(trips: DataFrame) -> DataFrame:
    """Explode trips into departure and arrival events, dropping those with a null station id or timestamp."""

    def build_event(station: Column, time_col: str, is_arrival: bool) -> Column:
        return F.struct(
            station.alias("station_id"),
            F.col(time_col).alias("at"),
            F.lit(is_arrival).alias("arrival"),
        )

    departure = build_event(F.col(STATION), "start_time", is_arrival=False)
    arrival = build_event(
        parse_station_id(F.col("end_station_id")), "end_time", is_arrival=True
    )
    return trips.select(F.inline(F.array(departure, arrival))).dropna()
