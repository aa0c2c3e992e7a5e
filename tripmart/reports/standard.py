"""The nine standard reports, plus related queries that are easily confused with them.

Volume-over-time reports count distinct trip ids, so loading a day twice doesn't affect them. Station, route
and hourly mean reports count rows. Null grouping keys, including null start times, form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import hour_start, utc_day, utc_hour, utc_month
from tripmart.functions.rows import ascending
from tripmart.operators.ranking import top_n, top_per_group
from tripmart.schema import ROUTE

TOP_STATIONS = 5


def daily_trip_count(trips: DataFrame) -> DataFrame:
    """Report 1: count distinct trips per day."""
    return _count_distinct_trips(trips, _start_date(), "daily_total_count_trip")


def daily_avg_duration(trips: DataFrame) -> DataFrame:
    """Report 2: return the mean recorded duration per day."""
    return trips.groupBy(_start_date()).agg(
        F.avg("duration_minutes").alias("daily_average_duration_minutes")
    )


def top_start_stations(trips: DataFrame, count: int = TOP_STATIONS) -> DataFrame:
    """Report 3: return the top start stations by trip count."""
    station_counts = trips.groupBy("start_station_id").agg(
        F.count("*").alias("trip_count")
    )
    return top_n(station_counts, F.desc("trip_count"), ["start_station_id"], count)


def daily_avg_hourly_trips(trips: DataFrame) -> DataFrame:
    """Report 4: return the mean hourly trip count per day, excluding hours with no trips."""
    by_day = _count_rows_per_hour(trips).groupBy(utc_day("hour_start").alias("date"))
    return by_day.agg(F.avg("count").alias("daily_hourly_average_trip"))


def most_common_route(trips: DataFrame) -> DataFrame:
    """Report 5: return the most frequent route. Routes are directed and may start and end at the same station."""
    return top_n(count_rows_per_route(trips), F.desc("total_trip_route_count"), ROUTE)


def monthly_trip_count(trips: DataFrame) -> DataFrame:
    """Report 6: count distinct trips per month."""
    return _count_distinct_trips(
        trips, utc_month("start_time").alias("month_id"), "monthly_total_count_trip"
    )


def longest_avg_duration_station(trips: DataFrame) -> DataFrame:
    """Report 7: return the end station with the highest mean trip duration."""
    avg_durations = trips.groupBy("end_station_id").agg(
        F.avg("duration_minutes").alias("average_duration_minutes")
    )
    return top_n(
        avg_durations, F.desc_nulls_last("average_duration_minutes"), ["end_station_id"]
    )


def busiest_hour_per_day(trips: DataFrame) -> DataFrame:
    """Report 8: return the start hour with the most distinct trips for each day."""
    hourly_counts = _count_distinct_trips(
        trips, hour_start("start_time").alias("hour_start"), "hourly_total_trip"
    )
    with_date = hourly_counts.select(utc_day("hour_start").alias("date"), "*")
    return top_per_group(
        with_date, ["date"], [F.desc("hourly_total_trip"), F.asc("hour_start")], 1
    ).drop("place")


def quietest_day(trips: DataFrame) -> DataFrame:
    """Report 9: return the day with the fewest distinct trips, excluding days with no trips."""
    return top_n(
        _count_distinct_trips(trips, _start_date(), "daily_total_trip"),
        F.asc("daily_total_trip"),
        ["date"],
    )


def busiest_day(trips: DataFrame) -> DataFrame:
    """Return the day with the most distinct trips."""
    return top_n(
        _count_distinct_trips(trips, _start_date(), "daily_total_trip"),
        F.desc("daily_total_trip"),
        ["date"],
    )


def avg_trips_by_hour_of_day(trips: DataFrame) -> DataFrame:
    """Return the mean trip count for each hour of the day, excluding days with no trips in that hour."""
    by_hour = _count_rows_per_hour(trips).groupBy(utc_hour("hour_start").alias("hour"))
    return by_hour.agg(F.avg("count").alias("average_trip_count"))


def busiest_hour_of_day(trips: DataFrame) -> DataFrame:
    """Return the hour of the day with the most distinct trips across all days."""
    hourly_counts = _count_distinct_trips(
        trips, utc_hour("start_time").alias("hour"), "hourly_total_trip"
    )
    return top_n(hourly_counts, F.desc("hourly_total_trip"), ["hour"])


def route_counts(trips: DataFrame) -> DataFrame:
    """Count trips per route, sorted by descending count."""
    return count_rows_per_route(trips).orderBy(
        F.desc("total_trip_route_count"), *ascending(*ROUTE)
    )


def count_rows_per_route(trips: DataFrame) -> DataFrame:
    """Count trips per route without sorting. Also supports streaming DataFrames."""
    return trips.groupBy(*ROUTE).agg(F.count("*").alias("total_trip_route_count"))


def _start_date() -> Column:
    return utc_day("start_time").alias("date")


def _count_distinct_trips(
    trips: DataFrame, period: Column, output_col: str
) -> DataFrame:
    # Spark first groups by period and trip id, which distributes a skewed period across all tasks.
    return trips.groupBy(period).agg(F.count_distinct("trip_id").alias(output_col))


def _count_rows_per_hour(trips: DataFrame) -> DataFrame:
    return trips.groupBy(hour_start("start_time").alias("hour_start")).count()
