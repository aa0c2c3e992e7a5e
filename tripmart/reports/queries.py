"""Named report queries over a data directory, with reference SQL that defines their expected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.reports import (
    estimates,
    fleet,
    periods,
    riders,
    routes,
    standard,
    stations,
)
from tripmart.sources.scratch import new_scratch_path
from tripmart.sources.tables import read_trips
from tripmart.sql_fragments import NUMERIC_END_STATION_ID


def daily_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trips per day."""
    return standard.daily_trip_count(read_trips(spark, data_dir))


DAILY_TRIP_COUNT_SQL = """
    SELECT start_time::DATE AS date, count(DISTINCT trip_id) AS daily_total_count_trip FROM trips GROUP BY 1
"""


def daily_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration per day."""
    return standard.daily_avg_duration(read_trips(spark, data_dir))


DAILY_AVG_DURATION_SQL = """
    SELECT start_time::DATE AS date, avg(duration_minutes) AS daily_average_duration_minutes
    FROM trips GROUP BY 1
"""


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five start stations by trip count."""
    return standard.top_start_stations(read_trips(spark, data_dir))


TOP_START_STATIONS_SQL = """
    SELECT start_station_id, count(*) AS trip_count FROM trips GROUP BY ALL
    ORDER BY trip_count DESC, start_station_id LIMIT 5
"""


def daily_avg_hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip count per active hour for each day."""
    return standard.daily_avg_hourly_trips(read_trips(spark, data_dir))


DAILY_AVG_HOURLY_TRIPS_SQL = """
    SELECT start_time::DATE AS date,
           count(*) / greatest(count(DISTINCT hour(start_time)), 1) AS daily_hourly_average_trip
    FROM trips GROUP BY 1
"""


def most_common_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent route."""
    return standard.most_common_route(read_trips(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per route, sorted by descending count."""
    return standard.route_counts(read_trips(spark, data_dir))


ROUTE_COUNTS_SQL = """
    SELECT start_station_id, end_station_id, count(*) AS total_trip_route_count FROM trips GROUP BY ALL
    ORDER BY total_trip_route_count DESC, start_station_id, end_station_id
"""
MOST_COMMON_ROUTE_SQL = f"{ROUTE_COUNTS_SQL} LIMIT 1"


def monthly_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trips per month."""
    return standard.monthly_trip_count(read_trips(spark, data_dir))


MONTHLY_TRIP_COUNT_SQL = """
    SELECT date_trunc('month', start_time)::DATE AS month_id,
           count(DISTINCT trip_id) AS monthly_total_count_trip
    FROM trips GROUP BY 1
"""


def longest_avg_duration_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end station with the highest mean trip duration."""
    return standard.longest_avg_duration_station(read_trips(spark, data_dir))


LONGEST_AVG_DURATION_STATION_SQL = """
    SELECT end_station_id, avg(duration_minutes) AS average_duration_minutes FROM trips GROUP BY ALL
    ORDER BY 2 DESC NULLS LAST, 1 LIMIT 1
"""


def busiest_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour with the most distinct trips for each day."""
    return standard.busiest_hour_per_day(read_trips(spark, data_dir))


BUSIEST_HOUR_PER_DAY_SQL = """
    SELECT DISTINCT ON (date) *
    FROM (
        SELECT start_time::DATE AS date, date_trunc('hour', start_time)::TIMESTAMP AS hour_start,
               count(DISTINCT trip_id) AS hourly_total_trip
        FROM trips GROUP BY ALL
    )
    ORDER BY date, hourly_total_trip DESC, hour_start
"""


def quietest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the fewest distinct trips."""
    return standard.quietest_day(read_trips(spark, data_dir))


def busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the most distinct trips."""
    return standard.busiest_day(read_trips(spark, data_dir))


_DAILY_TOTALS_SQL = "SELECT start_time::DATE AS date, count(DISTINCT trip_id) AS daily_total_trip FROM trips GROUP BY 1"
QUIETEST_DAY_SQL = f"{_DAILY_TOTALS_SQL} ORDER BY 2, 1 LIMIT 1"
BUSIEST_DAY_SQL = f"{_DAILY_TOTALS_SQL} ORDER BY 2 DESC, 1 LIMIT 1"


def avg_trips_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip count for each hour of the day."""
    return standard.avg_trips_by_hour_of_day(read_trips(spark, data_dir))


AVG_TRIPS_BY_HOUR_OF_DAY_SQL = """
    SELECT hour(start_time) AS hour,
           count(*) / greatest(count(DISTINCT start_time::DATE), 1) AS average_trip_count
    FROM trips GROUP BY 1
"""


def busiest_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of the day with the most distinct trips overall."""
    return standard.busiest_hour_of_day(read_trips(spark, data_dir))


BUSIEST_HOUR_OF_DAY_SQL = """
    SELECT hour(start_time) AS hour, count(DISTINCT trip_id) AS hourly_total_trip FROM trips GROUP BY 1
    ORDER BY 2 DESC, 1 LIMIT 1
"""


def trip_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip volume and mean duration by hour, day, month and overall."""
    return periods.trip_calendar_rollup(read_trips(spark, data_dir))


TRIP_CALENDAR_ROLLUP_SQL = """
    SELECT level, CASE WHEN level <> 'all' THEN date_trunc(level, start_time::TIMESTAMP) END AS period_start,
           count(*) AS row_count, count(DISTINCT trip_id) AS trip_count,
           avg(duration_minutes) AS average_duration_minutes
    FROM (SELECT *, unnest(['hour', 'day', 'month', 'all']) AS level FROM trips WHERE start_time IS NOT NULL)
    GROUP BY 1, 2
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily trip counts with a seven-day moving average and week-over-week change."""
    return periods.daily_trend(read_trips(spark, data_dir))


DAILY_TREND_SQL = f"""
    WITH days AS ({_DAILY_TOTALS_SQL}),
    calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days),
    filled AS (SELECT date, coalesce(daily_total_trip, 0) AS trip_count FROM calendar LEFT JOIN days USING (date))
    SELECT date, trip_count, avg(trip_count) OVER (ORDER BY date ROWS 6 PRECEDING) AS mean_7_days,
           trip_count - lag(trip_count, 7) OVER (ORDER BY date) AS week_change
    FROM filled
"""


def top_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest start stations per day."""
    return stations.top_stations_per_day(read_trips(spark, data_dir))


TOP_STATIONS_PER_DAY_SQL = """
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY trip_count DESC, start_station_id)::INT AS place,
           start_station_id, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY date) AS day_share
    FROM (
        SELECT start_time::DATE AS date, start_station_id, count(*) AS trip_count
        FROM trips WHERE start_time IS NOT NULL GROUP BY ALL
    )
    QUALIFY place <= 5
"""


def station_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip volume, mean duration, peak hour and most frequent destination per start station."""
    return stations.station_scorecard(read_trips(spark, data_dir))


STATION_SCORECARD_SQL = """
    WITH volume AS (
        SELECT start_station_id, count(*) AS row_count, count(DISTINCT trip_id) AS trip_count,
               avg(duration_minutes) AS average_duration_minutes
        FROM trips WHERE start_station_id IS NOT NULL GROUP BY 1
    ), peak_hours AS (
        SELECT start_station_id, first(hour ORDER BY n DESC, hour) AS peak_hour
        FROM (SELECT start_station_id, hour(start_time) AS hour, count(*) AS n FROM trips GROUP BY ALL)
        WHERE hour IS NOT NULL GROUP BY 1
    ), destinations AS (
        SELECT start_station_id, first(end_station_id ORDER BY n DESC, end_station_id) AS top_end_station_id
        FROM (SELECT start_station_id, end_station_id, count(*) AS n FROM trips GROUP BY ALL)
        WHERE end_station_id IS NOT NULL GROUP BY 1
    )
    SELECT * FROM volume
    LEFT JOIN peak_hours USING (start_station_id) LEFT JOIN destinations USING (start_station_id)
"""


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's names with their validity periods."""
    return stations.station_name_history(read_trips(spark, data_dir))


STATION_NAME_HISTORY_SQL = """
    WITH daily AS (
        SELECT start_station_id, day, first(name ORDER BY n DESC, name) AS station_name
        FROM (
            SELECT start_station_id, start_time::DATE AS day, start_station_name AS name, count(*) AS n
            FROM trips GROUP BY ALL
        )
        WHERE start_station_id IS NOT NULL AND day IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2
    ), changes AS (
        SELECT * FROM daily
        QUALIFY station_name IS DISTINCT FROM lag(station_name) OVER (PARTITION BY start_station_id ORDER BY day)
    )
    SELECT start_station_id, day AS valid_from,
           lead(day) OVER (PARTITION BY start_station_id ORDER BY day) AS valid_to, station_name
    FROM changes
"""


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, arrivals and running balance per station and hour."""
    return stations.station_hourly_flow(read_trips(spark, data_dir))


STATION_HOURLY_FLOW_SQL = f"""
    WITH moves AS (
        SELECT start_station_id AS station_id, start_time AS instant, false AS arrival FROM trips
        UNION ALL SELECT {NUMERIC_END_STATION_ID}, end_time, true FROM trips
    ), hours AS (
        SELECT station_id, date_trunc('hour', instant)::TIMESTAMP AS hour_start,
               count(*) FILTER (NOT arrival) AS departures, count(*) FILTER (arrival) AS arrivals
        FROM moves WHERE station_id IS NOT NULL AND instant IS NOT NULL GROUP BY 1, 2
    )
    SELECT *,
           sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY hour_start)::BIGINT AS running_balance
    FROM hours
"""


def station_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bikes and docks each station needs per day to operate without rebalancing."""
    return stations.station_stock_needs(read_trips(spark, data_dir))


STATION_STOCK_NEEDS_SQL = f"""
    WITH moves AS (
        SELECT start_station_id AS station_id, start_time AS instant, -1 AS gain FROM trips
        UNION ALL SELECT {NUMERIC_END_STATION_ID}, end_time, 1 FROM trips
    ), balances AS (
        SELECT *, sum(gain) OVER (PARTITION BY station_id, instant::DATE ORDER BY instant)::BIGINT AS balance
        FROM moves WHERE station_id IS NOT NULL AND instant IS NOT NULL
    )
    SELECT station_id, instant::DATE AS date, -least(min(balance), 0) AS bikes_needed,
           greatest(max(balance), 0) + bikes_needed AS docks_needed, sum(gain)::BIGINT AS net_gain
    FROM balances GROUP BY 1, 2
"""


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and 90th percentile duration per route."""
    return routes.route_duration_percentiles(read_trips(spark, data_dir))


_ROUTE_DURATIONS_SQL = """
    SELECT start_station_id, end_station_id, count(*) AS n, avg(duration_minutes) AS mean_minutes,
           list(duration_minutes ORDER BY duration_minutes) AS durations
    FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND duration_minutes IS NOT NULL
    GROUP BY 1, 2
"""
ROUTE_DURATION_PERCENTILES_SQL = f"""
    SELECT start_station_id, end_station_id, n AS row_count, durations[(n + 1) // 2] AS p50_minutes,
           durations[(9 * n + 9) // 10] AS p90_minutes, mean_minutes
    FROM ({_ROUTE_DURATIONS_SQL})
"""


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose duration is a high outlier for their route."""
    return routes.duration_outliers(read_trips(spark, data_dir))


DURATION_OUTLIERS_SQL = f"""
    WITH fences AS (
        SELECT start_station_id, end_station_id, durations[(n + 3) // 4]::HUGEINT AS q1,
               durations[(3 * n + 3) // 4]::HUGEINT AS q3, q3 + 3 * (q3 - q1) AS fence
        FROM ({_ROUTE_DURATIONS_SQL})
    )
    SELECT trip_id, start_time::TIMESTAMP AS start_time, start_station_id, end_station_id, duration_minutes,
           fence::BIGINT AS fence_minutes
    FROM trips JOIN fences USING (start_station_id, end_station_id) WHERE duration_minutes > fence
"""


def subscriber_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip volume and mean duration by subscription plan, weekday and hour."""
    return riders.subscriber_usage(read_trips(spark, data_dir))


SUBSCRIBER_USAGE_SQL = """
    SELECT plan, isodow(start_time)::INT AS weekday, hour(start_time) AS hour, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY plan) AS plan_share,
           avg(duration_minutes) AS average_duration_minutes
    FROM (SELECT *, nullif(lower(trim(subscriber_type, ' ')), '') AS plan FROM trips)
    WHERE start_time IS NOT NULL GROUP BY 1, 2, 3
"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike moves between stations that have no recorded trip."""
    return fleet.bike_relocations(read_trips(spark, data_dir))


BIKE_RELOCATIONS_SQL = f"""
    WITH rides AS (
        SELECT DISTINCT bikeid, start_time, start_station_id, {NUMERIC_END_STATION_ID} AS end_station
        FROM trips WHERE bikeid IS NOT NULL AND start_time IS NOT NULL
    ), gaps AS (
        SELECT bikeid, end_station AS from_station_id, lead(start_station_id) OVER in_order AS to_station_id
        FROM rides WINDOW in_order AS (PARTITION BY bikeid ORDER BY start_time, start_station_id, end_station)
    )
    SELECT from_station_id, to_station_id, count(*) AS move_count, count(DISTINCT bikeid) AS bike_count
    FROM gaps WHERE from_station_id <> to_station_id GROUP BY 1, 2
"""


def bike_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's time in use and longest idle period."""
    return fleet.bike_usage(read_trips(spark, data_dir))


BIKE_USAGE_SQL = """
    WITH rides AS (
        SELECT DISTINCT bikeid, start_time, end_time FROM trips WHERE bikeid IS NOT NULL AND end_time > start_time
    ), steps AS (
        SELECT bikeid, epoch_us(start_time) AS micros, 1 AS step FROM rides
        UNION ALL SELECT bikeid, epoch_us(end_time), -1 FROM rides
    ), spans AS (
        SELECT bikeid, sum(step) OVER in_order AS under_way, lead(micros) OVER in_order - micros AS length
        FROM steps WINDOW in_order AS (PARTITION BY bikeid ORDER BY micros)
    )
    SELECT bikeid, count(*) // 2 AS ride_count, sum(length) FILTER (under_way > 0) / 1e6 AS busy_seconds,
           coalesce(max(length) FILTER (under_way = 0), 0) / 1e6 AS longest_idle_seconds
    FROM spans GROUP BY 1
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return fleet.peak_concurrent_trips(read_trips(spark, data_dir))


PEAK_CONCURRENT_TRIPS_SQL = """
    WITH rides AS (SELECT DISTINCT trip_id, start_time, end_time FROM trips WHERE end_time > start_time),
    steps AS (SELECT start_time AS instant, 1 AS step FROM rides UNION ALL SELECT end_time, -1 FROM rides),
    levels AS (SELECT *, sum(step) OVER (ORDER BY instant)::BIGINT AS under_way FROM steps)
    SELECT instant::DATE AS date, max(under_way) AS peak_rides,
           first(instant ORDER BY under_way DESC, instant)::TIMESTAMP AS peak_time
    FROM levels WHERE step = 1 GROUP BY 1
"""


def approx_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per day, month and overall from stored daily sketches."""
    sketch_path = new_scratch_path(spark, "sketches")
    estimates.store_trip_sketches(read_trips(spark, data_dir), sketch_path)
    return estimates.estimate_trip_counts(spark, sketch_path)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile duration per day."""
    return estimates.approx_duration_quantiles(read_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least one in 10,000 trips."""
    return estimates.approx_frequent_routes(read_trips(spark, data_dir))


FREQUENT_ROUTES_SQL = """
    SELECT start_station_id, end_station_id, count(*) AS approx_route_count,
           sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2
    QUALIFY approx_route_count * 10000 >= total_rows
"""


def sample_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of up to 1000 trips per day."""
    return estimates.sample_trips_per_day(read_trips(spark, data_dir))
