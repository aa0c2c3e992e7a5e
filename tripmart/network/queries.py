"""Named queries that run the network analyses on a data directory, with equivalent SQL where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.network import components, districts, pagerank, paths
from tripmart.sources.tables import read_trips
from tripmart.sql_fragments import NUMERIC_END_STATION_ID

_LINKED_TRIPS_SQL = f"""
    SELECT start_station_id AS source, {NUMERIC_END_STATION_ID} AS target, duration_minutes FROM trips
    WHERE source IS NOT NULL AND target IS NOT NULL
"""


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's trip-weighted PageRank."""
    return pagerank.station_rank(read_trips(spark, data_dir))


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component that each station belongs to."""
    return components.station_networks(read_trips(spark, data_dir))


STATION_NETWORKS_SQL = f"""
    WITH RECURSIVE linked AS ({_LINKED_TRIPS_SQL}),
    neighbours AS (SELECT DISTINCT unnest([source, target]) AS a, unnest([target, source]) AS b FROM linked),
    reach AS (
        SELECT DISTINCT a AS origin, a AS station_id FROM neighbours
        UNION SELECT origin, b FROM reach JOIN neighbours ON a = station_id WHERE origin < b
    )
    SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size
    FROM (SELECT station_id, min(origin) AS network_id FROM reach GROUP BY 1)
"""


def ride_time_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest ride time from the busiest station to each station."""
    return paths.ride_time_from_hub(read_trips(spark, data_dir))


RIDE_TIME_FROM_HUB_SQL = f"""
    WITH RECURSIVE linked AS ({_LINKED_TRIPS_SQL} AND duration_minutes >= 1),
    legs AS (SELECT source, target, avg(duration_minutes) AS minutes FROM linked GROUP BY ALL),
    hub AS (SELECT source FROM linked GROUP BY 1 ORDER BY count(*) DESC, source LIMIT 1),
    best(station_id, ride_minutes) USING KEY (station_id) AS (
        SELECT source, 0::DOUBLE FROM hub
        UNION ALL
        SELECT target, min(best.ride_minutes + minutes)
        FROM best JOIN legs ON source = best.station_id LEFT JOIN recurring.best known ON known.station_id = target
        WHERE known.ride_minutes IS NULL OR best.ride_minutes + minutes < known.ride_minutes GROUP BY 1
    )
    SELECT station_id, (FROM hub) AS hub_station_id, ride_minutes
    FROM (SELECT DISTINCT unnest([source, target]) AS station_id FROM legs) LEFT JOIN best USING (station_id)
"""


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's service district."""
    return districts.station_communities(read_trips(spark, data_dir))
