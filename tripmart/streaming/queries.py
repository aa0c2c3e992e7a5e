"""Streaming jobs exposed as named queries over a data directory, with equivalent SQL where possible.

Each query streams a table's files and returns the job's stored output once all available data has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.reports.queries import (
    DAILY_AVG_DURATION_SQL,
    DAILY_TRIP_COUNT_SQL,
    ROUTE_COUNTS_SQL,
)
from tripmart.schema import STORED_SCHEMA, UPDATE_SCHEMA
from tripmart.sources import storage
from tripmart.sources.lake import Lake
from tripmart.sources.scratch import new_scratch_path
from tripmart.sources.tables import TABLE_SCHEMAS, read_trips, table_location
from tripmart.sql_fragments import DATE_AND_HOUR, TRIP_COLUMNS
from tripmart.streaming import hourly, ingest, live_reports
from tripmart.streaming.runtime import read_landing_stream, stop_after_first_batch


def _new_output_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "stream_output"), new_scratch_path(
        spark, "stream_checkpoint"
    )


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_landing_stream(
        spark, table_location(data_dir, table), TABLE_SCHEMAS[table]
    )


def stream_trips_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into a new lake, restarting once from the checkpoint, and return the stored rows."""
    root, checkpoint = _new_output_and_checkpoint_paths(spark)
    trips = _read_table_stream(spark, data_dir, "trips")
    stop_after_first_batch(ingest.start_lake_load(trips, root, checkpoint))
    ingest.start_lake_load(trips, root, checkpoint).awaitTermination()
    return Lake(spark, root).read(STORED_SCHEMA)


STREAMED_LAKE_SQL = (
    f"SELECT {TRIP_COLUMNS}, {DATE_AND_HOUR} FROM trips WHERE start_time IS NOT NULL"
)


def stream_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distinct trip count and average duration from the trip stream."""
    root, checkpoint = _new_output_and_checkpoint_paths(spark)
    live_reports.start_daily_reports(
        _read_table_stream(spark, data_dir, "trips"), root, checkpoint
    ).awaitTermination()
    return live_reports.read_daily_reports(spark, root)


DAILY_REPORTS_SQL = f"""
    SELECT counts.*, daily_average_duration_minutes
    FROM ({DAILY_TRIP_COUNT_SQL}) counts
    JOIN ({DAILY_AVG_DURATION_SQL}) means ON counts.date IS NOT DISTINCT FROM means.date
"""


def stream_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five most used routes from the trip stream."""
    root, checkpoint = _new_output_and_checkpoint_paths(spark)
    live_reports.start_top_routes(
        _read_table_stream(spark, data_dir, "trips"), root, checkpoint
    ).awaitTermination()
    return live_reports.read_top_routes(spark, root)


TOP_ROUTES_SQL = f"""
    SELECT row_number() OVER (ORDER BY total_trip_route_count DESC, start_station_id, end_station_id)::INT AS place, *
    FROM ({ROUTE_COUNTS_SQL} LIMIT 5)
"""


def stream_hourly_station_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trip starts per station as published at window close, with late rows reported separately."""
    root, checkpoint = _new_output_and_checkpoint_paths(spark)
    hourly.start_hourly_starts(
        _read_table_stream(spark, data_dir, "trips"), root, checkpoint
    ).awaitTermination()
    hourly.close_open_windows(spark, root)
    return hourly.read_hourly_starts(spark, root)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the update stream so that each update is emitted exactly once."""
    root, checkpoint = _new_output_and_checkpoint_paths(spark)
    ingest.start_update_log(
        _read_table_stream(spark, data_dir, "trip_updates"), root, checkpoint
    ).awaitTermination()
    return storage.read_parquet(spark, root, UPDATE_SCHEMA)


DISTINCT_UPDATES_SQL = f"""
    SELECT DISTINCT update_id, received_at::TIMESTAMP AS received_at, {TRIP_COLUMNS} FROM trip_updates
"""


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into a stored copy of the trips table and return the result."""
    root, checkpoint = _new_output_and_checkpoint_paths(spark)
    updates = _read_table_stream(spark, data_dir, "trip_updates")
    quarantine_root = new_scratch_path(spark, "set_aside")
    ingest.create_current_trips(read_trips(spark, data_dir), root)
    ingest.start_update_merge(
        updates, root, quarantine_root, checkpoint
    ).awaitTermination()
    return ingest.read_current_trips(spark, root)


CURRENT_TRIPS_SQL = f"""
    WITH newest AS (
        FROM trip_updates WHERE trip_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY update_id DESC) = 1
    )
    SELECT {TRIP_COLUMNS}, update_id FROM (FROM trips ANTI JOIN newest USING (trip_id) UNION ALL BY NAME FROM newest)
"""


def stream_bike_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bike's last known location from the trip stream."""
    root, checkpoint = _new_output_and_checkpoint_paths(spark)
    live_reports.start_bike_tracking(
        _read_table_stream(spark, data_dir, "trips"), root, checkpoint
    ).awaitTermination()
    return live_reports.read_bike_positions(spark, root)


BIKE_POSITIONS_SQL = """
    SELECT bikeid, start_time::TIMESTAMP AS last_start_time, end_time::TIMESTAMP AS last_end_time,
           end_station_id AS last_end_station_id, count(*) OVER bike AS row_count
    FROM trips WHERE bikeid IS NOT NULL AND start_time IS NOT NULL
    WINDOW bike AS (PARTITION BY bikeid)
    QUALIFY row_number() OVER (bike ORDER BY start_time DESC, end_time DESC, end_station_id DESC) = 1
"""
