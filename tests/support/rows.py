"""Factories for test trip records and DataFrames. All timestamps are UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.schema import TRIP_SCHEMA, UPDATE_SCHEMA
from tripmart.session import create_small_dataframe

JAN_4, JAN_5, JAN_6, JAN_7 = (dt.date(2024, 1, day) for day in (4, 5, 6, 7))


def to_datetime(timestamp: str | dt.datetime | None) -> dt.datetime | None:
    return (
        dt.datetime.fromisoformat(timestamp)
        if isinstance(timestamp, str)
        else timestamp
    )


def trip(
    trip_id: str | None,
    start: str | dt.datetime | None = "2024-01-05 07:00",
    end=None,
    **values,
) -> dict:
    return {
        "trip_id": trip_id,
        "start_time": to_datetime(start),
        "end_time": to_datetime(end),
        **values,
    }


def make_route_trip(
    origin: int | None,
    destination: int | str | None,
    minutes: int | None = 10,
    **values,
) -> dict:
    end_station_id = None if destination is None else str(destination)
    return trip(
        "t",
        start_station_id=origin,
        end_station_id=end_station_id,
        duration_minutes=minutes,
        **values,
    )


def update(
    update_id: int,
    trip_id: str | None,
    start: str | None = "2024-01-05 07:00",
    **values,
) -> dict:
    return {
        "update_id": update_id,
        "received_at": to_datetime("2024-02-01"),
        **trip(trip_id, start, **values),
    }


def make_trips_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_small_dataframe(spark, rows, TRIP_SCHEMA)


def make_updates_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_small_dataframe(spark, rows, UPDATE_SCHEMA)


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_small_dataframe(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )
