"""Edge-case tests for the period, station and route reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.plans import largest_task_share
from tests.support.rows import to_datetime, make_route_trip, trip, make_trips_df
from tripmart.operators import skew
from tripmart.reports import stations
from tripmart.reports.periods import daily_trend, trip_calendar_rollup
from tripmart.reports.routes import duration_outliers
from tripmart.reports.stations import (
    station_hourly_flow,
    station_name_history,
    station_stock_needs,
)


def january(day):
    return dt.date(2024, 1, day)


def test_rollup_counts_distinct_trip_ids_per_period(spark):
    start_times = [
        "2024-01-31 07:00",
        "2024-01-31 08:00",
        "2024-01-30 07:00",
        "2024-02-01 00:00",
    ]
    rollup = trip_calendar_rollup(
        make_trips_df(
            spark,
            *(trip("a", start) for start in start_times),
            trip(None, start_times[0]),
        )
    )
    totals = rollup.groupBy("level").sum("row_count", "trip_count")
    assert collect_rows(totals) == [
        ("all", 5, 1),
        ("day", 5, 3),
        ("hour", 5, 4),
        ("month", 5, 2),
    ]


def test_daily_trend_fills_missing_dates_and_uses_seven_day_lookback(spark):
    trips = make_trips_df(
        spark, trip("a", "2024-01-01"), trip("b", "2024-01-01"), trip("c", "2024-01-08")
    )
    zero_filled_days = [(january(day), 0, 2 / day, None) for day in range(2, 8)]
    assert collect_rows(daily_trend(trips)) == [
        (january(1), 2, 2.0, None),
        *zero_filled_days,
        (january(8), 1, 1 / 7, -1),
    ]


def test_name_history_adds_version_for_reverted_name_and_ignores_typos(spark):
    names = [
        (1, "Old"),
        (2, "Old"),
        (2, "Old"),
        (2, "Odl"),
        (5, "New"),
        (6, None),
        (9, "Old"),
    ]
    trips = (
        trip("t", f"2024-01-0{day}", start_station_id=1, start_station_name=name)
        for day, name in names
    )
    assert collect_rows(station_name_history(make_trips_df(spark, *trips))) == [
        (1, january(1), january(5), "Old"),
        (1, january(5), january(9), "New"),
        (1, january(9), None, "Old"),
    ]


def test_hourly_flow_counts_departures_and_arrivals_independently(spark):
    trips = make_trips_df(
        spark,
        trip(
            "a",
            "2024-01-05 07:50",
            "2024-01-05 08:10",
            start_station_id=1,
            end_station_id="1.0",
        ),
        *[trip("b", None, "2024-01-05 09:00", start_station_id=1, end_station_id="01")]
        * 2,
    )
    expected = [
        (1, to_datetime("2024-01-05 07:00"), 1, 0, -1),
        (1, to_datetime("2024-01-05 09:00"), 0, 2, 1),
    ]
    assert collect_rows(station_hourly_flow(trips)) == expected


def test_outliers_strictly_exceed_per_route_upper_fence(spark):
    typical_trips = [
        make_route_trip(1, 2, minutes) for minutes in [10, 12] * 5 + [18, 19, 19]
    ]
    extreme_trips = [
        make_route_trip(1, "02", minutes) for minutes in (-(2**63), 19, 2**63 - 1)
    ]
    outliers = duration_outliers(make_trips_df(spark, *typical_trips, *extreme_trips))
    assert (
        collect_rows(outliers, "end_station_id", "duration_minutes", "fence_minutes")
        == [("2", 19, 18)] * 2
    )


def test_stock_needs_use_per_event_rather_than_hourly_balance(spark):
    round_trip = trip(
        "t",
        "2024-01-05 08:05",
        "2024-01-05 08:50",
        start_station_id=1,
        end_station_id="1",
    )
    arrival = trip("t", None, "2024-01-05 09:00:10", end_station_id="1")
    departure = trip("t", "2024-01-05 09:00:40", start_station_id=1)
    zero_duration_trip = trip(
        "t",
        "2024-01-06 07:00",
        "2024-01-06 07:00",
        start_station_id=1,
        end_station_id="1",
    )
    trips = make_trips_df(
        spark, *[round_trip] * 10, *[arrival] * 3, *[departure] * 2, zero_duration_trip
    )
    assert collect_rows(station_stock_needs(trips)) == [
        (1, january(5), 10, 13, 1),
        (1, january(6), 0, 0, 0),
    ]


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_stock_needs_task_size_stays_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(stations, "MOVES_PER_TASK", 400, raising=False)
    round_trip = make_trips_df(spark, trip("t", "2024-01-05 08:05", "2024-01-05 08:50"))
    station_columns = {
        "start_station_id": F.col("id"),
        "end_station_id": F.col("id").cast("string"),
    }
    stock_needs = station_stock_needs(
        spark.range(count).crossJoin(round_trip).withColumns(station_columns)
    )
    assert collect_rows(stock_needs) == [
        (station_id, january(5), 1, 1, 0) for station_id in range(count)
    ]
    assert largest_task_share(stock_needs) * 2 * count < 600


def test_stock_needs_are_consistent_for_skewed_and_unskewed_groups(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_PIECE", 50)

    def make_station_trips(station_id):
        times = [
            ("08:05:00", "08:50:00"),
            ("09:00:40", "09:00:10"),
            ("08:05:00", "08:05:00"),
            ("08:50:00", "08:51:00"),
        ]
        station_fields = {
            "start_station_id": station_id,
            "end_station_id": str(station_id),
        }
        return [
            trip("t", f"2024-01-05 {start}", f"2024-01-05 {end}", **station_fields)
            for start, end in times
        ]

    stock_needs = station_stock_needs(
        make_trips_df(spark, *make_station_trips(1) * 100, *make_station_trips(2))
    )
    assert collect_rows(stock_needs) == [
        (1, january(5), 100, 200, 0),
        (2, january(5), 1, 2, 0),
    ]
