import datetime as dt
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.rows import to_datetime, trip, make_trips_df
from tripmart.models.demand import detect_demand_anomalies, forecast_station_demand
from tripmart.models.profiles import cluster_station_profiles


def make_trip_starts(station, day, hour, count):
    return [
        trip("t", dt.datetime(2024, 1, day, hour), start_station_id=station)
    ] * count


def make_weekly_pattern(station, days):
    """Return 40 trips at 08:00 per weekday and 20 at 12:00 per weekend day. Day 1 (2024-01-01) is a Monday."""
    return [
        row
        for day in days
        for row in make_trip_starts(
            station, day, *((12, 20) if day % 7 in (6, 0) else (8, 40))
        )
    ]


def test_forecast_follows_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    outlier_trips = make_trip_starts(1, 10, 8, 900)
    future_trips = make_trip_starts(1, 15, 3, 500) + make_trip_starts(2, 15, 3, 1)
    trips = make_trips_df(
        spark,
        *make_weekly_pattern(1, range(1, 15)),
        *outlier_trips,
        *future_trips,
        trip("t", None, start_station_id=3)
    )
    forecast = collect_rows(forecast_station_demand(trips, "2024-01-15"))
    assert len(forecast) == 168 and forecast[3] == (
        1,
        to_datetime("2024-01-15 03:00"),
        500,
        0.0,
    )
    expected = [*((day, 8, 40) for day in range(15, 20)), (20, 12, 20), (21, 12, 20)]
    assert [
        (hour_start.day, hour_start.hour, round(prediction))
        for _, hour_start, _, prediction in forecast
        if prediction
    ] == expected


def test_only_outages_drops_and_surges_are_flagged(spark):
    baseline_trips = [
        row
        for station in (2, 3, 4)
        for row in make_weekly_pattern(station, range(1, 29))
    ]
    anomalous_trips = (
        make_weekly_pattern(1, set(range(1, 29)) - {9, 17})
        + make_trip_starts(1, 17, 8, 4)
        + make_trip_starts(1, 24, 8, 200)
    )
    pre_outage_trips = make_weekly_pattern(5, range(1, 27))
    anomalies_df = detect_demand_anomalies(
        make_trips_df(spark, *baseline_trips, *anomalous_trips, *pre_outage_trips)
    )
    station_hours_df = anomalies_df.filter("scope = 'station' AND hours = 1")
    assert collect_rows(
        station_hours_df, "start_station_id", "hour_start", "actual_starts", "kind"
    ) == [
        (1, to_datetime("2024-01-09 08:00"), 0, "outage"),
        (1, to_datetime("2024-01-17 08:00"), 4, "drop"),
        (1, to_datetime("2024-01-24 08:00"), 240, "surge"),
        (5, to_datetime("2024-01-27 12:00"), 0, "outage"),
        (5, to_datetime("2024-01-28 12:00"), 0, "outage"),
    ]


def test_long_inactivity_is_reported_as_closure_even_if_ongoing(spark):
    baseline_trips = [
        row
        for station in range(3, 9)
        for row in make_weekly_pattern(station, range(1, 29))
    ]
    reopened_station_trips = make_weekly_pattern(1, [*range(1, 8), *range(23, 29)])
    closed_station_trips = make_weekly_pattern(2, range(1, 11))
    anomalies_df = detect_demand_anomalies(
        make_trips_df(
            spark, *baseline_trips, *reopened_station_trips, *closed_station_trips
        )
    ).filter("score < 0")
    assert collect_rows(
        anomalies_df, "start_station_id", "hour_start", "hours", "kind"
    ) == [
        (1, to_datetime("2024-01-08"), 15 * 24, "closed"),
        (2, to_datetime("2024-01-11"), 18 * 24, "closed"),
    ]


def test_long_inactive_station_is_forecast_from_its_history(spark):
    start_times = [
        dt.datetime(2024, 1, 1, 8) + dt.timedelta(days) for days in range(140)
    ]
    # Station 0 has ten starts a day for the first ten weeks, and station 1 for the next ten.
    trips = make_trips_df(
        spark,
        *(
            trip("t", start_time, start_station_id=day // 70)
            for day, start_time in enumerate(start_times)
        )
    )
    replicated_df = trips.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(10))))
    for half_life_days, expected in [(None, 5), (70, 10 / 3)]:
        forecast = collect_rows(
            forecast_station_demand(
                replicated_df, "2024-05-20", half_life_days=half_life_days
            )
        )
        assert forecast[8] == (
            0,
            to_datetime("2024-05-20 08:00"),
            0,
            pytest.approx(expected),
        )


def test_low_volume_outages_are_detected_by_daily_and_network_aggregation(spark):
    def is_recorded(station, day, hour):
        return (station, day) != (1, 9) and (day, hour) != (16, 20)

    slots = product(range(1, 16), range(1, 22), range(6, 21))
    trips = (
        row
        for slot in slots
        if is_recorded(*slot)
        for row in make_trip_starts(*slot, 1)
    )
    anomalies_df = detect_demand_anomalies(make_trips_df(spark, *trips))
    assert collect_rows(
        anomalies_df, "scope", "start_station_id", "hour_start", "hours", "kind"
    ) == [
        ("network", None, to_datetime("2024-01-16 20:00"), 1, "outage"),
        ("station", 1, to_datetime("2024-01-09"), 24, "outage"),
    ]


def test_new_station_baseline_excludes_days_before_opening(spark):
    baseline_trips = [
        row
        for station in (2, 3, 4, 5)
        for row in make_weekly_pattern(station, range(1, 29))
    ]
    trips = make_trips_df(
        spark, *baseline_trips, *make_weekly_pattern(1, range(24, 29))
    )
    assert detect_demand_anomalies(trips).isEmpty()
    monday_8am_forecast = collect_rows(forecast_station_demand(trips, "2024-01-29"))[8]
    assert monday_8am_forecast == (
        1,
        to_datetime("2024-01-29 08:00"),
        0,
        pytest.approx(40, rel=0.25),
    )


@pytest.mark.parametrize("hours", [(1, 7, 13, 19), (7, 19), (7,)], ids=len)
def test_stations_are_clustered_by_hourly_profile_not_volume(spark, hours):
    trips = [
        row
        for hour in hours
        for trip_count in (1, 5, 50)
        for row in make_trip_starts(100 * hour + trip_count, 5, hour, trip_count)
    ]
    assignments = collect_rows(cluster_station_profiles(make_trips_df(spark, *trips)))
    hour_cluster_pairs = {
        (station // 100, cluster) for station, _, cluster in assignments
    }
    assert (
        len(hour_cluster_pairs)
        == len({cluster for _, cluster in hour_cluster_pairs})
        == len(hours)
    )
