import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import collect_rows
from tests.support.plans import get_physical_plan
from tests.support.rows import JAN_5, JAN_6, to_datetime, trip, make_trips_df
from tripmart.reports.fleet import bike_relocations, bike_usage, peak_concurrent_trips

# 20-second steps around midnight produce ties, events in the same minute and trips that span two days.
TIMESTAMPS = st.integers(-15, 15).map(
    lambda step: to_datetime("2024-01-06") + dt.timedelta(seconds=20 * step)
)


def make_bike_trip(start, end=None, source=None, target=None, bike="1"):
    timestamps = (
        time_of_day and f"2024-01-05 {time_of_day}" for time_of_day in (start, end)
    )
    return trip(
        "t", *timestamps, bikeid=bike, start_station_id=source, end_station_id=target
    )


def test_detects_relocations_between_known_stations_of_consecutive_trips(spark):
    trips = [
        *[make_bike_trip("07:00", source=1, target="02")] * 2,
        make_bike_trip("08:00", source=3, target="4"),
        make_bike_trip("09:00", source=None, target="Event"),
        make_bike_trip("10:00", source=5, target="2"),
        make_bike_trip("11:00", source=3, target="3"),
        make_bike_trip("12:00", source=9, target="9", bike="01"),
    ]
    assert collect_rows(bike_relocations(make_trips_df(spark, *trips))) == [
        (2, 3, 2, 1)
    ]


def test_bike_usage_merges_overlapping_and_nested_intervals(spark):
    trips = [
        *[make_bike_trip("07:00", "08:00")] * 2,
        make_bike_trip("07:10", "07:20"),
        make_bike_trip("07:50", "08:10"),
    ]
    trips += [
        make_bike_trip("08:30", "08:30:00.5"),
        make_bike_trip("09:00", "09:00"),
        make_bike_trip("09:00"),
    ]
    assert collect_rows(bike_usage(make_trips_df(spark, *trips))) == [
        ("1", 4, 4200.5, 1200.0)
    ]


def test_peak_concurrency_includes_active_trips_from_earlier_days(spark):
    trips = [
        *[trip(None, "2024-01-05 23:00", "2024-01-09 00:00")] * 2,
        trip("a", "2024-01-06 07:00", "2024-01-06 08:00"),
        trip("b", "2024-01-06 08:00", "2024-01-06 09:00"),
    ]
    expected = [
        (JAN_5, 1, to_datetime("2024-01-05 23:00")),
        (JAN_6, 2, to_datetime("2024-01-06 07:00")),
    ]
    assert collect_rows(peak_concurrent_trips(make_trips_df(spark, *trips))) == expected


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), TIMESTAMPS, TIMESTAMPS),
        min_size=40,
        max_size=80,
    )
)
def test_peak_concurrency_matches_brute_force_count(spark, rows):
    valid_trips = {row for row in rows if row[1] < row[2]}
    expected_peaks = {}
    for timestamp in sorted(start for _, start, _ in valid_trips):
        active_count = sum(start <= timestamp < end for _, start, end in valid_trips)
        if active_count > expected_peaks.get(timestamp.date(), (0,))[0]:
            expected_peaks[timestamp.date()] = (active_count, timestamp)
    actual_peaks = peak_concurrent_trips(
        make_trips_df(spark, *(trip(*row) for row in rows))
    )
    assert collect_rows(actual_peaks) == [
        (day, *peak) for day, peak in expected_peaks.items()
    ]


def test_peak_concurrency_partitions_skewed_minute_by_second(spark):
    timestamps = [
        to_datetime("2024-01-05 08:00") + dt.timedelta(seconds=step / 10)
        for step in range(600)
    ]
    peaks = peak_concurrent_trips(
        make_trips_df(spark, *map(trip, "t" * 600, timestamps, timestamps[25:]))
    )
    assert collect_rows(peaks) == [(JAN_5, 25, timestamps[24])]
    assert (
        re.findall(r"windowspecdefinition\((\w+)#\w+, at#", get_physical_plan(peaks))[0]
        == "second"
    )
