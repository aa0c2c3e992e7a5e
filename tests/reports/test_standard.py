"""Test the standard reports against hand-calculated results for twelve synthetic trips."""

import datetime as dt
import re

import pytest

from tests.support.compare import assert_close, collect_rows, arrow_to_tuples
from tests.support.plans import count_nodes, get_physical_plan
from tests.support.rows import to_datetime, trip, make_trips_df
from tripmart.reports import standard
from tripmart.sources.tables import read_trips

TRIPS = [
    ("t01", "2023-12-31 23:59:59", 1, "2", 10),
    ("t02", "2024-01-01 00:00:00", 1, "2", 20),
    ("t03", "2024-01-01 07:05:00", 1, "2", 30),
    ("t03", "2024-01-01 07:05:00", 1, "2", 30),
    ("t04", "2024-01-01 07:40:00", 2, "10", None),
    ("t05", "2024-01-01 17:00:00", 2, "10", 5),
    ("t06", "2024-01-02 07:10:00", 2, "10", 15),
    ("t07", "2024-01-02 09:00:00", 2, "10", 25),
    (None, "2024-01-02 09:30:00", None, "Event", 90),
    ("t08", "2024-02-29 12:00:00", 3, None, 90),
    ("t09", "2024-02-29 12:30:00", 4, "9", None),
    ("t10", "2024-02-29 13:00:00", 5, "9", None),
]
EVE, NEW_YEAR, JAN_2, LEAP_DAY = map(
    dt.date.fromisoformat, ["2023-12-31", "2024-01-01", "2024-01-02", "2024-02-29"]
)
EXPECTED_ROWS = {
    standard.daily_trip_count: [(EVE, 1), (NEW_YEAR, 4), (JAN_2, 2), (LEAP_DAY, 3)],
    standard.daily_avg_duration: [
        (EVE, 10.0),
        (NEW_YEAR, 21.25),
        (JAN_2, 130 / 3),
        (LEAP_DAY, 90.0),
    ],
    standard.top_start_stations: [(1, 4), (2, 4), (3, 1), (4, 1), (5, 1)],
    standard.daily_avg_hourly_trips: [
        (EVE, 1.0),
        (NEW_YEAR, 5 / 3),
        (JAN_2, 1.5),
        (LEAP_DAY, 1.5),
    ],
    standard.most_common_route: [(1, "2", 4)],
    standard.monthly_trip_count: [
        (EVE.replace(day=1), 1),
        (NEW_YEAR, 6),
        (LEAP_DAY.replace(day=1), 3),
    ],
    standard.longest_avg_duration_station: [("Event", 90.0)],
    standard.busiest_hour_per_day: [
        (EVE, to_datetime("2023-12-31 23:00"), 1),
        (NEW_YEAR, to_datetime("2024-01-01 07:00"), 2),
        (JAN_2, to_datetime("2024-01-02 07:00"), 1),
        (LEAP_DAY, to_datetime("2024-02-29 12:00"), 2),
    ],
    standard.quietest_day: [(EVE, 1)],
    standard.busiest_day: [(NEW_YEAR, 4)],
    standard.avg_trips_by_hour_of_day: [
        (0, 1.0),
        (7, 2.0),
        (9, 2.0),
        (12, 2.0),
        (13, 1.0),
        (17, 1.0),
        (23, 1.0),
    ],
    standard.busiest_hour_of_day: [(7, 3)],
}
ROW_COUNTING_REPORTS = {
    standard.top_start_stations,
    standard.daily_avg_hourly_trips,
    standard.most_common_route,
    standard.avg_trips_by_hour_of_day,
}
parametrize_reports = pytest.mark.parametrize(
    "report", EXPECTED_ROWS, ids=lambda report: report.__name__
)


@pytest.fixture
def trips(spark):
    rows = (
        trip(
            trip_id,
            start,
            start_station_id=start_station,
            end_station_id=end_station,
            duration_minutes=minutes,
        )
        for trip_id, start, start_station, end_station, minutes in TRIPS
    )
    return make_trips_df(spark, *rows)


@parametrize_reports
def test_report_returns_expected_rows(trips, report):
    assert_close(collect_rows(report(trips)), EXPECTED_ROWS[report])


@parametrize_reports
def test_duplicated_input_doubles_only_row_count_metrics(trips, report):
    factor = 2 if report in ROW_COUNTING_REPORTS else 1
    assert_close(
        collect_rows(report(trips.union(trips))),
        [(*keys, factor * value) for *keys, value in EXPECTED_ROWS[report]],
    )


@parametrize_reports
def test_report_scans_at_most_two_columns_and_avoids_global_sort(
    spark, untidy_dir, report
):
    result = report(read_trips(spark, untidy_dir))
    plan = get_physical_plan(result)
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) <= 2
    assert (
        "partial_" in plan and "rangepartitioning" not in plan and "Python" not in plan
    )
    assert count_nodes(result, "Exchange") <= 3


def test_routes_are_sorted_by_count_descending_with_nulls_last(trips):
    assert arrow_to_tuples(standard.route_counts(trips).toArrow()) == [
        (1, "2", 4),
        (2, "10", 4),
        (3, None, 1),
        (4, "9", 1),
        (5, "9", 1),
        (None, "Event", 1),
    ]
