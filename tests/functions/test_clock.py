import datetime as dt

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import sort_rows, collect_rows
from tests.support.rows import JAN_5, to_datetime, make_df
from tripmart.functions import clock

TIMESTAMPS = st.datetimes(dt.datetime(1900, 1, 1), dt.datetime(2200, 1, 1))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(TIMESTAMPS, min_size=50, max_size=50))
@example(
    [
        to_datetime("1969-12-31 23:59:59.999999"),
        to_datetime("2024-02-29 23:59:59.999999"),
        to_datetime("2024-03-01"),
    ]
)
def test_time_buckets_match_utc_calendar(spark, timestamps):
    day = clock.utc_day("t")
    buckets = make_df(spark, "t timestamp", *((t,) for t in timestamps)).select(
        day.alias("day"),
        clock.utc_month("t").alias("month"),
        clock.zero_pad_hour(clock.utc_hour("t")).alias("hour"),
        clock.hour_start("t").alias("hour_start"),
        clock.add_hours(clock.day_start(day), 12).alias("noon"),
        clock.iso_weekday(day).alias("weekday"),
    )
    hours = [t.replace(minute=0, second=0, microsecond=0) for t in timestamps]
    expected = [
        (
            t.date(),
            t.date().replace(day=1),
            f"{t:%H}",
            t,
            t.replace(hour=12),
            t.isoweekday(),
        )
        for t in hours
    ]
    assert collect_rows(buckets) == sort_rows(expected)


def test_within_days_uses_half_open_interval(spark):
    boundaries = [
        "2024-01-04 23:59:59.999999",
        "2024-01-05",
        "2024-01-05 23:59:59.999999",
        "2024-01-06",
        None,
    ]
    df = make_df(
        spark, "t timestamp", *((to_datetime(boundary),) for boundary in boundaries)
    )
    assert collect_rows(df.filter(clock.within_days(F.col("t"), JAN_5, JAN_5))) == [
        (to_datetime(boundaries[1]),),
        (to_datetime(boundaries[2]),),
    ]


@pytest.mark.parametrize(
    "day",
    [
        "2024-02-30",
        "2024-1-5",
        "20240105",
        "2024-01-05\n",
        "",
        None,
        to_datetime("2024-01-05"),
    ],
)
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError, match="not a real YYYY-MM-DD date"):
        clock.parse_day(day)


def test_parse_day_accepts_strings_and_dates():
    assert clock.parse_day("2024-01-05") == clock.parse_day(JAN_5) == JAN_5
