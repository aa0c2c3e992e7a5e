from functools import partial

import pytest

from tests.support.compare import collect_rows, collect_values
from tests.support.folders import get_data_file_mtimes
from tests.support.rows import trip
from tripmart.streaming.hourly import (
    close_open_windows,
    read_hourly_starts,
    start_hourly_starts,
)


@pytest.fixture
def job(root):
    return partial(start_hourly_starts, root=root)


def start(time_of_day, station_id=1, trip_id="t"):
    return trip(trip_id, f"2024-01-05 {time_of_day}", start_station_id=station_id)


def read_published_counts(spark, root):
    return [
        (station_id, hour.hour, *counts)
        for station_id, hour, *counts in collect_rows(read_hourly_starts(spark, root))
    ]


def test_window_closes_exactly_two_hours_after_window_end(spark, trip_feed, job, root):
    trip_feed.deliver(
        job,
        start("07:10"),
        start("07:20", None),
        start("09:59:59.999999"),
        trip("untimed", None),
    )
    assert read_published_counts(spark, root) == []
    trip_feed.deliver(job, start("07:30"), start("10:00"))
    assert read_published_counts(spark, root) == [(1, 7, 2, 0, 2), (None, 7, 1, 0, 1)]


def test_late_rows_are_stored_separately_without_rewriting_closed_windows(
    spark, trip_feed, job, root
):
    trip_feed.deliver(job, start("07:10"), start("10:00"))
    mtimes_before = get_data_file_mtimes(f"{root}/closed")
    trip_feed.deliver(
        job,
        start("07:59", trip_id="late"),
        start("05:00", trip_id="later"),
        start("08:00"),
    )
    trip_feed.repeat_last_batch(job)
    close_open_windows(spark, root)
    assert read_published_counts(spark, root) == [
        (1, 5, 0, 1, 1),
        (1, 7, 1, 1, 2),
        (1, 8, 1, 0, 1),
        (1, 10, 1, 0, 1),
    ]
    assert collect_values(spark.read.parquet(f"{root}/late"), "trip_id") == [
        "late",
        "later",
    ]
    assert get_data_file_mtimes(f"{root}/closed").items() >= mtimes_before.items()


def test_force_closed_windows_stay_closed_after_restart(spark, trip_feed, job, root):
    trip_feed.deliver(job, start("07:10"))
    for _ in range(2):
        close_open_windows(spark, root)
    trip_feed.deliver(job, start("07:20"), start("08:00"))
    close_open_windows(spark, root)
    assert read_published_counts(spark, root) == [(1, 7, 1, 1, 2), (1, 8, 1, 0, 1)]


def test_batches_that_close_no_windows_leave_no_extra_folders(trip_feed, job, root):
    for _ in range(4):
        trip_feed.land(start("07:10"))
    job(
        trip_feed.stream(batch_bytes=1), checkpoint=trip_feed.checkpoint
    ).awaitTermination()
    assert {name.rpartition("/")[0] for name in get_data_file_mtimes(root)} == {
        "open/slot=0",
        "open/slot=1",
    }
