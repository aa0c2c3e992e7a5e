from tests.support.compare import collect_rows
from tests.support.folders import get_data_file_mtimes
from tests.support.rows import (
    JAN_4,
    JAN_5,
    JAN_6,
    trip,
    make_trips_df,
    update,
    make_updates_df,
)
from tripmart.plans.refreshing import build_reports, read_reports, refresh_reports


def test_refresh_recomputes_only_days_with_late_arriving_trips(spark, root):
    duplicates = [trip("a", duration_minutes=10)] * 2
    trips = make_trips_df(
        spark, trip("old", "2024-01-04 07:00"), *duplicates, trip("untimed", None)
    )
    late_update = update(5, "late", "2024-01-05 23:00", duration_minutes=40)
    ignored_updates = [
        update(1, "old", "2024-01-04 08:00"),
        update(2, "untimed"),
        update(3, None),
        update(4, "late", None),
    ]
    updates = make_updates_df(
        spark,
        late_update,
        late_update,
        update(6, "later", "2024-01-06 07:00"),
        *ignored_updates,
    )
    build_reports(trips, root)
    jan_4_mtimes = get_data_file_mtimes(f"{root}/date=2024-01-04")

    assert refresh_reports(trips, updates, root) == [JAN_5, JAN_6]
    expected = [
        (JAN_4, 1, None, 1.0, 0),
        (JAN_5, 2, 20.0, 1.5, 1),
        (JAN_6, 1, None, 1.0, 1),
    ]
    assert collect_rows(read_reports(spark, root)) == expected
    assert get_data_file_mtimes(f"{root}/date=2024-01-04") == jan_4_mtimes

    refreshed_mtimes = get_data_file_mtimes(root)
    assert (
        refresh_reports(trips, updates, root) == []
        and get_data_file_mtimes(root) == refreshed_mtimes
    )


def test_refresh_recomputes_days_with_new_rows_and_keeps_days_missing_from_source(
    spark, root
):
    build_reports(
        make_trips_df(spark, trip("old", "2024-01-04 07:00"), trip("a")), root
    )
    trips = make_trips_df(spark, trip("a"), trip("b"), trip("c", "2024-01-06 07:00"))
    assert refresh_reports(trips, make_updates_df(spark), root) == [JAN_5, JAN_6]
    assert collect_rows(
        read_reports(spark, root), "date", "daily_total_count_trip"
    ) == [(JAN_4, 1), (JAN_5, 2), (JAN_6, 1)]


def test_date_correction_removes_late_trip_from_original_day(spark, root):
    trips = make_trips_df(spark, trip("a"))
    initial_updates = [update(1, "late"), update(2, "alone", "2024-01-04 07:00")]
    build_reports(trips, root)
    refresh_reports(trips, make_updates_df(spark, *initial_updates), root)
    corrections = [
        update(3, "late", "2024-01-06 07:00"),
        update(4, "alone", "2024-01-06 07:00"),
    ]
    refresh_reports(trips, make_updates_df(spark, *initial_updates, *corrections), root)
    assert collect_rows(read_reports(spark, root)) == [
        (JAN_5, 1, None, 1.0, 0),
        (JAN_6, 2, None, 2.0, 2),
    ]
