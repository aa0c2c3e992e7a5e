from tests.support.compare import collect_rows
from tests.support.rows import JAN_5, trip, make_trips_df, update, make_updates_df
from tripmart.quality.corrections import preview_merge


def test_merge_preview_counts_each_trip_once_by_most_significant_change(spark):
    stale_rows = [
        trip("day", "2024-01-06 07:00"),
        trip("hour", "2024-01-05 06:59"),
        trip("value", bikeid="7"),
    ]
    trips = make_trips_df(
        spark,
        *map(trip, ["day", "hour", "value", "same", "same"]),
        *stale_rows,
        trip("new", None)
    )
    latest_updates = [
        update(10 + i, trip_id)
        for i, trip_id in enumerate(["day", "hour", "value", "same", "new"])
    ]
    updates = make_updates_df(
        spark,
        *latest_updates * 2,
        update(1, "same", bikeid="outdated"),
        update(99, None)
    )
    assert collect_rows(preview_merge(trips, updates)) == [
        (JAN_5, "corrected", 1, 2),
        (JAN_5, "inserted", 1, 0),
        (JAN_5, "other_day", 1, 2),
        (JAN_5, "other_hour", 1, 2),
        (JAN_5, "unchanged", 1, 2),
    ]
