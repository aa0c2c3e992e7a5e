from tests.support.compare import collect_rows, collect_values
from tests.support.folders import get_data_file_mtimes
from tests.support.rows import trip, make_trips_df
from tripmart.maintenance.syncing import sync_lake
from tripmart.plans.loading import backfill
from tripmart.schema import TRIP_SCHEMA


def make_trip_in_hour(hour, trip_id="t", **overrides):
    return trip(trip_id, f"2024-01-05 {hour:02}:00", **overrides)


def test_sync_rewrites_only_changed_hourly_partitions(spark, root, table):
    unchanged_trips = [
        make_trip_in_hour(1),
        make_trip_in_hour(1),
        make_trip_in_hour(1, None),
    ]
    stale_trips = [
        *[make_trip_in_hour(2)] * 2,
        make_trip_in_hour(3, bikeid="7"),
        make_trip_in_hour(4),
        *[make_trip_in_hour(6, "a")] * 2,
    ]
    source_df = make_trips_df(
        spark,
        *unchanged_trips,
        make_trip_in_hour(2),
        make_trip_in_hour(3, subscriber_type="7"),
        make_trip_in_hour(5),
        *[make_trip_in_hour(6, "b")] * 2,
    )
    lake = backfill(
        make_trips_df(spark, *unchanged_trips[::-1], *stale_trips), root, table
    )
    unchanged_mtimes = get_data_file_mtimes(f"{root}/date=2024-01-05/hour=01")

    assert collect_rows(sync_lake(source_df, root, table).drop("date")) == [
        ("01", "kept", 3, 3),
        ("02", "replaced", 2, 1),
        ("03", "replaced", 1, 1),
        ("04", "removed", 1, 0),
        ("05", "loaded", 0, 1),
        ("06", "replaced", 2, 2),
    ]
    assert collect_rows(lake.read(TRIP_SCHEMA)) == collect_rows(
        source_df
    ) and collect_rows(spark.table(table)) == collect_rows(lake.read())
    assert get_data_file_mtimes(f"{root}/date=2024-01-05/hour=01") == unchanged_mtimes

    synced_mtimes = get_data_file_mtimes(root)
    assert (
        collect_values(sync_lake(source_df, root), "action") == ["kept"] * 5
        and get_data_file_mtimes(root) == synced_mtimes
    )
