import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows, collect_values
from tests.support.folders import (
    get_data_file_mtimes,
    list_partition_folders,
    write_rows,
)
from tests.support.plans import get_physical_plan
from tests.support.rows import JAN_4, JAN_5, JAN_6, JAN_7, make_df, trip, make_trips_df
from tripmart.plans.loading import (
    DayLoad,
    backfill,
    load_missing_days,
    load_day,
    filter_trips_between,
)
from tripmart.sources.lake import Lake
from tripmart.sources.listing import list_objects
from tripmart.sources.tables import read_trips


@pytest.fixture
def trips(spark):
    return make_trips_df(
        spark,
        trip("eve", "2024-01-04 23:59:59.999999"),
        trip("first", "2024-01-05 00:00"),
        *[trip("twice")] * 2,
        trip("last", "2024-01-05 23:59:59.999999"),
        trip("next", "2024-01-06 00:00"),
        trip("untimed", None),
    )


def read_stored_ids(spark, root):
    return collect_values(Lake(spark, root).read(), "trip_id")


def test_load_day_writes_rows_for_one_utc_day(spark, trips, root):
    assert load_day(trips, root, "2024-01-05") == DayLoad(JAN_5, 4, 0)
    assert read_stored_ids(spark, root) == ["first", "last", "twice", "twice"]
    assert list_partition_folders(root) == [
        f"date=2024-01-05/hour={hour}" for hour in ("00", "07", "23")
    ]


def test_row_cap_keeps_earliest_rows_and_logs_dropped_count(spark, trips, root, caplog):
    with caplog.at_level(logging.WARNING):
        assert load_day(trips, root, JAN_5, row_cap=2) == DayLoad(JAN_5, 2, 2)
    assert read_stored_ids(spark, root) == ["first", "twice"]
    assert "drops 2 of the 4 trips" in caplog.text


def test_rerun_overwrites_day_and_append_duplicates_rows(spark, trips, root):
    for _ in range(2):
        load_day(trips, root, JAN_6)
    mtimes_before = get_data_file_mtimes(root)
    load_day(trips, root, JAN_6, mode="append")
    assert read_stored_ids(spark, root) == ["next", "next"]
    assert get_data_file_mtimes(root).items() > mtimes_before.items()


def test_reload_drops_stale_hour_partitions_and_preserves_other_days(
    spark, trips, root
):
    backfill(trips, root)
    mtimes_before = get_data_file_mtimes(root)
    load_day(make_trips_df(spark, trip("new")), root, JAN_5)
    assert read_stored_ids(spark, root) == ["eve", "new", "next"]
    assert {
        name for name, _ in get_data_file_mtimes(root).items() & mtimes_before.items()
    } == {n for n in mtimes_before if "01-05" not in n}
    assert len(list_partition_folders(root)) == 3


@pytest.mark.parametrize("day", [JAN_5, JAN_6], ids=["losing hours", "same hours"])
def test_failed_reload_preserves_existing_files(spark, trips, root, day):
    backfill(trips, root)
    mtimes_before = get_data_file_mtimes(root)
    invalid_trips = spark.range(1).select(
        F.lit(f"{day} 00:30").alias("start_time"),
        (F.col("id") + 0.5).alias("duration_minutes"),
    )
    with pytest.raises(Exception, match="duration_minutes is not a bigint"):
        load_day(invalid_trips, root, day)
    assert get_data_file_mtimes(root) == mtimes_before


def test_retry_cleans_up_partial_output_from_crashed_attempt(spark, trips, root):
    write_rows(
        f"{root}/date=2024-01-05/hour=00/published.parquet",
        [trip("first", "2024-01-05 00:00")],
    )
    write_rows(
        f"{root}/date=2024-01-05/_temporary/0/task_1/hour=07/pending.parquet",
        [trip("twice")] * 2,
    )
    load_day(trips, root, JAN_5)
    assert read_stored_ids(spark, root) == ["first", "last", "twice", "twice"]
    assert len(get_data_file_mtimes(root)) == 3


@pytest.mark.parametrize("day, row_cap", [(JAN_7, None), (JAN_5, 0)])
def test_empty_batch_writes_nothing(trips, root, day, row_cap):
    assert load_day(trips, root, day, row_cap).rows_loaded == 0
    assert not Path(root).exists()


def test_empty_rerun_preserves_existing_partition(spark, trips, root):
    load_day(trips, root, JAN_6)
    load_day(make_trips_df(spark), root, JAN_6)
    assert read_stored_ids(spark, root) == ["next"]


@pytest.mark.parametrize(
    "settings",
    [{"day": "2024-02-30"}, {"row_cap": -1}, {"row_cap": "5"}, {"mode": "merge"}],
)
def test_rejects_invalid_settings_before_writing(trips, root, settings):
    with pytest.raises(ValueError):
        load_day(trips, root, **{"day": JAN_5, **settings})
    assert not Path(root).exists()


def test_load_casts_source_columns_to_declared_types(spark, root):
    source_schema = (
        "trip_id int, start_time string, duration_minutes double, wheels int"
    )
    load_day(
        make_df(spark, source_schema, (7, "2024-01-05 07:00:00", 3.0, 2)), root, JAN_5
    )
    [relative_path] = get_data_file_mtimes(root)
    stored_types = [
        str(data_type) for data_type in pq.read_schema(Path(root, relative_path)).types
    ]
    assert stored_types == ["string", "timestamp[us, tz=UTC]", "int64", "int32"]


def test_date_filter_is_pushed_down_to_source(spark, untidy_dir):
    plan = get_physical_plan(
        filter_trips_between(read_trips(spark, untidy_dir), JAN_5, JAN_5)
    )
    assert "GreaterThanOrEqual(start_time" in plan and "LessThan(start_time" in plan


def test_date_filter_prunes_lake_partitions(spark, trips, root):
    lake = backfill(trips, root)
    # Simulate corruption: reading this file would fail.
    Path(root, "date=2024-01-04/hour=23/bad.parquet").write_bytes(b"not Parquet")
    assert collect_values(
        filter_trips_between(lake.read(), JAN_6, JAN_7), "trip_id"
    ) == ["next"]


def test_backfill_matches_daily_loads_and_is_safe_to_rerun(
    spark, trips, root, tmp_path
):
    daily_root = str(tmp_path / "daily")
    for day in (JAN_4, JAN_5, JAN_6):
        load_day(trips, daily_root, day)
    backfill(trips.limit(3), root)
    assert collect_rows(backfill(trips, root).read()) == collect_rows(
        Lake(spark, daily_root).read()
    )
    assert list_partition_folders(root) == list_partition_folders(daily_root)


def test_load_missing_days_skips_days_with_data_files(spark, trips, root):
    load_day(trips, root, JAN_5, row_cap=1)
    mtimes_before = get_data_file_mtimes(root)
    report = load_missing_days(trips, list_objects(spark, root), root, prefix="")
    assert collect_rows(report) == [
        (JAN_4, "loaded", 1, 1, 1),
        (JAN_5, "skipped", 4, 0, 0),
        (JAN_6, "loaded", 1, 1, 1),
    ]
    assert read_stored_ids(spark, root) == ["eve", "first", "next"]
    assert get_data_file_mtimes(root).items() > mtimes_before.items()
