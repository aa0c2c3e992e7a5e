"""Test repairs against real files, checking their output and that the source lake is unchanged."""

import math
import uuid

import pytest

from tests.support.compare import collect_rows, collect_values
from tests.support.folders import (
    get_data_file_mtimes,
    list_partition_folders,
    write_rows,
)
from tests.support.rows import JAN_5, JAN_6, trip, make_trips_df
from tripmart.maintenance.compaction import compact
from tripmart.maintenance.drift import conform_drifted, conform_lake
from tripmart.maintenance.placement import repair_misplaced
from tripmart.maintenance.reconciling import reconcile
from tripmart.maintenance.reruns import drop_rerun_duplicates
from tripmart.maintenance.verification import RowMismatchError, require_same_rows
from tripmart.plans.loading import load_day
from tripmart.schema import DRIFTED_SCHEMA, TRIP_SCHEMA
from tripmart.sources.lake import Lake
from tripmart.sources.layouts import read_object_rows
from tripmart.sources.listing import list_objects
from tripmart.sources.validation import validate_lake

PARTITION = "date=2024-01-05/hour=07"
DRIFTED_FILE_SCHEMA = DRIFTED_SCHEMA[1:]


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "repaired")


@pytest.fixture
def apart(tmp_path):
    return str(tmp_path / "apart")


def read_listing_and_rows(spark, root):
    return list_objects(spark, root), read_object_rows(spark, root)


def test_dropping_rerun_duplicates_reconciles_lake_with_source(
    spark, root, target, apart
):
    trips = make_trips_df(
        spark, *[trip("a")] * 3, trip("b"), trip(None), trip("c", "2024-01-06 07:00")
    )
    for day, row_cap in [(JAN_5, 2), (JAN_5, None), (JAN_6, None), (JAN_5, None)]:
        load_day(trips, root, day, row_cap, mode="append")
    differences = reconcile(trips, Lake(spark, root).read())
    assert collect_rows(differences) == [
        (JAN_5, 5, 12, 0, 7, False),
        (JAN_6, 1, 1, 0, 0, True),
    ]

    mtimes_before = get_data_file_mtimes(root)
    report = drop_rerun_duplicates(*read_listing_and_rows(spark, root), target, apart)
    assert collect_rows(report) == [(JAN_5, "07", 3, 12, 5), (JAN_6, "07", 1, 1, 1)]
    assert collect_rows(Lake(spark, target).read(TRIP_SCHEMA)) == collect_rows(trips)
    assert get_data_file_mtimes(root) == mtimes_before


def test_deduplicated_rows_with_null_start_time_are_quarantined(
    spark, root, target, apart
):
    for num_copies in (1, 2):
        write_rows(
            f"{root}/{PARTITION}/part-{uuid.UUID(int=num_copies)}.parquet",
            [trip("untimed", None)] * num_copies,
        )
    assert collect_rows(
        drop_rerun_duplicates(*read_listing_and_rows(spark, root), target, apart)
    ) == [(None, None, 2, 3, 2)]
    assert collect_values(spark.read.parquet(apart), "trip_id") == ["untimed"] * 2


def test_misplaced_rows_move_to_start_time_partition(spark, root, target, apart):
    write_rows(
        f"{root}/{PARTITION}/a.parquet",
        [trip("right"), trip("early", "2024-01-05 13:00"), trip("none", None)],
    )
    write_rows(f"{root}/date=2024-01-05/hour=7/b.parquet", [trip("unpadded")] * 2)
    assert collect_rows(
        repair_misplaced(*read_listing_and_rows(spark, root), target, apart, prefix="")
    ) == [
        (PARTITION, "date=2024-01-05/hour=13", 1, 1),
        (PARTITION, "quarantine", 1, 1),
        ("date=2024-01-05/hour=7", PARTITION, 2, 1),
    ]
    assert list_partition_folders(target) == [PARTITION, "date=2024-01-05/hour=13"]
    assert collect_values(Lake(spark, target).read(hours=[7]), "trip_id") == [
        "right",
        "unpadded",
        "unpadded",
    ]
    assert collect_values(spark.read.parquet(apart), "trip_id") == ["none"]


@pytest.mark.parametrize(
    "after", ["a", "aabb", "abb"], ids=["lost", "doubled", "changed"]
)
def test_require_same_rows_raises_on_mismatch(spark, after):
    original_df = make_trips_df(spark, *map(trip, "aab"))
    require_same_rows(original_df, make_trips_df(spark, *map(trip, "baa")), "the copy")
    with pytest.raises(RowMismatchError, match="the copy"):
        require_same_rows(
            original_df, make_trips_df(spark, *map(trip, after)), "the copy"
        )


def test_lake_with_schema_drift_passes_validation_after_conforming(
    spark, root, target, apart
):
    durations = {"whole": 3.0, "missing": math.nan, "half": 2.5}
    rows = [
        trip(trip_id, bike_id="007", duration_minutes=minutes)
        for trip_id, minutes in durations.items()
    ]
    write_rows(f"{root}/{PARTITION}/a.parquet", rows, DRIFTED_FILE_SCHEMA)
    conform_drifted(read_object_rows(spark, root), target, apart)
    assert {column.status for column in validate_lake(spark, target).columns} == {"ok"}
    conformed = collect_rows(
        Lake(spark, target).read(), "trip_id", "bikeid", "duration_minutes"
    )
    assert conformed == [("missing", "007", None), ("whole", "007", 3)]
    assert collect_rows(
        spark.read.parquet(apart), "bike_id", "duration_minutes", "status"
    ) == [("007", 2.5, "bad_number")]


def test_conform_lake_handles_mixed_valid_and_drifted_files(spark, root, target, apart):
    write_rows(
        f"{root}/{PARTITION}/a.parquet",
        [trip("drifted", bike_id="1", duration_minutes=3.0)],
        DRIFTED_FILE_SCHEMA,
    )
    valid_trip = trip(
        "sound", bikeid="2", duration_minutes=2**53 + 1, bike_type="cargo"
    )
    write_rows(f"{root}/{PARTITION}/b[1].parquet", [valid_trip])
    conform_lake(spark, root, target, apart)
    conformed = collect_rows(
        Lake(spark, target).read(TRIP_SCHEMA),
        "trip_id",
        "bikeid",
        "duration_minutes",
        "bike_type",
    )
    assert conformed == [("drifted", "1", 3, None), ("sound", "2", 2**53 + 1, "cargo")]


def test_corrupt_nonempty_file_raises_error_with_file_name(spark, root):
    valid_file = write_rows(f"{root}/{PARTITION}/a.parquet", [trip("a")])
    # Simulate a truncated upload.
    valid_file.with_name("cut.parquet").write_bytes(valid_file.read_bytes()[:-9])
    with pytest.raises(ValueError, match="hour=07/cut.parquet is unreadable"):
        read_object_rows(spark, root)


def test_compaction_counts_empty_files_and_logs_skipped_files(
    spark, root, target, caplog
):
    write_rows(f"{root}/{PARTITION}/a.parquet", [trip("a")]).with_name(
        "failed.parquet"
    ).touch()
    write_rows(f"{root}/date=2024-01-05/loose.parquet", [trip("b")])
    assert collect_rows(
        compact(*read_listing_and_rows(spark, root), target, prefix=""),
        "files_before",
        "row_count",
    ) == [(2, 1)]
    assert "date=2024-01-05/loose.parquet" in caplog.text


def test_compaction_merges_files_without_moving_rows_between_partitions(
    spark, root, target
):
    write_rows(
        f"{root}/{PARTITION}/a.parquet",
        [trip("a"), trip("elsewhere", "2024-01-06 01:00")],
    )
    write_rows(f"{root}/date=2024-01-05/hour=7/b.parquet", [trip("a")])
    write_rows(f"{root}/date=2024-01-05/hour=08/empty.parquet", [])
    report = compact(*read_listing_and_rows(spark, root), target, prefix="")
    assert collect_rows(report, "hour", "files_before", "row_count", "files_after") == [
        ("07", 2, 3, 1),
        ("08", 1, 0, 0),
    ]
    assert collect_rows(Lake(spark, target).read()) == collect_rows(
        Lake(spark, root).read()
    )
    assert len(get_data_file_mtimes(target)) == 1


def test_large_partition_is_compacted_by_multiple_tasks(
    spark, root, target, no_broadcast
):
    for file_index in range(10):
        write_rows(
            f"{root}/{PARTITION}/{file_index}.parquet",
            [trip(f"{file_index}-{row_index}") for row_index in range(60)],
        )
    report = compact(
        *read_listing_and_rows(spark, root), target, prefix="", rows_per_file=100
    )
    [(row_count, files_after)] = collect_rows(report, "row_count", "files_after")
    assert row_count == 600 and 2 < files_after <= 6
