import pytest

from tests.support.compare import collect_rows, collect_values
from tests.support.folders import get_data_file_mtimes
from tests.support.rows import trip, make_trips_df
from tripmart.maintenance.archiving import archive_months, read_archive
from tripmart.maintenance.syncing import sync_lake
from tripmart.maintenance.verification import RowMismatchError
from tripmart.plans.loading import backfill, load_missing_days, load_day
from tripmart.sources.lake import Lake
from tripmart.sources.listing import list_objects

CLOSED_PERIOD_TRIPS = [
    trip("eve", "2023-12-31 23:59:59.999999", bike_type="cargo"),
    trip(None),
    trip(None),
    trip("b", "2024-01-31"),
]


@pytest.fixture
def archive_root(tmp_path):
    return str(tmp_path / "archive")


@pytest.fixture
def archive(spark, root, archive_root, table):
    backfill(
        make_trips_df(spark, *CLOSED_PERIOD_TRIPS, trip("open", "2024-02-01")),
        root,
        table,
    )
    return lambda: archive_months(spark, root, archive_root, "2024-02-20", table)


def test_archiving_moves_closed_months_out_of_lake_and_table_idempotently(
    spark, root, archive_root, table, archive, tmp_path
):
    open_month_mtimes = {
        name: mtime
        for name, mtime in get_data_file_mtimes(root).items()
        if "2024-02" in name
    }
    assert archive() == {"2023-12": 1, "2024-01": 3}
    assert collect_rows(read_archive(spark, archive_root)) == collect_rows(
        make_trips_df(spark, *CLOSED_PERIOD_TRIPS)
    )
    assert collect_rows(spark.sql(f"SHOW PARTITIONS {table}")) == [
        ("date=2024-02-01/hour=00",)
    ]
    assert get_data_file_mtimes(root) == open_month_mtimes

    mtimes_before = get_data_file_mtimes(tmp_path)
    assert archive() == {} and get_data_file_mtimes(tmp_path) == mtimes_before


def test_archived_months_are_not_reloaded(spark, root, archive):
    archive()
    source_df = make_trips_df(
        spark,
        *CLOSED_PERIOD_TRIPS,
        trip("open", "2024-02-01"),
        trip("new", "2024-02-02"),
    )
    assert (
        load_missing_days(source_df, list_objects(spark, root), root, prefix="")
        .filter("action = 'loaded'")
        .count()
        == 1
    )
    assert collect_values(sync_lake(source_df, root), "action") == ["kept", "kept"]
    assert collect_values(backfill(source_df, root).read(), "trip_id") == [
        "new",
        "open",
    ]
    with pytest.raises(ValueError, match="has been archived"):
        load_day(source_df, root, "2024-01-05")


def test_retry_after_cleanup_failure_does_not_lose_or_duplicate_rows(
    spark, root, archive_root, archive, monkeypatch
):
    original_clear = Lake._clear

    def fail_on_last_day(lake, folder):
        if folder == "date=2024-01-31":
            raise OSError("the application died")
        original_clear(lake, folder)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Lake, "_clear", fail_on_last_day)
        archive()
    load_day(make_trips_df(spark, trip("late")), root, "2024-01-05", mode="append")
    assert archive() == {"2024-01": 2}
    assert collect_values(read_archive(spark, archive_root), "trip_id") == [
        "b",
        "eve",
        "late",
        None,
        None,
    ]
    assert collect_values(Lake(spark, root).read(), "trip_id") == ["open"]


def test_lake_is_unchanged_when_archive_is_missing_rows(root, archive, monkeypatch):
    mtimes_before = get_data_file_mtimes(root)
    original_overwrite = Lake._overwrite
    monkeypatch.setattr(
        Lake, "_overwrite", lambda lake, df: original_overwrite(lake, df.distinct())
    )
    with pytest.raises(RowMismatchError, match="2024-01"):
        archive()
    assert get_data_file_mtimes(root) == mtimes_before
