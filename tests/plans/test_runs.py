from pathlib import Path

import pytest

from tests.support.compare import collect_rows
from tests.support.folders import write_rows
from tests.support.plans import get_physical_plan
from tests.support.rows import JAN_5, JAN_6, to_datetime, trip, make_trips_df
from tripmart.plans import runs
from tripmart.plans.daily import lagged_day
from tripmart.plans.loading import load_day
from tripmart.plans.runs import replay_runs
from tripmart.schema import RUN_SCHEMA
from tripmart.session import create_small_dataframe
from tripmart.sources.lake import Lake
from tripmart.sources.tables import read_trips

RUN_DATE = "2024-07-23"


@pytest.fixture
def trips(spark):
    start_times = [
        "2024-01-05 01:00",
        "2024-01-05 02:00",
        "2024-01-05 03:00",
        "2024-01-06 01:00",
    ]
    return make_trips_df(
        spark, *(trip(str(trip_id), start) for trip_id, start in enumerate(start_times))
    )


def make_runs_df(spark, *run_configs):
    rows = (
        {
            "run_id": run_id,
            "execution_date": to_datetime(RUN_DATE),
            "bucket_name": bucket,
            "days_ago": lag,
            "row_limit": row_cap,
        }
        for run_id, (bucket, lag, row_cap) in enumerate(run_configs)
    )
    return create_small_dataframe(spark, rows, RUN_SCHEMA)


def test_replay_matches_sequential_loads(spark, trips, root, tmp_path):
    run_configs = [
        ("main", "200", "9"),
        ("007", "200", "1"),
        ("main", "200", "2"),
        ("main", "200", "0"),
        ("7", "199", "9"),
    ]
    outcomes = replay_runs(make_runs_df(spark, *run_configs), trips, root)
    assert collect_rows(outcomes) == [
        (0, "loaded", JAN_5, 3, 2),
        (1, "loaded", JAN_5, 1, 1),
        (2, "loaded", JAN_5, 2, 2),
        (3, "empty", JAN_5, 0, 2),
        (4, "loaded", JAN_6, 1, 1),
    ]
    for bucket, lag, row_cap in run_configs:
        load_day(
            trips, str(tmp_path / bucket), lagged_day(RUN_DATE, int(lag)), int(row_cap)
        )
    for bucket in ("main", "007", "7"):
        replayed_lake = Lake(spark, f"{root}/bucket={bucket}")
        sequential_lake = Lake(spark, str(tmp_path / bucket))
        assert collect_rows(replayed_lake.read()) == collect_rows(
            sequential_lake.read()
        )


def test_rejected_runs_write_nothing_and_do_not_block_valid_runs(spark, trips, root):
    invalid_configs = [
        ("../main", None, None),
        ("a", " 200", None),
        ("b", None, "1e3"),
        ("c", None, "5\n"),
        ("", None, None),
    ]
    outcomes = collect_rows(
        replay_runs(
            make_runs_df(spark, *invalid_configs, (None, None, None)), trips, root
        )
    )
    assert outcomes == [
        *((run_id, "rejected", None, 0, 0) for run_id in range(5)),
        (5, "loaded", JAN_5, 3, 3),
    ]
    assert [path.name for path in Path(root).glob("bucket=*")] == ["bucket=main"]


def test_replay_overwrites_entire_day_in_target_bucket_only(spark, trips, root):
    replay_runs(make_runs_df(spark, ("a", None, None), ("b", None, None)), trips, root)
    replay_runs(make_runs_df(spark, ("a", None, "1")), trips, root)
    assert [
        Lake(spark, f"{root}/bucket={bucket}").read().count() for bucket in "ab"
    ] == [1, 3]


def test_replay_reads_only_requested_days_from_source_and_lakes(
    spark, untidy_dir, root, monkeypatch
):
    write_rows(f"{root}/bucket=main/date=2024-01-04/hour=07/other.parquet", [trip("a")])
    plans = []
    original_minute_counts = runs.minute_counts
    monkeypatch.setattr(
        runs,
        "minute_counts",
        lambda df: plans.append(get_physical_plan(df)) or original_minute_counts(df),
    )
    outcomes = replay_runs(
        make_runs_df(spark, ("main", "200", "5")), read_trips(spark, untidy_dir), root
    )
    assert (
        "GreaterThanOrEqual(start_time" in plans[0]
        and "LessThan(start_time" in plans[0]
    )
    assert not any("2024-01-04" in path for path in outcomes.inputFiles())
