from collections import defaultdict

import pytest

from tests.support.compare import sort_rows, nulls_last, collect_rows
from tests.support.rows import JAN_5, JAN_6, make_df, trip, make_trips_df
from tripmart.operators import capping
from tripmart.operators.capping import cap_per_day, validate_row_cap, take_earliest
from tripmart.sources.lake import to_lake_rows
from tripmart.sources.tables import read_trips


def capped_by_sorting(rows, row_cap):
    rows_by_day = defaultdict(list)
    for row in sorted(rows, key=lambda row: nulls_last((row[3], *row))):
        rows_by_day[row[3].date()].append(row)
    return sort_rows(
        row for day_rows in rows_by_day.values() for row in day_rows[:row_cap]
    )


@pytest.mark.parametrize("row_cap", [0, 1, 150, 1000, 1001, 10**12, None])
def test_cap_per_day_matches_sort_based_reference(spark, untidy_dir, row_cap):
    trips = to_lake_rows(read_trips(spark, untidy_dir)).repartition(5)
    assert collect_rows(cap_per_day(trips, row_cap)) == capped_by_sorting(
        collect_rows(trips), row_cap
    )


def test_cap_is_exact_when_cutoff_minute_exceeds_max_ties_per_task(
    spark, untidy_dir, no_broadcast, monkeypatch
):
    monkeypatch.setattr(capping, "MAX_TIES_PER_TASK", 1)
    trips = to_lake_rows(read_trips(spark, untidy_dir))
    assert collect_rows(cap_per_day(trips, 1010)) == capped_by_sorting(
        collect_rows(trips), 1010
    )


def test_take_earliest_applies_exact_cap_per_request_with_duplicate_rows(spark):
    trips = to_lake_rows(
        make_trips_df(spark, *[trip("a")] * 3, trip("b"), trip("c", "2024-01-05 06:00"))
    )
    requests = [("x", JAN_5, 3), ("y", JAN_5, 1), ("z", JAN_6, 9)]
    capped_df = take_earliest(
        trips, make_df(spark, "bucket string, date date, row_cap bigint", *requests)
    )
    assert collect_rows(capped_df, "bucket", "trip_id") == [
        ("x", "a"),
        ("x", "a"),
        ("x", "c"),
        ("y", "c"),
    ]


@pytest.mark.parametrize("row_cap", [-1, 1.0, "10", True, 2**63])
def test_invalid_row_cap_is_rejected(row_cap):
    with pytest.raises(ValueError, match="whole number of zero or more"):
        validate_row_cap(row_cap)
