import pytest

from tests.support.compare import collect_rows
from tests.support.fixtures import sample_dir
from tests.support.plans import get_physical_plan
from tests.support.rows import JAN_5, JAN_6, trip, make_trips_df
from tripmart.quality.profiling import cap_effect_by_day
from tripmart.sources.tables import read_trips


@pytest.mark.parametrize(
    ("row_cap", "dropped", "kept_mean"),
    [
        (0, 5, None),
        (1, 4, 10.0),
        (2, 3, 15.0),
        (3, 2, 15.0),
        (4, 1, 30.0),
        (9, 0, 40.0),
    ],
)
def test_cap_effect_handles_cutoff_before_within_or_after_minute_bucket(
    spark, row_cap, dropped, kept_mean
):
    trips_by_id = {
        "a": ("07:00", 10),
        "b": ("07:01", 20),
        "c": ("07:01", None),
        "d": ("07:01", 60),
        "e": ("09:00", 70),
    }
    rows = [
        trip(trip_id, f"2024-01-05 {time}", duration_minutes=minutes)
        for trip_id, (time, minutes) in trips_by_id.items()
    ]
    effect = cap_effect_by_day(
        make_trips_df(
            spark, *rows, trip("untimed", "2024-01-06 08:00"), trip("x", None)
        ),
        row_cap,
    )
    assert collect_rows(effect.drop("last_kept_start")) == [
        (JAN_5, 5, dropped, 40.0, kept_mean),
        (JAN_6, 1, int(row_cap == 0), None, None),
    ]


def test_cap_effect_rescans_trips_only_once_after_minute_aggregation(spark):
    assert (
        get_physical_plan(
            cap_effect_by_day(read_trips(spark, sample_dir("sf0.001")), 20)
        ).count("trips.parquet")
        == 1
    )
