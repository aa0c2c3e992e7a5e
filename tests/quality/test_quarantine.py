import pytest

from tests.support.compare import collect_rows
from tests.support.rows import JAN_5, JAN_6, trip, make_trips_df
from tripmart.quality.quarantine import count_verdicts, load_with_quarantine
from tripmart.schema import TRIP_SCHEMA
from tripmart.sources.lake import Lake


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def test_routes_rows_unchanged_to_lake_or_quarantine_with_first_failed_check(
    spark, root, quarantine
):
    trips = make_trips_df(
        spark,
        trip(None, None),
        trip("  ", duration_minutes=-1),
        trip("early", end="2024-01-05 06:59", duration_minutes=-1),
        trip("negative", duration_minutes=-1),
        *[trip("\t", end="2024-01-05 07:00", duration_minutes=0)] * 2,
    )
    load_with_quarantine(trips, root, quarantine)
    quarantined = spark.read.parquet(quarantine)
    assert dict(collect_rows(quarantined, "trip_id", "verdict")) == {
        None: "no_start_time",
        "  ": "no_trip_id",
        "early": "ends_before_start",
        "negative": "negative_duration",
    }
    assert collect_rows(
        Lake(spark, root).read(TRIP_SCHEMA).union(quarantined.select(trips.columns))
    ) == collect_rows(trips)


def test_rerun_moves_trips_between_lake_and_quarantine(spark, root, quarantine):
    for duration_a, duration_b in [(-1, 1), (1, -1)]:
        trips = make_trips_df(
            spark,
            trip("a", duration_minutes=duration_a),
            trip("b", "2024-01-06", duration_minutes=duration_b),
        )
        load_with_quarantine(trips, root, quarantine)
    assert collect_rows(count_verdicts(spark, root, quarantine)) == [
        (JAN_5, "loaded", 1),
        (JAN_6, "negative_duration", 1),
    ]


def test_rejects_quarantine_path_inside_lake(spark, root):
    with pytest.raises(ValueError, match="must lie outside"):
        load_with_quarantine(make_trips_df(spark), root, f"{root}/quarantine")
