import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.rows import JAN_5, JAN_6
from tripmart.functions.clock import day_start
from tripmart.reports.estimates import (
    approx_frequent_routes,
    estimate_trip_counts,
    store_trip_sketches,
)


def test_daily_sketches_have_bounded_size_and_merge_without_double_counting(
    spark, root
):
    for day, id_range in [
        (JAN_5, (0, 1)),
        (JAN_6, (100_000, 300_000)),
        (JAN_5, (0, 200_000)),
    ]:
        trips = spark.range(*id_range).select(
            F.col("id").cast("string").alias("trip_id")
        )
        store_trip_sketches(trips.withColumn("start_time", day_start(F.lit(day))), root)
    assert collect_rows(
        estimate_trip_counts(spark, root), "level", "row_count", "approx_trip_count"
    ) == [
        ("all", 400_000, pytest.approx(300_000, rel=0.02)),
        *[("day", 200_000, pytest.approx(200_000, rel=0.02))] * 2,
        ("month", 400_000, pytest.approx(300_000, rel=0.02)),
    ]
    assert spark.read.parquet(root).agg(F.max(F.length("sketch"))).first()[0] < 40_000


def test_frequent_routes_exclude_false_positives_from_hash_collisions(spark):
    station_id = (
        F.when(F.col("id") < 1000, -1)
        .when(F.col("id") < 1999, -2)
        .otherwise(F.col("id"))
    )
    trips = spark.range(10_000).select(
        station_id.alias("start_station_id"), F.lit("7").alias("end_station_id")
    )
    assert collect_rows(approx_frequent_routes(trips, one_in=10)) == [
        (-1, "7", 1000, 10_000)
    ]
