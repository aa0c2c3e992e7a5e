import math

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.compare import collect_rows
from tests.support.rows import to_datetime, make_df
from tripmart.schema import DECLARED_SCHEMA, conform, project


def test_declared_schema_has_expected_columns():
    assert DECLARED_SCHEMA.simpleString() == (
        "struct<trip_id:string,subscriber_type:string,bikeid:string,start_time:timestamp,start_station_id:bigint,"
        "start_station_name:string,end_time:timestamp,end_station_id:string,end_station_name:string,"
        "duration_minutes:bigint,date:date,hour:string>"
    )


def test_conform_casts_declared_columns_and_passes_others_through(spark):
    schema = "trip_id int, start_station_id string, duration_minutes double, wheels int"
    conformed = conform(
        make_df(spark, schema, (7, "12", 30.0, 2), (8, None, math.nan, 3))
    )
    assert [dtype for _, dtype in conformed.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "int",
    ]
    assert collect_rows(conformed) == [("7", 12, 30, 2), ("8", None, None, 3)]


@pytest.mark.parametrize(
    "kind, value",
    [
        ("timestamp_ntz", to_datetime("2024-01-05 23:30")),
        ("string", "2024-01-05 23:30:00"),
        ("string", "2024-01-06T01:30:00+02:00"),
        ("string", "2024-01-05 23:30:00 UTC"),
    ],
)
def test_conform_treats_naive_timestamps_as_utc(spark, kind, value):
    assert collect_rows(conform(make_df(spark, f"start_time {kind}", (value,)))) == [
        (to_datetime("2024-01-05 23:30"),)
    ]


@pytest.mark.parametrize(
    "kind, value", [("double", 2.5), ("double", math.inf), ("string", "long")]
)
def test_conform_raises_on_lossy_or_invalid_cast(spark, kind, value):
    with pytest.raises(SparkRuntimeException, match="duration_minutes is not a bigint"):
        conform(make_df(spark, f"duration_minutes {kind}", (value,))).collect()


def test_conform_does_not_truncate_decimals(spark):
    assert collect_rows(conform(spark.sql("SELECT 2.00BD AS duration_minutes"))) == [
        (2,)
    ]
    with pytest.raises(SparkRuntimeException, match="not a bigint: 2.50"):
        conform(spark.sql("SELECT 2.50BD AS duration_minutes")).collect()


def test_project_drops_unknown_columns_and_fills_missing_with_null(spark):
    projected = project(
        make_df(spark, "wheels int, trip_id string", (2, "a")), DECLARED_SCHEMA
    )
    assert projected.schema.simpleString() == DECLARED_SCHEMA.simpleString()
    assert collect_rows(projected) == [("a", *[None] * 11)]
