"""Load trips into the lake, quarantining rows that can't be partitioned or that fail validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import utc_day
from tripmart.schema import conform
from tripmart.sources.lake import (
    Lake,
    collect_distinct_dates,
    to_lake_rows,
    require_disjoint_paths,
)

LOADED = "loaded"


def verdict() -> Column:
    """Return the first validation rule that a trip fails, or 'loaded'. A null end time or duration is valid."""
    return (
        F.when(F.isnull("start_time"), "no_start_time")
        .when(F.isnull("trip_id") | (F.trim("trip_id") == ""), "no_trip_id")
        .when(F.col("end_time") < F.col("start_time"), "ends_before_start")
        .when(F.col("duration_minutes") < 0, "negative_duration")
        .otherwise(LOADED)
    )


def load_with_quarantine(trips: DataFrame, root: str, quarantine_root: str) -> None:
    """Write valid trips to the lake, and invalid trips to the quarantine along with their `verdict`.

    Both are overwritten for each day in `trips`, so a rerun removes corrected trips from the quarantine.
    Archived months are skipped.
    """
    spark = trips.sparkSession
    require_disjoint_paths(spark, root, quarantine_root)
    lake = Lake(spark, root)
    quarantine = Lake.by_day(spark, quarantine_root)
    classified_trips = conform(trips).withColumns(
        {"verdict": verdict(), "date": utc_day("start_time")}
    )
    classified_trips = classified_trips.filter(F.isnull("date") | lake.is_open())
    is_rerun = not (lake.is_empty() and quarantine.is_empty())
    days = collect_distinct_dates(classified_trips) if is_rerun else []
    is_valid = F.col("verdict") == LOADED
    quarantine.replace_days(classified_trips.filter(~is_valid), days)
    lake.replace_days(
        to_lake_rows(classified_trips.filter(is_valid).drop("verdict")), days
    )


def count_verdicts(spark: SparkSession, root: str, quarantine_root: str) -> DataFrame:
    """Count the rows in the lake and its quarantine by date and verdict."""
    loaded = Lake(spark, root).read().select("date", F.lit(LOADED).alias("verdict"))
    quarantined = Lake.by_day(spark, quarantine_root).read("date date, verdict string")
    return (
        loaded.unionByName(quarantined)
        .groupBy("date", "verdict")
        .agg(F.count("*").alias("row_count"))
    )
