"""Usage reports by subscription plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.cleaning import normalize_plan_name
from tripmart.functions.clock import iso_weekday, utc_day, utc_hour


def subscriber_usage(trips: DataFrame) -> DataFrame:
    """Return trip volume and mean duration by subscription plan, weekday (1 is Monday) and hour."""
    hourly_usage = (
        trips.filter(F.isnotnull("start_time"))
        .groupBy(
            normalize_plan_name("subscriber_type").alias("plan"),
            iso_weekday(utc_day("start_time")).alias("weekday"),
            utc_hour("start_time").alias("hour"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.avg("duration_minutes").alias("average_duration_minutes"),
        )
    )
    # Each window partition has at most 168 rows, one per hour of the week.
    plan_share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy("plan")
    )
    return hourly_usage.select(
        "plan",
        "weekday",
        "hour",
        "row_count",
        plan_share.alias("plan_share"),
        "average_duration_minutes",
    )
