"""Trip volume by calendar period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import day_start, hour_start, utc_day, utc_month
from tripmart.reports.standard import daily_trip_count

DAYS_PER_WEEK = 7


def hourly_totals(trips: DataFrame) -> DataFrame:
    """Return additive measures per `hour_start` that roll up to daily, monthly and overall totals.

    Distinct counts are not normally additive, so each trip id is also counted in the first hour it appears in
    within its day (`day_trips`), its month (`month_trips`) and overall (`all_trips`). The ids are then shuffled
    twice instead of once per rollup level. Each id's window partition has at most one row per calendar hour.
    """
    trip_hours = (
        trips.filter(F.isnotnull("start_time"))
        .groupBy("trip_id", hour_start("start_time").alias("hour_start"))
        .agg(F.count("*").alias("row_count"), *duration_totals())
    )
    with_previous_hour = trip_hours.withColumn(
        "before",
        F.lag("hour_start").over(Window.partitionBy("trip_id").orderBy("hour_start")),
    )

    def count_first_occurrences(to_period) -> Column:
        return F.count_if(
            F.isnotnull("trip_id")
            & ~to_period("hour_start").eqNullSafe(to_period("before"))
        )

    return with_previous_hour.groupBy("hour_start").agg(
        *(
            F.sum(measure).alias(measure)
            for measure in ("row_count", "minutes", "timed_rows")
        ),
        F.count("trip_id").alias("hour_trips"),
        count_first_occurrences(utc_day).alias("day_trips"),
        count_first_occurrences(utc_month).alias("month_trips"),
        F.count_if(F.isnotnull("trip_id") & F.isnull("before")).alias("all_trips"),
    )


def duration_totals() -> list[Column]:
    """Return the partial aggregates for `mean_duration`: the sum (`minutes`) and count (`timed_rows`) of durations."""
    return [
        F.sum(F.col("duration_minutes").cast("double")).alias("minutes"),
        F.count("duration_minutes").alias("timed_rows"),
    ]


def mean_duration() -> Column:
    """Return the mean duration from the `duration_totals` columns, or null if there are no durations."""
    return F.try_divide(F.sum("minutes"), F.sum("timed_rows"))


def trip_calendar_rollup(trips: DataFrame) -> DataFrame:
    """Roll up row count, distinct trips and mean duration by hour, day, month and overall into one dashboard table."""

    def rollup_level(name: str, period_start: Column) -> Column:
        return F.struct(
            F.lit(name).alias("level"),
            period_start.alias("period_start"),
            F.col(f"{name}_trips").alias("trips"),
        )

    levels = F.array(
        rollup_level("hour", F.col("hour_start")),
        rollup_level("day", day_start(utc_day("hour_start"))),
        rollup_level("month", day_start(utc_month("hour_start"))),
        rollup_level("all", F.lit(None).cast("timestamp")),
    )
    return (
        hourly_totals(trips)
        .select("*", F.inline(levels))
        .groupBy("level", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("trips").alias("trip_count"),
            mean_duration().alias("average_duration_minutes"),
        )
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return gap-filled daily distinct trip counts, with the seven-day moving average and week-over-week change."""
    daily_counts = daily_trip_count(trips.filter(F.isnotnull("start_time"))).toDF(
        "date", "trips"
    )
    date_spine = daily_counts.agg(
        F.sequence(F.min(F.unix_date("date")), F.max(F.unix_date("date"))).alias("days")
    ).select(F.posexplode("days").alias("days_before", "day"))

    # Explode each day's count over that day and the next seven to avoid an unpartitioned window.
    day_offset = F.col("age")
    rolling_totals = (
        daily_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK)))
        )
        .groupBy((F.unix_date("date") + day_offset).alias("day"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("trips"))).alias("today"),
            F.sum(F.when(day_offset < DAYS_PER_WEEK, F.col("trips"))).alias(
                "this_week"
            ),
            F.sum(F.when(day_offset == DAYS_PER_WEEK, F.col("trips"))).alias(
                "week_ago"
            ),
        )
    )
    day_index = F.col("days_before")
    return (
        date_spine.join(rolling_totals, "day", "left")
        .fillna(0, ["today", "this_week", "week_ago"])
        .select(
            F.date_from_unix_date("day").alias("date"),
            F.col("today").alias("trip_count"),
            (F.col("this_week") / F.least(day_index + 1, F.lit(DAYS_PER_WEEK))).alias(
                "mean_7_days"
            ),
            F.when(
                day_index >= DAYS_PER_WEEK, F.col("today") - F.col("week_ago")
            ).alias("week_change"),
        )
    )
