"""Profile the source data and measure the effect of the load settings on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import utc_day
from tripmart.operators.capping import DEFAULT_ROW_CAP, measure_cap
from tripmart.session import create_small_dataframe
from tripmart.sources.lake import to_lake_rows


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus empty count and max length for strings.

    The columns are unpivoted in a single scan, and every metric is derived from the counts per column and value.
    """

    def to_cell_struct(position: int, name: str, dtype: str) -> Column:
        # Use epoch micros for timestamps: as strings, distinct instants in a repeated DST hour would be equal.
        to_number = {"bigint": F.col, "timestamp": F.unix_micros}.get(dtype)
        text, number = (
            (F.lit(None), to_number(name)) if to_number else (F.col(name), F.lit(None))
        )
        return F.struct(
            F.lit(position).alias("position"),
            text.cast("string").alias("text"),
            number.cast("bigint").alias("number"),
        )

    columns = [
        (position, name, dtype) for position, (name, dtype) in enumerate(rows.dtypes)
    ]
    is_null = F.isnull("text") & F.isnull("number")
    occurrences = F.col("count")
    column_stats = (
        rows.select(F.inline(F.array(*(to_cell_struct(*column) for column in columns))))
        .groupBy("position", "text", "number")
        .count()
        .groupBy("position")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(F.when(is_null, occurrences)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.sum(F.when(F.col("text") == "", occurrences)).alias("empty_count"),
            F.max(F.length("text")).cast("bigint").alias("max_length"),
        )
    )
    metadata_rows = (
        {"position": p, "column_name": name, "is_text": dtype == "string"}
        for p, name, dtype in columns
    )
    column_metadata = create_small_dataframe(
        rows.sparkSession,
        metadata_rows,
        "position int, column_name string, is_text boolean",
    )
    return column_metadata.join(column_stats, "position", "left").select(
        "column_name",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        F.when(F.col("is_text"), F.zeroifnull("empty_count")).alias("empty_count"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def late_arrival_profile(updates: DataFrame) -> DataFrame:
    """Count updates by days since their trip, with the cumulative share that a load with that lag would capture."""
    days_late = F.datediff(utc_day("received_at"), utc_day("start_time")).alias(
        "days_late"
    )
    delay_counts = (
        updates.filter(F.isnotnull("start_time"))
        .groupBy(days_late)
        .agg(F.count_distinct("update_id").alias("update_count"))
    )
    # This unpartitioned window has one row per delay in days, so it is bounded by the date range, not the feed size.
    delay_window = Window.orderBy("days_late")
    running_total = F.sum("update_count").over(
        delay_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("update_count").over(
        delay_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return delay_counts.withColumn("share_covered", running_total / total)


def cap_effect_by_day(trips: DataFrame, row_cap: int = DEFAULT_ROW_CAP) -> DataFrame:
    """Return, per day, the number of rows that the row cap drops and the mean duration with and without it."""
    all_minute_totals, kept_minute_totals = measure_cap(
        to_lake_rows(trips).drop("hour"),
        row_cap,
        F.count("*").alias("trips"),
        F.count("duration_minutes").alias("timed_trips"),
        F.sum(F.col("duration_minutes").cast("double")).alias("ridden"),
        F.max("start_time").alias("last_start"),
    )
    mean_duration = F.try_divide(F.sum("ridden"), F.sum("timed_trips"))
    source_stats = all_minute_totals.groupBy("date").agg(
        F.sum("trips").alias("source_rows"), mean_duration.alias("full_mean_minutes")
    )
    last_start = F.max("last_start").alias("last_kept_start")
    capped_stats = kept_minute_totals.groupBy("date").agg(
        last_start, mean_duration.alias("kept_mean_minutes")
    )
    dropped_rows = F.greatest(F.col("source_rows") - row_cap, F.lit(0)).alias(
        "dropped_rows"
    )
    return source_stats.join(capped_stats, "date", "left").select(
        "date",
        "source_rows",
        dropped_rows,
        "last_kept_start",
        "full_mean_minutes",
        "kept_mean_minutes",
    )
