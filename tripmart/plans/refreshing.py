"""Incrementally maintain the daily report table by recomputing only the days whose input has changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import utc_day, utc_hour
from tripmart.functions.rows import group_checksum
from tripmart.operators.skew import lookup_join
from tripmart.plans.loading import filter_trips_between
from tripmart.plans.merging import get_latest_versions
from tripmart.sources.lake import Lake, collect_distinct_dates, date_in
from tripmart.sources.scratch import materialize, scratch_scope

_REPORT_SCHEMA = (
    "date date, daily_total_count_trip bigint, daily_average_duration_minutes double, "
    "daily_hourly_average_trip double, late_rows bigint"
)
# Stored with each day's report to detect changes in its input.
_FINGERPRINT_SCHEMA = "date date, row_count bigint, late_digest decimal(38, 0)"
_INPUT_COLUMNS = ("trip_id", "start_time", "duration_minutes")


def build_reports(trips: DataFrame, root: str) -> None:
    """Write the daily reports for every day in `trips`, partitioned by day."""
    Lake.by_day(trips.sparkSession, root).replace_days(
        _aggregate_daily_reports(_prepare_report_inputs(trips, late=False))
    )


def refresh_reports(trips: DataFrame, updates: DataFrame, root: str) -> list[dt.date]:
    """Refresh the reports from the source and the full update feed, and return the recomputed days.

    A day is recomputed if it is missing from the table, or if its row count or its late-arriving trips have
    changed. If no day is stale, no files are modified. Days that have only aged out of the source keep their
    reports.
    """
    spark = trips.sparkSession
    with scratch_scope(spark):
        late_trips = materialize(
            _prepare_report_inputs(
                find_late_trips(trips, updates.select("update_id", *_INPUT_COLUMNS)),
                late=True,
            )
        )
        current_fingerprints = (
            _prepare_report_inputs(trips, late=False)
            .unionByName(late_trips)
            .groupBy("date")
            .agg(*_fingerprint_aggregates())
        )
        stored_fingerprints = (
            Lake.by_day(spark, root)
            .read(_FINGERPRINT_SCHEMA)
            .toDF("date", "rows_before", "digest_before")
        )
        row_count_changed = F.col("row_count") != F.zeroifnull("rows_before")
        late_trips_changed = F.zeroifnull("late_digest") != F.zeroifnull(
            "digest_before"
        )
        stale_days = collect_distinct_dates(
            current_fingerprints.join(stored_fingerprints, "date", "full").filter(
                row_count_changed | late_trips_changed
            )
        )
        if stale_days:
            report_inputs = (
                _prepare_report_inputs(
                    filter_trips_between(trips, stale_days[0], stale_days[-1]),
                    late=False,
                )
                .unionByName(late_trips)
                .filter(date_in(stale_days))
            )
            Lake.by_day(spark, root).replace_days(
                materialize(_aggregate_daily_reports(report_inputs)), stale_days
            )
    return stale_days


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored reports, one row per day."""
    return Lake.by_day(spark, root).read(_REPORT_SCHEMA)


def find_late_trips(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of each trip that is in the update feed but not in the source."""
    latest_versions = materialize(get_latest_versions(updates))
    existing_ids = lookup_join(
        trips.select("trip_id"), latest_versions.select("trip_id"), ["trip_id"], "semi"
    ).distinct()
    return latest_versions.join(existing_ids, "trip_id", "anti")


def _prepare_report_inputs(trips: DataFrame, late: bool) -> DataFrame:
    trips_with_start = trips.filter(F.isnotnull("start_time"))
    return trips_with_start.select(
        *_INPUT_COLUMNS, utc_day("start_time").alias("date"), F.lit(late).alias("late")
    )


def _fingerprint_aggregates() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        group_checksum(*_INPUT_COLUMNS, where=F.col("late")).alias("late_digest"),
    ]


def _aggregate_daily_reports(report_inputs: DataFrame) -> DataFrame:
    # Count active hours with a bitmask, because a second distinct count would shuffle every row twice.
    active_hours = F.bit_count(
        F.bit_or(F.pow(F.lit(2), utc_hour("start_time")).cast("bigint"))
    )
    return report_inputs.groupBy("date").agg(
        F.count_distinct("trip_id").alias("daily_total_count_trip"),
        F.avg("duration_minutes").alias("daily_average_duration_minutes"),
        (F.count("*") / active_hours).alias("daily_hourly_average_trip"),
        F.count_if("late").alias("late_rows"),
        *_fingerprint_aggregates(),
    )
