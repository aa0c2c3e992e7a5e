"""Load source trips into the lake: single-day loads, full backfills, and catch-up of missing days."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.clock import parse_day, utc_day, within_days
from tripmart.functions.object_names import LAKE_PREFIX, extract_date, is_data_file
from tripmart.operators.capping import cap_per_day, validate_row_cap
from tripmart.plans.registration import keeping_table
from tripmart.schema import PARTITION_FIELDS, conform
from tripmart.sources.lake import Lake, collect_distinct_dates, to_lake_rows
from tripmart.sources.scratch import materialize

logger = logging.getLogger(__name__)

LOAD_MODES = ("replace", "append")


@dataclass(frozen=True)
class DayLoad:
    """Result of a single-day load: the date, rows loaded, and rows dropped by the row cap."""

    date: dt.date
    rows_loaded: int
    rows_dropped: int


def filter_trips_between(
    trips: DataFrame, start_date: dt.date | str, end_date: dt.date | str
) -> DataFrame:
    """Return the trips that start between the UTC dates `start_date` and `end_date`, inclusive.

    The filters allow row group skipping in the source, and partition pruning in a lake or its table.
    """
    start_date = parse_day(start_date)
    end_date = parse_day(end_date)
    if all(field in trips.schema.fields for field in PARTITION_FIELDS):
        trips = trips.filter(F.col("date").between(start_date, end_date))
    return trips.filter(within_days(F.col("start_time"), start_date, end_date))


def filter_trips_on_days(trips: DataFrame, days: Collection[dt.date]) -> DataFrame:
    """Return the trips that start on any of the UTC `days`. Their date range can be pushed down to the source."""
    if not days:
        return trips.limit(0)
    return filter_trips_between(trips, min(days), max(days)).filter(
        utc_day("start_time").isin(list(days))
    )


def load_day(
    trips: DataFrame,
    root: str,
    day: dt.date | str,
    row_cap: int | None = None,
    mode: str = "replace",
    table: str | None = None,
) -> DayLoad:
    """Load one UTC day into the lake, optionally limited to its earliest `row_cap` trips. Sync `table` if given.

    'replace' overwrites the whole day, so a rerun or a retry after a crash leaves no duplicates or stale hourly
    partitions. 'append' adds the batch to the existing data. An empty batch leaves the lake unchanged.
    """
    day = parse_day(day)
    if mode not in LOAD_MODES:
        raise ValueError(f"the mode must be one of {LOAD_MODES}, not {mode!r}")
    validate_row_cap(row_cap)
    lake = Lake(trips.sparkSession, root)
    if mode == "replace" and day.isoformat().startswith(tuple(lake.archived_months())):
        raise ValueError(
            f"{day} has been archived and can't be replaced; late trips can be appended"
        )

    batch_df = to_lake_rows(filter_trips_between(conform(trips), day, day))
    source_count = batch_df.count()
    load_count = source_count if row_cap is None else min(source_count, row_cap)
    if load_count < source_count:
        logger.warning(
            "The row cap drops %d of the %d trips of %s",
            source_count - load_count,
            source_count,
            day,
        )
        batch_df = cap_per_day(batch_df, row_cap)
    with keeping_table(lake.spark, table, root):
        if load_count and mode == "append":
            lake.append(batch_df)
        elif load_count:
            lake.replace_day(batch_df, day)
    logger.info("Loaded %d trips of %s into %s", load_count, day, root)
    return DayLoad(day, load_count, source_count - load_count)


def backfill(trips: DataFrame, root: str, table: str | None = None) -> Lake:
    """Load every unarchived day of `trips` in one pass. Each day is overwritten, so reruns are idempotent."""
    lake = Lake(trips.sparkSession, root)
    with keeping_table(lake.spark, table, root):
        lake.replace_days(to_lake_rows(conform(trips)).filter(lake.is_open()))
    return lake


def load_missing_days(
    trips: DataFrame,
    listing_df: DataFrame,
    root: str,
    prefix: str = LAKE_PREFIX,
    table: str | None = None,
) -> DataFrame:
    """Load the source days that have no data file in `listing_df` into the lake at `root`.

    Archived and partially loaded days count as present; reconciliation detects incomplete days. Returns one row per
    source day: action ('loaded' or 'skipped'), source_rows, and rows_written and hours_written as read back.
    """
    lake = Lake(trips.sparkSession, root)
    object_name = F.col("object_name")
    lake.prepare_for_writing()
    existing_days_df = (
        listing_df.filter(is_data_file(object_name, prefix) & (F.col("size_bytes") > 0))
        .select(
            extract_date(object_name, prefix).alias("date"),
            F.lit("skipped").alias("action"),
        )
        .distinct()
    )
    source_df = to_lake_rows(conform(trips))
    source_days_df = source_df.groupBy("date").agg(F.count("*").alias("source_rows"))
    action = F.when(lake.is_open(), F.coalesce("action", F.lit("loaded"))).otherwise(
        "skipped"
    )
    load_plan_df = materialize(
        source_days_df.join(existing_days_df, "date", "left").withColumn(
            "action", action
        )
    )

    missing_days = collect_distinct_dates(
        load_plan_df.filter(F.col("action") == "loaded")
    )
    with keeping_table(lake.spark, table, root):
        if missing_days:
            lake.replace_days(filter_trips_on_days(source_df, missing_days))

    write_stats_df = (
        lake.read(StructType(PARTITION_FIELDS), days=missing_days)
        .groupBy("date")
        .agg(
            F.count("*").alias("rows_written"),
            F.count_distinct("hour").alias("hours_written"),
        )
    )
    report_df = load_plan_df.join(write_stats_df, "date", "left").fillna(
        0, ["rows_written", "hours_written"]
    )
    return report_df.select(
        "date", "action", "source_rows", "rows_written", "hours_written"
    )
