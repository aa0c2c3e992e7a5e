"""Execute a table of load requests in a single job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.functions.cleaning import is_full_match
from tripmart.functions.clock import utc_day
from tripmart.operators.capping import (
    DEFAULT_ROW_CAP,
    day_counts,
    minute_counts,
    take_earliest,
)
from tripmart.plans.daily import DEFAULT_LAG_DAYS
from tripmart.plans.loading import filter_trips_on_days
from tripmart.schema import PARTITION_COLUMNS, PARTITION_FIELDS, conform
from tripmart.sources import storage
from tripmart.sources.lake import Lake, collect_distinct_dates, to_lake_rows
from tripmart.sources.scratch import materialize

DEFAULT_BUCKET = "main"

_BUCKET_DAY_KEYS = ["bucket", "date"]


def validate_runs(runs: DataFrame) -> DataFrame:
    """Return each run's `bucket`, `date` and `row_cap` with defaults applied; all null if any setting is invalid.

    Values are not trimmed or repaired. The bucket becomes part of a path, so a name like '../main' must be rejected.
    """

    def validate_setting(column: str, default: object, pattern: str) -> Column:
        value = F.coalesce(column, F.lit(str(default)))
        return F.when(is_full_match(value, pattern), value)

    bucket = validate_setting("bucket_name", DEFAULT_BUCKET, "[a-z0-9-]{1,63}")
    lag_days = validate_setting("days_ago", DEFAULT_LAG_DAYS, "[0-9]{1,4}").try_cast(
        "int"
    )
    row_cap = validate_setting("row_limit", DEFAULT_ROW_CAP, "[0-9]{1,9}").try_cast(
        "bigint"
    )
    is_valid = bucket.isNotNull() & lag_days.isNotNull() & row_cap.isNotNull()
    return runs.select(
        "run_id",
        F.when(is_valid, bucket).alias("bucket"),
        F.when(is_valid, F.date_sub(utc_day("execution_date"), lag_days)).alias("date"),
        F.when(is_valid, row_cap).alias("row_cap"),
    )


def replay_runs(runs: DataFrame, trips: DataFrame, root: str) -> DataFrame:
    """Load the lakes as if the runs had executed in order. Each bucket's lake is at `root/bucket=NAME`.

    A run overwrites its day, so only the last non-empty run for each bucket and day is written.
    Returns one row per run: status ('rejected', 'empty' or 'loaded'), date, rows_taken, and rows_in_lake,
    the final row count for its bucket and date.
    """
    spark = trips.sparkSession
    validated_runs = materialize(validate_runs(runs))
    lake_rows = to_lake_rows(
        filter_trips_on_days(
            conform(trips),
            [day for day in collect_distinct_dates(validated_runs) if day],
        )
    )
    counts_by_minute = materialize(minute_counts(lake_rows))
    rows_taken = F.least(F.zeroifnull("row_cap"), F.zeroifnull("count"))
    run_results = validated_runs.join(
        day_counts(counts_by_minute), "date", "left"
    ).withColumn("rows_taken", rows_taken)

    requested_partitions = Lake(spark, root, tuple(_BUCKET_DAY_KEYS)).partitions_of(
        validated_runs.dropna()
    )
    for bucket_dir in {partition.split("/")[0] for partition in requested_partitions}:
        Lake(spark, storage.join(root, bucket_dir)).prepare_for_writing()
    lakes = Lake(spark, root, ("bucket", *PARTITION_COLUMNS))
    non_empty_runs = run_results.filter(F.col("rows_taken") > 0)
    if not non_empty_runs.isEmpty():
        latest_row_caps = non_empty_runs.groupBy(_BUCKET_DAY_KEYS).agg(
            F.max_by("row_cap", "run_id").alias("row_cap")
        )
        lakes.replace_days(take_earliest(lake_rows, latest_row_caps, counts_by_minute))

    partition_schema = StructType(
        [StructField("bucket", StringType()), *PARTITION_FIELDS]
    )
    stored_counts = (
        lakes.read_partitions(requested_partitions, partition_schema)
        .groupBy(_BUCKET_DAY_KEYS)
        .agg(F.count("*").alias("stored"))
    )
    status = (
        F.when(F.isnull("bucket"), "rejected")
        .when(F.col("rows_taken") == 0, "empty")
        .otherwise("loaded")
    )
    return run_results.join(stored_counts, _BUCKET_DAY_KEYS, "left").select(
        "run_id",
        status.alias("status"),
        "date",
        "rows_taken",
        F.zeroifnull("stored").alias("rows_in_lake"),
    )
