"""Lake audits and repairs exposed as named queries over a data directory, each with its SQL equivalent.

Repaired lakes are written to the session's shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import utc_day
from tripmart.functions.object_names import LAKE_PREFIX
from tripmart.maintenance import (
    archiving,
    compaction,
    drift,
    health,
    placement,
    reconciling,
    repairing,
    reruns,
)
from tripmart.plans.loading import backfill
from tripmart.sources import storage
from tripmart.sources.catalog import read_registered_table
from tripmart.sources.queries import FILE_INVENTORY_SQL
from tripmart.sources.scratch import new_scratch_path, new_scratch_name
from tripmart.sources.tables import read_table, read_trips
from tripmart.sql_fragments import DATE_AND_HOUR

FIRST_OPEN_DAY = "2024-02-01"

_WRITE_ID_PATTERN = "'[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'"


def _read_lake_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "lake_objects"), read_table(
        spark, data_dir, "lake_rows"
    )


def lake_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed uploads, non-data objects, reruns and small files per day, using only the bucket listing."""
    return health.lake_health_by_day(read_table(spark, data_dir, "lake_objects"))


LAKE_HEALTH_SQL = f"""
    WITH hours AS (
        SELECT try_cast(regexp_extract(object_name, '^trips/date=([0-9]{{4}}(-[0-9][0-9]){{2}})/', 1) AS DATE) AS day,
               hour, count(file.size_bytes) AS n, coalesce(sum(file.size_bytes), 0) AS bytes,
               count(*) FILTER (file.size_bytes = 0) AS empty, count(*) - n AS stray,
               count(DISTINCT regexp_extract(file.object_name, {_WRITE_ID_PATTERN})) AS writes
        FROM lake_objects LEFT JOIN ({FILE_INVENTORY_SQL}) file USING (object_name)
        WHERE starts_with(object_name, 'trips/') AND NOT regexp_matches(object_name, '/[_.]') GROUP BY 1, 2
    )
    SELECT day AS date, sum(n)::BIGINT AS files, sum(bytes)::BIGINT AS size_bytes, sum(empty)::BIGINT AS empty_files,
           sum(stray)::BIGINT AS stray_objects, sum(if(hour IS NULL, n, 0))::BIGINT AS misplaced_files,
           count(hour) FILTER (writes > 1) AS rewritten_hours,
           count(hour) FILTER (n > 1 AND bytes / n < {health.SMALL_FILE_BYTES}) AS fragmented_hours
    FROM hours GROUP BY 1
"""


def reconcile_lake_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake's missing and surplus rows per day, relative to the source."""
    return reconciling.reconcile(
        read_trips(spark, data_dir), read_table(spark, data_dir, "lake_rows")
    )


RECONCILIATION_SQL = """
    WITH source AS (SELECT start_time::DATE AS date, trip_id, count(*) AS n FROM trips GROUP BY ALL),
    stored AS (SELECT start_time::DATE AS date, trip_id, count(*) AS n FROM lake_rows GROUP BY ALL),
    paired AS (
        SELECT coalesce(a.date, b.date) AS date, coalesce(a.n, 0) AS wanted, coalesce(b.n, 0) AS found
        FROM source a FULL JOIN stored b ON a.date = b.date AND a.trip_id IS NOT DISTINCT FROM b.trip_id
    )
    SELECT date, sum(wanted)::BIGINT AS source_rows, sum(found)::BIGINT AS stored_rows,
           sum(greatest(wanted - found, 0))::BIGINT AS missing_rows,
           sum(greatest(found - wanted, 0))::BIGINT AS surplus_rows, bool_and(wanted = found) AS in_sync
    FROM paired WHERE date IS NOT NULL GROUP BY 1
"""


def drop_rerun_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the lake without rerun duplicates, and return hourly row counts before and after."""
    root = new_scratch_path(spark, "lake")
    quarantine_root = new_scratch_path(spark, "unplaced")
    return reruns.drop_rerun_duplicates(
        *_read_lake_tables(spark, data_dir), root, quarantine_root
    )


RERUN_COPIES_SQL = f"""
    WITH writes AS (
        SELECT object_id, regexp_extract(object_name, {_WRITE_ID_PATTERN}) AS id FROM lake_objects
    ), per_write AS (
        SELECT lake_rows.* EXCLUDE (object_id), coalesce(id, '') AS write_id, count(*) AS copies
        FROM lake_rows LEFT JOIN writes USING (object_id) GROUP BY ALL
    ), per_row AS (
        SELECT * EXCLUDE (write_id, copies), list(write_id) AS write_ids, sum(copies) AS stored, max(copies) AS kept
        FROM per_write GROUP BY ALL
    )
    SELECT {DATE_AND_HOUR}, len(list_distinct(flatten(list(write_ids)))) AS write_count,
           sum(stored)::BIGINT AS rows_before, sum(kept)::BIGINT AS rows_after
    FROM per_row GROUP BY 1, 2
"""


def conform_drifted_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the lake with the declared schema, and return all rows after conversion with their status."""
    root = new_scratch_path(spark, "lake")
    quarantine_root = new_scratch_path(spark, "quarantine")
    return drift.conform_drifted(
        read_table(spark, data_dir, "lake_rows"), root, quarantine_root
    )


CONFORMED_ROWS_SQL = """
    WITH converted AS (
        SELECT *,
            CASE WHEN abs(start_station_id) <= 2 ** 53 AND start_station_id = floor(start_station_id)
                 THEN try_cast(start_station_id AS BIGINT) END AS station,
            CASE WHEN abs(duration_minutes) <= 2 ** 53 AND duration_minutes = floor(duration_minutes)
                 THEN try_cast(duration_minutes AS BIGINT) END AS minutes
        FROM lake_rows
    )
    SELECT object_id, trip_id, subscriber_type, bike_id AS bikeid, start_time::TIMESTAMP AS start_time,
           station AS start_station_id, start_station_name, end_time::TIMESTAMP AS end_time, end_station_id,
           end_station_name, minutes AS duration_minutes,
           CASE WHEN start_time IS NULL THEN 'no_start_time'
                WHEN station IS NULL AND NOT isnan(converted.start_station_id) THEN 'bad_number'
                WHEN minutes IS NULL AND NOT isnan(converted.duration_minutes) THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM converted
"""


def repair_misplaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the lake with every row in the partition for its start time, and report the moved rows."""
    bucket = new_scratch_path(spark, "bucket")
    root = storage.join(bucket, LAKE_PREFIX)
    quarantine_root = storage.join(bucket, placement.QUARANTINE_FOLDER)
    return placement.repair_misplaced(
        *_read_lake_tables(spark, data_dir), root, quarantine_root
    )


MISPLACED_ROWS_SQL = """
    SELECT regexp_extract(object_name, '(?s)^(.*)/', 1) AS old_folder,
           coalesce(strftime(start_time, 'trips/date=%Y-%m-%d/hour=%H'), 'quarantine') AS new_folder,
           count(*) AS row_count, count(DISTINCT object_id) AS file_count
    FROM lake_rows JOIN lake_objects USING (object_id) WHERE old_folder <> new_folder GROUP BY 1, 2
"""


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each partition's small files, and return per-partition statistics."""
    return compaction.compact(
        *_read_lake_tables(spark, data_dir), new_scratch_path(spark, "lake")
    )


COMPACTED_PARTITIONS_SQL = f"""
    SELECT date, hour, count(*) AS files_before, sum(size_bytes)::BIGINT AS bytes_before,
           coalesce(sum(n), 0)::BIGINT AS row_count,
           least(files_before, ceil(row_count / {compaction.ROWS_PER_FILE}))::BIGINT AS files_after
    FROM ({FILE_INVENTORY_SQL})
    LEFT JOIN (SELECT object_id, count(*) AS n FROM lake_rows GROUP BY 1) USING (object_id)
    WHERE date IS NOT NULL GROUP BY 1, 2
"""


def repair_and_register_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the lake in one job, register the result, and return hourly row counts by outcome."""
    objects, rows = _read_lake_tables(spark, data_dir)
    root = new_scratch_path(spark, "lake")
    quarantine_root = new_scratch_path(spark, "quarantine")
    return repairing.repair_and_register(
        objects, [rows], root, quarantine_root, new_scratch_name("trips")
    )


REPAIRED_HOURS_SQL = f"""
    WITH usable AS (
        SELECT object_id, regexp_extract(object_name, {_WRITE_ID_PATTERN}) AS write_id FROM lake_objects
        WHERE size_bytes > 0 AND starts_with(object_name, 'trips/') AND ends_with(object_name, '.parquet')
    ), per_write AS (
        SELECT * EXCLUDE (object_id, status), if(write_id IS NULL, 'skipped', status) AS fate, count(*) AS copies
        FROM ({CONFORMED_ROWS_SQL}) LEFT JOIN usable USING (object_id) GROUP BY ALL
    ), per_row AS (
        SELECT * EXCLUDE (write_id, copies), sum(copies) AS n, max(copies) AS kept FROM per_write GROUP BY ALL
    )
    SELECT {DATE_AND_HOUR}, sum(n)::BIGINT AS rows_before, sum(if(fate = 'skipped', n, 0))::BIGINT AS skipped_rows,
           sum(if(fate IN ('ok', 'skipped'), 0, n))::BIGINT AS quarantined_rows,
           sum(if(fate = 'ok', n - kept, 0))::BIGINT AS dropped_rows,
           sum(if(fate = 'ok', kept, 0))::BIGINT AS table_rows
    FROM per_row GROUP BY 1, 2
"""


def archive_closed_months(
    spark: SparkSession, data_dir: str, before: str = FIRST_OPEN_DAY
) -> DataFrame:
    """Backfill and register the full history, archive closed months, and report daily table and archive row counts."""
    table = new_scratch_name("trips")
    archive_root = new_scratch_path(spark, "archive")
    lake = backfill(read_trips(spark, data_dir), new_scratch_path(spark, "lake"), table)
    archiving.archive_months(spark, lake.root, archive_root, before, table)

    archived_rows = archiving.read_archive(spark, archive_root).withColumn(
        "date", utc_day("start_time")
    )
    daily_stats = (
        read_registered_table(spark, table)
        .unionByName(archived_rows, allowMissingColumns=True)
        .groupBy("date")
    )
    daily_stats = daily_stats.agg(
        F.count("hour").alias("table_rows"),
        F.count_if(F.isnull("hour")).alias("archive_rows"),
        F.count_distinct("trip_id").alias("trip_count"),
        F.avg("duration_minutes").alias("average_duration_minutes"),
    )
    partition_date = (
        F.regexp_extract("partition", "date=([^/]+)", 1).cast("date").alias("date")
    )
    partition_counts = (
        spark.sql(f"SHOW PARTITIONS {table}").groupBy(partition_date).count()
    )
    return daily_stats.join(partition_counts, "date", "left").select(
        "date",
        "table_rows",
        F.zeroifnull("count").alias("table_partitions"),
        *daily_stats.columns[2:],
    )


ARCHIVED_DAYS_SQL = f"""
    SELECT start_time::DATE AS date, count(*) FILTER (is_open) AS table_rows,
           count(DISTINCT hour(start_time)) FILTER (is_open) AS table_partitions,
           count(*) FILTER (NOT is_open) AS archive_rows, count(DISTINCT trip_id) AS trip_count,
           avg(duration_minutes) AS average_duration_minutes
    FROM (SELECT *, start_time::DATE >= '{FIRST_OPEN_DAY}' AS is_open FROM trips WHERE start_time IS NOT NULL)
    GROUP BY 1
"""
