"""Named queries over a data directory that write, read and validate lakes, each with its equivalent SQL.

Lakes are built in the session's shared scratch directory, and query results are read back from them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.functions.clock import days_between
from tripmart.schema import FEED_FIELDS, PARTITION_FIELDS, STORED_SCHEMA, TRIP_SCHEMA
from tripmart.session import create_small_dataframe
from tripmart.sources.lake import Lake, summarize_partitions, to_lake_rows
from tripmart.sources.listing import build_file_inventory, compute_table_stats
from tripmart.sources.scratch import new_scratch_path
from tripmart.sources.tables import read_source, read_table, table_location
from tripmart.sources.validation import validate_lake
from tripmart.sql_fragments import DATE_AND_HOUR, TRIP_COLUMNS

JANUARY = (dt.date(2024, 1, 1), dt.date(2024, 1, 31))
MORNING_HOURS = range(7, 11)


def create_lake_from_tables(spark: SparkSession, data_dir: str, *tables: str) -> Lake:
    """Create a lake from the given tables in `data_dir`, writing each to separate files with its own schema."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    for table in tables:
        lake.append(to_lake_rows(read_table(spark, data_dir, table)))
    return lake


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips source as a load does: all rows and columns, with the types stored in its files."""
    return read_source(spark, table_location(data_dir, "trips"), "parquet")


SOURCE_TRIPS_SQL = f"SELECT {TRIP_COLUMNS} FROM trips"


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips partitioned by date and hour, and return the row and trip counts per partition."""
    return summarize_partitions(
        create_lake_from_tables(spark, data_dir, "trips").read()
    )


PARTITION_SUMMARY_SQL = f"""
    SELECT {DATE_AND_HOUR}, count(*) AS row_count, count(DISTINCT trip_id) AS trip_count
    FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2
"""


def read_lake_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips and updates to one lake, and read it back with schema inference."""
    df = create_lake_from_tables(
        spark, data_dir, "trips", "trip_updates"
    ).read_inferred()
    return df.to(StructType(TRIP_SCHEMA.fields + FEED_FIELDS + PARTITION_FIELDS))


TRIPS_AND_UPDATES_SQL = f"""
    SELECT {TRIP_COLUMNS}, update_id, received_at::TIMESTAMP AS received_at, {DATE_AND_HOUR}
    FROM (FROM trips UNION ALL BY NAME FROM trip_updates) WHERE start_time IS NOT NULL
"""


def read_lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips, and read back only January's morning hours using partition pruning."""
    return create_lake_from_tables(spark, data_dir, "trips").read(
        STORED_SCHEMA, days_between(*JANUARY), MORNING_HOURS
    )


JANUARY_MORNINGS_SQL = f"""
    SELECT {TRIP_COLUMNS}, {DATE_AND_HOUR} FROM trips
    WHERE start_time::DATE BETWEEN '2024-01-01' AND '2024-01-31' AND hour(start_time) BETWEEN 7 AND 10
"""


def lake_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each column of two lakes against the declared schema: one from the source, one with schema drift."""
    column_results = []
    for table in ("trips", "lake_rows"):
        report = validate_lake(
            spark, create_lake_from_tables(spark, data_dir, table).root
        )
        column_results += [
            {"lake": table, **asdict(c), "may_register": report.may_register}
            for c in report.columns
        ]
    schema = "lake string, column_name string, status string, non_null_count bigint, may_register boolean"
    return create_small_dataframe(spark, column_results, schema)


def _stored_columns_sql(table: str) -> str:
    subquery = f"(SELECT *, {DATE_AND_HOUR} FROM {table} WHERE start_time IS NOT NULL)"
    return f"""
        SELECT '{table}' AS lake, column_name, column_type, non_null_count
        FROM (DESCRIBE FROM {subquery})
        JOIN (
            UNPIVOT (SELECT count(COLUMNS(*)) FROM {subquery} HAVING count(*) > 0)
            ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
        ) USING (column_name)
    """


COLUMN_VALIDATION_SQL = f"""
    WITH stored AS ({_stored_columns_sql("trips")} UNION ALL {_stored_columns_sql("lake_rows")}),
    declared AS (
        SELECT unnest((SELECT list(DISTINCT lake) FROM stored)) AS lake, column_name, column_type AS declared_type
        FROM (DESCRIBE SELECT * EXCLUDE (bike_type), {DATE_AND_HOUR} FROM trips)
    ), verdicts AS (
        SELECT lake, column_name,
               CASE WHEN column_type IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'extra'
                    WHEN column_type <> declared_type THEN 'type_mismatch' ELSE 'ok' END AS status,
               coalesce(non_null_count, 0) AS non_null_count
        FROM stored FULL JOIN declared USING (lake, column_name)
    )
    SELECT *, bool_and(status <> 'type_mismatch') OVER (PARTITION BY lake) AS may_register FROM verdicts
"""


def lake_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Parquet files in the bucket listing, with the size and partition of each."""
    return build_file_inventory(read_table(spark, data_dir, "lake_objects"))


FILE_INVENTORY_SQL = r"""
    WITH parsed AS (
        SELECT *, regexp_extract(object_name, '^trips/date=(\d{4}-\d\d-\d\d)/hour=(\d\d?)/[^/]+$', ['d', 'h']) AS p
        FROM lake_objects WHERE starts_with(object_name, 'trips/') AND ends_with(object_name, '.parquet')
    )
    SELECT object_id, object_name, size_bytes,
           CASE WHEN try_cast(p.h AS INT) < 24 THEN try_cast(p.d AS DATE) END AS date,
           CASE WHEN date IS NOT NULL THEN lpad(p.h, 2, '0') END AS hour
    FROM parsed
"""


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, row count, total bytes and latest upload time of the listed lake."""
    return compute_table_stats(
        read_table(spark, data_dir, "lake_objects"),
        read_table(spark, data_dir, "lake_rows"),
    )


TABLE_STATS_SQL = """
    WITH files AS (
        FROM lake_objects WHERE starts_with(object_name, 'trips/') AND ends_with(object_name, '.parquet')
    )
    SELECT count(*) AS num_files, (SELECT count(*) FROM lake_rows JOIN files USING (object_id)) AS num_rows,
           coalesce(sum(size_bytes), 0)::BIGINT AS num_bytes, max(uploaded_at)::TIMESTAMP AS last_modified
    FROM files
"""
