"""Load and registration jobs exposed as named queries over a data directory, with reference SQL for their results.

Each query runs its job against a new lake in the session's shared directory and a new table name, and returns
the resulting state of the lake or table.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import utc_day
from tripmart.operators.capping import DEFAULT_ROW_CAP, cap_per_day
from tripmart.plans.daily import lagged_day, run_daily
from tripmart.plans.loading import (
    backfill,
    load_missing_days,
    load_day,
    filter_trips_between,
)
from tripmart.plans.merging import merge_updates
from tripmart.plans.refreshing import build_reports, read_reports, refresh_reports
from tripmart.plans.registration import register, summarize_registered_table
from tripmart.plans.runs import replay_runs
from tripmart.reports.overview import all_reports
from tripmart.reports.queries import (
    BUSIEST_HOUR_PER_DAY_SQL,
    DAILY_AVG_DURATION_SQL,
    DAILY_AVG_HOURLY_TRIPS_SQL,
    DAILY_TRIP_COUNT_SQL,
    LONGEST_AVG_DURATION_STATION_SQL,
    MONTHLY_TRIP_COUNT_SQL,
    MOST_COMMON_ROUTE_SQL,
    QUIETEST_DAY_SQL,
    TOP_START_STATIONS_SQL,
)
from tripmart.schema import STORED_SCHEMA
from tripmart.session import limit_listing_parallelism, create_small_dataframe
from tripmart.sources.catalog import read_registered_table
from tripmart.sources.lake import (
    Lake,
    summarize_partitions,
    to_lake_rows,
    with_partition_columns,
)
from tripmart.sources.listing import list_objects
from tripmart.sources.queries import create_lake_from_tables
from tripmart.sources.scratch import materialize, new_scratch_path, new_scratch_name
from tripmart.sources.tables import read_table, read_trips
from tripmart.sql_fragments import (
    DATE_AND_HOUR,
    DECLARED_COLUMNS,
    TRIP_SORT_ORDER,
    TRIP_COLUMNS,
)

DAY, NEXT_DAY = "2024-01-05", "2024-01-06"
# Run dates that load DAY and NEXT_DAY at the default lag.
RUN_DATE = "2024-07-23"
NEXT_RUN_DATE = "2024-07-24"
IDLE_DAY = "2024-01-16"
LATER_IDLE_DAY = "2024-03-01"
NEW_YEAR, LAST_DAY = "2024-01-01", "2024-02-04"


def derive_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with their date and hour partition columns."""
    return with_partition_columns(read_trips(spark, data_dir))


TRIPS_WITH_PARTITION_SQL = f"SELECT {TRIP_COLUMNS}, {DATE_AND_HOUR} FROM trips"


def filter_day(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Return the trips that start on the given UTC day."""
    return filter_trips_between(read_trips(spark, data_dir), day, day)


TRIPS_OF_DAY_SQL = f"SELECT {TRIP_COLUMNS} FROM trips WHERE start_time::DATE = '{DAY}'"


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's trips, limited to the default row cap."""
    return cap_per_day(to_lake_rows(read_trips(spark, data_dir)), DEFAULT_ROW_CAP)


CAPPED_DAYS_SQL = f"""
    {TRIPS_WITH_PARTITION_SQL} WHERE start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY start_time::DATE ORDER BY {TRIP_SORT_ORDER}) <= 1000
"""


def extract_day(
    spark: SparkSession, data_dir: str, day: str = DAY, row_cap: int | None = None
) -> DataFrame:
    """Load one day into an empty lake and read it back."""
    root = new_scratch_path(spark, "lake")
    load_day(read_trips(spark, data_dir), root, day, row_cap)
    return Lake(spark, root).read(STORED_SCHEMA)


STORED_DAY_SQL = f"{TRIPS_WITH_PARTITION_SQL} WHERE start_time::DATE = '{DAY}'"


def extract_day_capped(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Load one day with the default row cap and read it back."""
    return extract_day(spark, data_dir, day, DEFAULT_ROW_CAP)


STORED_CAPPED_DAY_SQL = f"{STORED_DAY_SQL} ORDER BY {TRIP_SORT_ORDER} LIMIT 1000"


def lagged_daily_load(
    spark: SparkSession, data_dir: str, run_date: str = NEXT_RUN_DATE
) -> DataFrame:
    """Run the scheduled job's load step for `run_date` with the default lag, and read the loaded day back."""
    return extract_day(spark, data_dir, lagged_day(run_date).isoformat())


STORED_LAGGED_DAY_SQL = (
    f"{TRIPS_WITH_PARTITION_SQL} WHERE start_time::DATE = DATE '{NEXT_RUN_DATE}' - 200"
)


def daily_load_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job for two consecutive days and return the table contents."""
    trips = read_trips(spark, data_dir)
    root = new_scratch_path(spark, "lake")
    table = new_scratch_name("trips")
    for run_date in (RUN_DATE, NEXT_RUN_DATE):
        run_daily(trips, root, table, run_date)
    return read_registered_table(spark, table)


TWO_REGISTERED_DAYS_SQL = f"""
    SELECT {DECLARED_COLUMNS}, {DATE_AND_HOUR} FROM trips WHERE start_time::DATE IN ('{DAY}', '{NEXT_DAY}')
"""


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job for three days, of which the first and last may be empty batches."""
    trips = read_trips(spark, data_dir)
    root = new_scratch_path(spark, "lake")
    table = new_scratch_name("trips")
    runs = [
        run_daily(trips, root, table, day, lag_days=0)
        for day in (IDLE_DAY, DAY, LATER_IDLE_DAY)
    ]
    records = (
        {
            **asdict(run),
            "written": run.rows_loaded > 0,
            "action": run.table.action,
            "table_rows": run.table.num_rows,
        }
        for run in runs
    )
    return create_small_dataframe(
        spark,
        records,
        "date date, rows_loaded bigint, written boolean, action string, table_rows bigint",
    )


THREE_RUNS_SQL = f"""
    SELECT date, count(start_time) AS rows_loaded, rows_loaded > 0 AS written,
           if(run_no = 1, 'create', 'update') AS action,
           sum(count(start_time)) OVER (ORDER BY run_no)::BIGINT AS table_rows
    FROM (VALUES (1, DATE '{IDLE_DAY}'), (2, DATE '{DAY}'), (3, DATE '{LATER_IDLE_DAY}')) runs(run_no, date)
    LEFT JOIN trips ON start_time::DATE = date GROUP BY run_no, date
"""


def publish_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two days, append the first again, and return the counts per partition."""
    trips = read_trips(spark, data_dir)
    root = new_scratch_path(spark, "lake")
    for day in (DAY, NEXT_DAY, DAY):
        load_day(trips, root, day, mode="append")
    return summarize_partitions(Lake(spark, root).read())


APPENDED_PARTITIONS_SQL = f"""
    SELECT {DATE_AND_HOUR}, count(*) AS row_count, count(DISTINCT trip_id) AS trip_count
    FROM trips JOIN (VALUES ('{DAY}'), ('{NEXT_DAY}'), ('{DAY}')) batches(day) ON start_time::DATE = day::DATE
    GROUP BY 1, 2
"""


def backfill_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history in one job and read it back."""
    return backfill(read_trips(spark, data_dir), new_scratch_path(spark, "lake")).read(
        STORED_SCHEMA
    )


STORED_HISTORY_SQL = f"{TRIPS_WITH_PARTITION_SQL} WHERE start_time IS NOT NULL"


def catch_up_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source days missing from the lake's object listing, and report the outcome for every day."""
    listing_df = read_table(spark, data_dir, "lake_objects")
    return load_missing_days(
        read_trips(spark, data_dir), listing_df, new_scratch_path(spark, "lake")
    )


CAUGHT_UP_DAYS_SQL = """
    WITH days AS (
        SELECT start_time::DATE AS date, count(*) AS source_rows, count(DISTINCT hour(start_time)) AS hours
        FROM trips WHERE start_time IS NOT NULL GROUP BY 1
    ), judged AS (
        SELECT *, EXISTS (
            FROM lake_objects WHERE size_bytes > 0 AND ends_with(object_name, '.parquet')
                AND starts_with(object_name, 'trips/date=' || date || '/')
        ) AS present
        FROM days
    )
    SELECT date, if(present, 'skipped', 'loaded') AS action, source_rows,
           if(present, 0, source_rows) AS rows_written, if(present, 0, hours) AS hours_written
    FROM judged
"""


def replay_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requested load runs, each with its own bucket, lag and row cap."""
    runs_df = read_table(spark, data_dir, "load_runs")
    return replay_runs(
        runs_df, read_trips(spark, data_dir), new_scratch_path(spark, "buckets")
    )


RUN_OUTCOMES_SQL = """
    WITH settings AS (
        SELECT run_id, coalesce(bucket_name, 'main') AS bucket, coalesce(days_ago, '200') AS lag_days,
               coalesce(row_limit, '1000') AS cap,
               CASE WHEN regexp_full_match(bucket, '[a-z0-9-]{1,63}') AND regexp_full_match(cap, '[0-9]{1,9}')
                   AND regexp_full_match(lag_days, '[0-9]{1,4}') THEN execution_date::DATE - lag_days::INT END AS date
        FROM load_runs
    ), taken AS (
        SELECT run_id, bucket, date, if(n IS NULL, 0, least(n, cap::BIGINT)) AS rows_taken
        FROM settings LEFT JOIN (SELECT start_time::DATE AS date, count(*) AS n FROM trips GROUP BY 1) USING (date)
    )
    SELECT run_id, CASE WHEN date IS NULL THEN 'rejected' WHEN rows_taken = 0 THEN 'empty' ELSE 'loaded' END AS status,
           date, rows_taken,
           coalesce(arg_max(rows_taken, run_id) FILTER (rows_taken > 0) OVER same_day, 0) AS rows_in_lake
    FROM taken WINDOW same_day AS (PARTITION BY bucket, date)
"""


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake, create an external table over it, and return the table contents."""
    lake = backfill(read_trips(spark, data_dir), new_scratch_path(spark, "lake"))
    table = new_scratch_name("trips")
    register(spark, table, lake.root)
    return read_registered_table(spark, table)


REGISTERED_HISTORY_SQL = f"SELECT {DECLARED_COLUMNS}, {DATE_AND_HOUR} FROM trips WHERE start_time IS NOT NULL"


def load_register_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: backfill the lake, register the table, and compute the nine reports."""
    with limit_listing_parallelism(spark):
        return materialize(all_reports(table_create(spark, data_dir)))


ALL_REPORTS_SQL = f"""
    WITH loaded AS (FROM trips WHERE start_time IS NOT NULL)
    FROM (
        WITH trips AS (FROM loaded)
        SELECT 1 AS report_no, date, NULL::BIGINT AS hour, NULL::BIGINT AS start_station_id,
               NULL::VARCHAR AS end_station_id, daily_total_count_trip::DOUBLE AS value
        FROM ({DAILY_TRIP_COUNT_SQL})
        UNION ALL SELECT 2, #1, NULL, NULL, NULL, #2 FROM ({DAILY_AVG_DURATION_SQL})
        UNION ALL SELECT 3, NULL, NULL, #1, NULL, #2 FROM ({TOP_START_STATIONS_SQL})
        UNION ALL SELECT 4, #1, NULL, NULL, NULL, #2 FROM ({DAILY_AVG_HOURLY_TRIPS_SQL})
        UNION ALL SELECT 5, NULL, NULL, #1, #2, #3 FROM ({MOST_COMMON_ROUTE_SQL})
        UNION ALL SELECT 6, #1, NULL, NULL, NULL, #2 FROM ({MONTHLY_TRIP_COUNT_SQL})
        UNION ALL SELECT 7, NULL, NULL, NULL, #1, #2 FROM ({LONGEST_AVG_DURATION_STATION_SQL})
        UNION ALL SELECT 8, #1, hour(#2), NULL, NULL, #3 FROM ({BUSIEST_HOUR_PER_DAY_SQL})
        UNION ALL SELECT 9, #1, NULL, NULL, NULL, #2 FROM ({QUIETEST_DAY_SQL})
    )
"""


def register_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a trips lake, append the updates as new files, and register again. Returns one row per registration."""
    lake = create_lake_from_tables(spark, data_dir, "trips")
    table = new_scratch_name("trips")
    create_summary = register(spark, table, lake.root)
    lake.append(to_lake_rows(read_table(spark, data_dir, "trip_updates")))
    update_summary = register(spark, table, lake.root)
    return create_small_dataframe(
        spark,
        [
            {"call_no": 1, **asdict(create_summary)},
            {"call_no": 2, **asdict(update_summary)},
        ],
        "call_no int, action string, project string, dataset_id string, table_id string, "
        "num_rows bigint, num_bytes bigint",
    )


def register_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a lake after each of four kinds of write and a no-op, and report what each registration scanned."""
    trips = read_trips(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    table = new_scratch_name("trips")
    write_steps = [
        lambda: backfill(trips.filter(utc_day("start_time") != LAST_DAY), lake.root),
        lambda: load_day(trips, lake.root, LAST_DAY),
        lambda: load_day(trips, lake.root, DAY),
        lambda: load_day(
            read_table(spark, data_dir, "trip_updates"),
            lake.root,
            NEXT_DAY,
            mode="append",
        ),
        lambda: None,
    ]
    summaries = []
    for call_no, write in enumerate(write_steps, 1):
        write()
        summaries.append(
            {"call_no": call_no, **asdict(register(spark, table, lake.root))}
        )
    return create_small_dataframe(
        spark,
        summaries,
        "call_no int, action string, files_checked bigint, rows_checked bigint, partitions_checked bigint, "
        "num_rows bigint, num_partitions bigint, num_files bigint, num_bytes bigint",
    )


def keep_table_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, backfill, catch up, append and merge with the table kept in sync, and summarize it after each step."""
    trips = read_trips(spark, data_dir)
    root = new_scratch_path(spark, "lake")
    table = new_scratch_name("trips")
    updates_df = read_table(spark, data_dir, "trip_updates")
    register(spark, table, root)
    write_steps = [
        lambda: load_day(trips, root, DAY, table=table),
        lambda: backfill(trips.filter(utc_day("start_time") < NEW_YEAR), root, table),
        lambda: load_missing_days(
            trips, list_objects(spark, root), root, prefix="", table=table
        ),
        lambda: load_day(trips, root, NEXT_DAY, mode="append", table=table),
        lambda: merge_updates(
            updates_df, root, new_scratch_path(spark, "set_aside"), table
        ),
    ]
    summaries = []
    for step_no, write in enumerate(write_steps, 1):
        write()
        summaries.append(
            summarize_registered_table(spark, table).select(
                F.lit(step_no).alias("step_no"), "*"
            )
        )
    return reduce(DataFrame.union, summaries)


TABLE_AFTER_EACH_WRITE_SQL = f"""
    WITH timed AS (FROM trips WHERE start_time IS NOT NULL),
    appended AS (FROM timed UNION ALL FROM timed WHERE start_time::DATE = '{NEXT_DAY}'),
    newest AS (
        FROM trip_updates WHERE trip_id IS NOT NULL AND start_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY update_id DESC) = 1
    ), shown AS (
        SELECT 1 AS step_no, * FROM timed WHERE start_time::DATE = '{DAY}'
        UNION ALL SELECT 2, * FROM timed WHERE start_time::DATE = '{DAY}' OR start_time::DATE < '{NEW_YEAR}'
        UNION ALL SELECT 3, * FROM timed
        UNION ALL SELECT 4, * FROM appended
        UNION ALL SELECT 5, * FROM appended ANTI JOIN newest USING (trip_id)
        UNION ALL SELECT 5, * EXCLUDE (update_id, received_at) FROM newest
    )
    SELECT step_no, {DATE_AND_HOUR}, count(*) AS row_count, count(DISTINCT trip_id) AS trip_count,
           avg(duration_minutes) AS average_duration_minutes
    FROM shown GROUP BY 1, 2, 3
"""


def table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a registered table to a new lake location and a wider schema, and return its contents."""
    table = new_scratch_name("trips")
    register(spark, table, create_lake_from_tables(spark, data_dir, "trips").root)
    register(
        spark,
        table,
        create_lake_from_tables(spark, data_dir, "trip_updates").root,
        STORED_SCHEMA,
    )
    return read_registered_table(spark, table)


REGISTERED_UPDATES_SQL = f"SELECT {TRIP_COLUMNS}, {DATE_AND_HOUR} FROM trip_updates WHERE start_time IS NOT NULL"


def table_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a registration before and after creating the table, reporting the actual table state with each."""
    table = new_scratch_name("trips")

    def preview_registration(call_no: int, lake: Lake) -> dict:
        summary = register(spark, table, lake.root, dry_run=True)
        table_exists = spark.catalog.tableExists(table)
        table_rows = (
            read_registered_table(spark, table).count() if table_exists else None
        )
        return {
            "call_no": call_no,
            **asdict(summary),
            "table_exists": table_exists,
            "table_rows": table_rows,
        }

    trips_lake = create_lake_from_tables(spark, data_dir, "trips")
    create_preview = preview_registration(1, trips_lake)
    register(spark, table, trips_lake.root)
    update_preview = preview_registration(
        2, create_lake_from_tables(spark, data_dir, "trip_updates")
    )
    schema = "call_no int, action string, num_rows bigint, table_exists boolean, table_rows bigint"
    return create_small_dataframe(spark, [create_preview, update_preview], schema)


DRY_RUNS_SQL = """
    SELECT 1 AS call_no, 'create' AS action, count(start_time) AS num_rows, false AS table_exists,
           NULL::BIGINT AS table_rows
    FROM trips
    UNION ALL SELECT 2, 'update', count(start_time), true, (SELECT count(start_time) FROM trips) FROM trip_updates
"""


def merge_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake, upsert the update feed into it, and read it back."""
    lake = backfill(read_trips(spark, data_dir), new_scratch_path(spark, "lake"))
    merge_updates(
        read_table(spark, data_dir, "trip_updates"),
        lake.root,
        new_scratch_path(spark, "set_aside"),
    )
    return lake.read(STORED_SCHEMA)


MERGED_TRIPS_SQL = f"""
    WITH newest AS (
        FROM trip_updates WHERE trip_id IS NOT NULL AND start_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY update_id DESC) = 1
    )
    SELECT {TRIP_COLUMNS}, {DATE_AND_HOUR}
    FROM (FROM trips ANTI JOIN newest USING (trip_id) UNION ALL BY NAME FROM newest) WHERE start_time IS NOT NULL
"""


def refresh_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily reports, recompute the days affected by late-arriving trips, and return the stored table."""
    trips = read_trips(spark, data_dir)
    root = new_scratch_path(spark, "daily_reports")
    build_reports(trips, root)
    refresh_reports(trips, read_table(spark, data_dir, "trip_updates"), root)
    return read_reports(spark, root)


REFRESHED_REPORTS_SQL = """
    WITH late AS (
        FROM trip_updates ANTI JOIN trips USING (trip_id) WHERE trip_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY update_id DESC) = 1
    )
    SELECT start_time::DATE AS date, count(DISTINCT trip_id) AS daily_total_count_trip,
           avg(duration_minutes) AS daily_average_duration_minutes,
           count(*) / count(DISTINCT hour(start_time)) AS daily_hourly_average_trip, count(update_id) AS late_rows
    FROM (FROM trips UNION ALL BY NAME FROM late) WHERE start_time IS NOT NULL GROUP BY 1
"""
