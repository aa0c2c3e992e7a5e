"""Data quality checks as named queries over a data directory, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from tripmart.quality import corrections, duplicates, profiling, quarantine
from tripmart.schema import TRIP_SCHEMA
from tripmart.sources.scratch import new_scratch_path
from tripmart.sources.tables import read_table, read_trips
from tripmart.sql_fragments import TRIP_SORT_ORDER, TRIP_COLUMNS


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and string length of every source column."""
    return profiling.profile_columns(read_trips(spark, data_dir))


def _column_profile_sql(field: StructField) -> str:
    name = field.name
    is_string = field.dataType == StringType()
    empty_count_sql, max_length_sql = (
        (f"count(*) FILTER ({name} = '')", f"max(length({name}))")
        if is_string
        else ("NULL", "NULL")
    )
    return f"""
        SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               count(DISTINCT {name}) AS distinct_count,
               {empty_count_sql}::BIGINT AS empty_count, {max_length_sql}::BIGINT AS max_length
        FROM trips
    """


COLUMN_PROFILES_SQL = " UNION ALL ".join(map(_column_profile_sql, TRIP_SCHEMA))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates by how many days after their trip they arrive."""
    return profiling.late_arrival_profile(read_table(spark, data_dir, "trip_updates"))


LATE_ARRIVAL_PROFILE_SQL = """
    SELECT *, sum(update_count) OVER (ORDER BY days_late) / sum(update_count) OVER () AS share_covered
    FROM (
        SELECT (received_at::DATE - start_time::DATE)::INT AS days_late, count(DISTINCT update_id) AS update_count
        FROM trip_updates WHERE start_time IS NOT NULL GROUP BY 1
    )
"""


def preview_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that merging the update feed would insert, move or correct on each day."""
    return corrections.preview_merge(
        read_trips(spark, data_dir), read_table(spark, data_dir, "trip_updates")
    )


UPDATE_EFFECTS_SQL = """
    WITH newest AS (
        SELECT * EXCLUDE (update_id, received_at) FROM trip_updates WHERE trip_id IS NOT NULL AND start_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY update_id DESC) = 1
    ), effects AS (
        SELECT newest.start_time::DATE AS date, count(trips.trip_id) AS replaced,
               CASE WHEN replaced = 0 THEN 'inserted'
                    WHEN bool_or(trips.start_time::DATE <> newest.start_time::DATE) THEN 'other_day'
                    WHEN bool_or(hour(trips.start_time) <> hour(newest.start_time)) THEN 'other_hour'
                    WHEN bool_or(trips IS DISTINCT FROM newest) THEN 'corrected' ELSE 'unchanged' END AS effect
        FROM newest LEFT JOIN trips ON trips.trip_id = newest.trip_id AND trips.start_time IS NOT NULL
        GROUP BY newest.trip_id, date
    )
    SELECT date, effect, count(*) AS trip_count, sum(replaced)::BIGINT AS replaced_rows FROM effects GROUP BY 1, 2
"""


def cap_effect_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of the default row cap on each day."""
    return profiling.cap_effect_by_day(read_trips(spark, data_dir))


CAP_EFFECT_SQL = f"""
    SELECT start_time::DATE AS date, count(*) AS source_rows, count(*) FILTER (NOT kept) AS dropped_rows,
           max(start_time) FILTER (kept)::TIMESTAMP AS last_kept_start, avg(duration_minutes) AS full_mean_minutes,
           avg(duration_minutes) FILTER (kept) AS kept_mean_minutes
    FROM (
        SELECT *, row_number() OVER (PARTITION BY start_time::DATE ORDER BY {TRIP_SORT_ORDER}) <= 1000 AS kept
        FROM trips WHERE start_time IS NOT NULL
    )
    GROUP BY 1
"""


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip id, with its row count and version count."""
    return duplicates.deduplicate_trips(read_trips(spark, data_dir))


DEDUPLICATED_TRIPS_SQL = f"""
    SELECT {TRIP_COLUMNS}, sum(copies) OVER trip::BIGINT AS row_count, count(*) OVER trip AS version_count
    FROM (SELECT *, count(*) AS copies FROM trips WHERE trip_id IS NOT NULL GROUP BY ALL)
    WINDOW trip AS (PARTITION BY trip_id)
    QUALIFY row_number() OVER (trip ORDER BY {TRIP_SORT_ORDER}) = 1
"""


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all trips into a new lake and quarantine, and count the rows in both by date and verdict."""
    root = new_scratch_path(spark, "lake")
    quarantine_root = new_scratch_path(spark, "quarantine")
    quarantine.load_with_quarantine(read_trips(spark, data_dir), root, quarantine_root)
    return quarantine.count_verdicts(spark, root, quarantine_root)


VERDICT_COUNTS_SQL = """
    SELECT start_time::DATE AS date,
           CASE WHEN start_time IS NULL THEN 'no_start_time'
                WHEN coalesce(trim(trip_id, ' '), '') = '' THEN 'no_trip_id'
                WHEN end_time < start_time THEN 'ends_before_start'
                WHEN duration_minutes < 0 THEN 'negative_duration' ELSE 'loaded' END AS verdict,
           count(*) AS row_count
    FROM trips GROUP BY 1, 2
"""
