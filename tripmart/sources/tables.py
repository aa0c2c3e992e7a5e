"""Readers for the jobs' source tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.schema import (
    DRIFTED_SCHEMA,
    LISTING_SCHEMA,
    RUN_SCHEMA,
    STORED_SCHEMA,
    TRIP_SCHEMA,
    UPDATE_SCHEMA,
)
from tripmart.sources import storage
from tripmart.sources.catalog import read_days_directly
from tripmart.sources.lake import Lake

# The tables in a data directory, each stored as NAME.parquet.
TABLE_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "trip_updates": UPDATE_SCHEMA,
    "lake_objects": LISTING_SCHEMA,
    "lake_rows": DRIFTED_SCHEMA,
    "load_runs": RUN_SCHEMA,
}

# Text formats are untyped. Fail on malformed records instead of parsing them as rows of nulls.
_TEXT_FORMAT_OPTIONS = {
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
    },
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
}


def table_location(data_dir: str, table_name: str) -> str:
    """Return a table's path within `data_dir`, which may be a single file or a directory of files."""
    return storage.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` with its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_location(data_dir, table_name)
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full source trips table from `data_dir`."""
    return read_table(spark, data_dir, "trips")


def read_source(
    spark: SparkSession,
    source: str,
    source_format: str | None = None,
    schema: StructType = TRIP_SCHEMA,
    days: Collection[dt.date] | None = None,
    **options: str,
) -> DataFrame:
    """Read a catalog 'table', a 'lake', or a source in any format that Spark supports.

    The format defaults to Parquet if `source` contains a slash, and to a catalog table otherwise. CSV and JSON
    are read with `schema`; tables and self-describing formats use their own. Pass `days` to prune partitions and
    avoid listing the rest of a lake. Rows from other days may still be returned, so the caller must also filter.
    """
    source_format = source_format or ("parquet" if "/" in source else "table")
    if source_format == "table":
        pruned_df = None if days is None else read_days_directly(spark, source, days)
        return (
            spark.read.options(**options).table(source)
            if pruned_df is None
            else pruned_df
        )
    if source_format == "lake":
        return Lake(spark, source).read(STORED_SCHEMA, days)
    reader = spark.read.format(source_format)
    if source_format in _TEXT_FORMAT_OPTIONS:
        reader = reader.schema(schema).options(**_TEXT_FORMAT_OPTIONS[source_format])
    return reader.options(**options).load(source)
