"""Helpers for the caller's Spark session. Only the CLI creates or stops a session."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark's 10 MB default is meant for size estimates from compressed files. This threshold applies to in-memory sizes.
DEFAULT_BROADCAST_LIMIT = "128m"

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like `session_settings`, but values already set by the cluster or caller take precedence."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, missing_settings):
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster, even before its executors are allocated."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition discovery at one task per slot. Spark's task per directory is slower than many reports."""
    return session_defaults(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_task_slots(spark)
            )
        },
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for measured table sizes; negative if broadcasting is disabled."""
    setting = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_LIMIT)
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * _BYTE_UNITS[unit]


def to_struct_type(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing DDL strings such as "date date, trips bigint"."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a job summary. Keys not in the schema are ignored.

    Uses Arrow, so reading the result doesn't start Python workers.
    """
    struct_type = to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
