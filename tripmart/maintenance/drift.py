"""Repair schema drift by conforming column names and types to the declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tripmart.functions.cleaning import is_invalid_integer, to_exact_bigint
from tripmart.schema import DECLARED_FIELDS, conform, select_declared_columns_first
from tripmart.sources import storage
from tripmart.sources.lake import Lake, to_lake_rows, require_disjoint_paths
from tripmart.sources.layouts import read_schema_groups

# Maps column names used by earlier loads to their names in the declared schema.
LEGACY_COLUMN_NAMES = {"bike_id": "bikeid"}

_INTEGER_COLUMNS = {
    field.name for field in DECLARED_FIELDS if field.dataType == LongType()
}


def conform_drifted(
    object_rows: DataFrame, root: str, quarantine_root: str
) -> DataFrame:
    """Write rows that convert losslessly to a new lake, and quarantine the rest unchanged.

    Integer columns are upcast to double when a batch with missing values passes through pandas. NaN is converted
    back to null; fractions, infinities and values too large to represent exactly are never rounded. Undeclared
    columns are preserved. Returns all rows after conversion, each with its status: 'ok', 'no_start_time' or
    'bad_number'.
    """
    return _conform_layouts([object_rows], root, quarantine_root)


def conform_lake(
    spark: SparkSession, drifted_root: str, root: str, quarantine_root: str
) -> DataFrame:
    """Conform a stored lake as in `conform_drifted`, allowing column names and types to differ between files."""
    return _conform_layouts(
        read_schema_groups(spark, drifted_root), root, quarantine_root
    )


def with_conversion_status(rows: DataFrame) -> DataFrame:
    """Add a conversion `status` column to one schema group: 'ok', 'no_start_time' or 'bad_number'."""
    if "start_time" not in rows.columns:
        rows = rows.withColumn("start_time", F.lit(None).cast("timestamp"))
    has_invalid_integer = reduce(
        or_,
        (
            is_invalid_integer(F.col(name))
            for name in _find_drifted_integer_columns(rows)
        ),
        F.lit(False),
    )
    status = (
        F.when(F.isnull("start_time"), "no_start_time")
        .when(has_invalid_integer, "bad_number")
        .otherwise("ok")
    )
    return rows.withColumn("status", status)


def converted(rows: DataFrame) -> DataFrame:
    """Rename and cast one schema group to the declared schema. Drifted values that aren't exact integers become null."""
    integer_casts = {
        name: to_exact_bigint(F.col(name))
        for name in _find_drifted_integer_columns(rows)
    }
    return conform(
        rows.withColumnsRenamed(LEGACY_COLUMN_NAMES).withColumns(integer_casts)
    )


def quarantine_layouts(
    validated_groups: Sequence[DataFrame], quarantine_root: str
) -> list[DataFrame]:
    """Write rows whose status isn't 'ok' unchanged, with one folder per schema group, and read them back."""
    quarantined_groups = []
    for index, rows in enumerate(validated_groups):
        path = storage.join(quarantine_root, f"layout={index}")
        storage.write_parquet(
            rows.where(F.col("status") != "ok").hint("rebalance"), path
        )
        quarantined_groups.append(
            storage.read_parquet(rows.sparkSession, path, rows.schema)
        )
    return quarantined_groups


def _conform_layouts(
    schema_groups: Sequence[DataFrame], root: str, quarantine_root: str
) -> DataFrame:
    spark = schema_groups[0].sparkSession
    require_disjoint_paths(spark, root, quarantine_root)
    validated_groups = [with_conversion_status(rows) for rows in schema_groups]
    rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(converted, validated_groups),
    )
    Lake(spark, root).create(
        to_lake_rows(
            select_declared_columns_first(
                rows.where(F.col("status") == "ok").drop("object_id", "status")
            )
        )
    )
    quarantine_layouts(validated_groups, quarantine_root)
    return rows


def _find_drifted_integer_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in rows.dtypes
        if name in _INTEGER_COLUMNS and dtype in ("float", "double")
    ]
