"""Validate a lake's files against the declared schema before table registration."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripmart.functions.object_names import (
    parent_folder,
    is_data_file,
    extract_partition,
)
from tripmart.schema import DECLARED_SCHEMA, PARTITION_COLUMNS
from tripmart.sources import storage
from tripmart.sources.footers import DecodeMode, scan_footers
from tripmart.sources.listing import log_object_names
from tripmart.sources.scratch import materialize

# Keeps error messages readable. The log and `bad_files_output` list every bad file.
MAX_REPORTED_FILES = 100
_BLOCKING_FILE_STATUSES = ("unreadable", "misplaced")


@dataclass(frozen=True)
class ColumnValidationResult:
    """Validation result for a declared or stored column: 'ok', 'missing', 'extra' or 'type_mismatch'."""

    column_name: str
    status: str
    non_null_count: int
    stored_types: tuple[str, ...] = ()


@dataclass(frozen=True)
class LakeValidationResult:
    """Validation result for a lake.

    The totals cover readable Parquet files in valid partitions. The `*_checked` counts cover the subset of those
    files opened in this run.
    """

    root: str
    num_files: int
    num_rows: int
    num_bytes: int
    columns: tuple[ColumnValidationResult, ...]
    stray_file_count: int
    bad_file_count: int
    bad_files: tuple[str, ...]
    files_checked: int
    rows_checked: int
    partitions_checked: int
    partitions: frozenset[str] = field(repr=False)

    @property
    def problems(self) -> list[str]:
        """Errors that block registration. Missing columns, extra columns and non-data files are allowed."""
        mismatches = [
            column for column in self.columns if column.status == "type_mismatch"
        ]
        type_errors = [
            f"{c.column_name} is stored as {' and '.join(c.stored_types)}"
            for c in mismatches
        ]
        num_omitted = self.bad_file_count - len(self.bad_files)
        return [
            *type_errors,
            *self.bad_files,
            *([f"and {num_omitted} more bad files"] if num_omitted else []),
        ]

    @property
    def may_register(self) -> bool:
        """Whether a table registered over the lake could read every row."""
        return not self.problems


class InvalidLakeError(ValueError):
    """Raised when a lake fails validation. The `check` attribute holds the validation result."""

    def __init__(self, result: LakeValidationResult) -> None:
        super().__init__(
            f"the lake at {result.root} is not valid: {'; '.join(result.problems)}"
        )
        self.check = result


def inspect_files(
    spark: SparkSession, root: str, decode: DecodeMode = "nothing"
) -> DataFrame:
    """List every file in a lake with its footer metadata, `date`, `hour` and validation status (`verdict`).

    The status is 'stray' (not named like a Parquet data file), 'unreadable', 'misplaced' (not directly under
    date=YYYY-MM-DD/hour=HH) or 'data'. An unpadded hour counts as misplaced because a table would expose it as is.
    """
    return _with_validation_status(scan_footers(spark, root, decode))


def validate_lake(
    spark: SparkSession,
    root: str,
    schema: StructType = DECLARED_SCHEMA,
    decode: DecodeMode = "uncounted",
    bad_files_output: str | None = None,
) -> LakeValidationResult:
    """Open every file and validate its actual columns and types against `schema`.

    With `decode="nothing"` the statuses are the same, but non-null counts cover only files that have the statistics.
    """
    return validate_footers(
        scan_footers(spark, root, decode), root, schema, bad_files_output
    )


def validate_footers(
    footers: DataFrame,
    root: str,
    schema: StructType,
    bad_files_output: str | None = None,
) -> LakeValidationResult:
    """Validate a lake using the output of `scan_footers`.

    Unreadable, misplaced and type-mismatched files are logged, and written to `bad_files_output` if given.
    """
    files_df = _with_validation_status(footers)
    is_first_column = F.zeroifnull("place") == 0
    partition = F.when(
        is_first_column & (F.col("verdict") == "data"),
        parent_folder(F.col("object_name")),
    )
    # Aggregate across files with the same columns, so the driver collects one row per column and one per partition.
    stats = (
        files_df.select("*", F.posexplode_outer("columns").alias("place", "column"))
        .withColumns({"is_first": is_first_column, "folder": partition})
        .groupBy(
            "verdict", "is_new", "is_first", "folder", "column.name", "column.type"
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("num_rows").alias("rows"),
            F.sum("size_bytes").alias("bytes"),
            F.zeroifnull(F.sum("column.non_null_count")).alias("values"),
        )
        .collect()
    )
    new_file_stats = [row for row in stats if row.is_new]

    def sum_metric(metric: str, *statuses: str, rows: list[Row] = stats) -> int:
        return sum(
            row[metric] for row in rows if row.is_first and row.verdict in statuses
        )

    column_stats = [
        row for row in stats if row.verdict == "data" and row.name is not None
    ]
    column_results = (
        _validate_columns(column_stats, schema, sum_metric("rows", "data"))
        if column_stats
        else ()
    )
    mismatched_fields = [
        schema[column.column_name]
        for column in column_results
        if column.status == "type_mismatch"
    ]
    bad_file_count, bad_files = 0, ()
    if (
        mismatched_fields
        or sum_metric("files", *_BLOCKING_FILE_STATUSES)
        or bad_files_output
    ):
        bad_file_count, bad_files = _report_bad_files(
            files_df, mismatched_fields, bad_files_output
        )
    return LakeValidationResult(
        root=root,
        num_files=sum_metric("files", "data"),
        num_rows=sum_metric("rows", "data"),
        num_bytes=sum_metric("bytes", "data"),
        columns=column_results,
        stray_file_count=sum_metric("files", "stray"),
        bad_file_count=bad_file_count,
        bad_files=bad_files,
        files_checked=sum_metric("files", "data", rows=new_file_stats),
        rows_checked=sum_metric("rows", "data", rows=new_file_stats),
        partitions_checked=len({row.folder for row in new_file_stats if row.folder}),
        partitions=frozenset(row.folder for row in stats if row.folder),
    )


def _with_validation_status(footers: DataFrame) -> DataFrame:
    object_name = F.col("object_name")
    status = (
        F.when(~is_data_file(object_name, prefix=""), "stray")
        .when(F.isnotnull("error"), "unreadable")
        .when(
            parent_folder(object_name).endswith(F.concat(F.lit("/hour="), "hour")),
            "data",
        )
        .otherwise("misplaced")
    )
    return footers.withColumns(extract_partition(object_name, prefix="")).withColumn(
        "verdict", status
    )


def _validate_columns(
    stats: list[Row], schema: StructType, num_rows: int
) -> tuple[ColumnValidationResult, ...]:
    declared_types = {column.name: column.dataType.simpleString() for column in schema}

    def validate_column(name: str) -> ColumnValidationResult:
        if name in PARTITION_COLUMNS:
            return ColumnValidationResult(name, "ok", num_rows)
        column_stats = [row for row in stats if row.name == name]
        stored_types = tuple(sorted({row.type for row in column_stats}))
        if not column_stats:
            status = "missing"
        elif name not in declared_types:
            status = "extra"
        else:
            status = (
                "ok" if stored_types == (declared_types[name],) else "type_mismatch"
            )
        return ColumnValidationResult(
            name, status, sum(row["values"] for row in column_stats), stored_types
        )

    return tuple(
        map(
            validate_column,
            [
                *declared_types,
                *sorted({row.name for row in stats} - declared_types.keys()),
            ],
        )
    )


def _report_bad_files(
    files_df: DataFrame, mismatched_fields: list[StructField], output_path: str | None
) -> tuple[int, tuple[str, ...]]:
    """Log and optionally write all bad files. Return their count and up to `MAX_REPORTED_FILES` error messages."""

    def describe_mismatch(column: Column) -> Column:
        conditions = [
            (column["name"] == f.name) & (column["type"] != f.dataType.simpleString())
            for f in mismatched_fields
        ]
        return F.when(
            reduce(or_, conditions, F.lit(False)),
            F.concat_ws(" is ", column["name"], column["type"]),
        )

    type_errors = F.nullif(
        F.array_join(F.transform("columns", describe_mismatch), ", "), F.lit("")
    )
    status = F.when(
        (F.col("verdict") == "data") & F.isnotnull(type_errors), "mistyped"
    ).otherwise(F.col("verdict"))
    status_df = files_df.select(
        "object_name",
        status.alias("verdict"),
        F.coalesce("error", type_errors).alias("error"),
    )
    bad_df = materialize(status_df.filter(~F.col("verdict").isin("data", "stray")))
    log_object_names(bad_df, "Bad files")
    if output_path:
        storage.write_parquet(bad_df, output_path)
    message = F.concat_ws(
        ": ", F.concat("object_name", F.lit(" is "), "verdict"), "error"
    )
    return bad_df.count(), tuple(
        text
        for (text,) in bad_df.orderBy("object_name")
        .select(message)
        .take(MAX_REPORTED_FILES)
    )
