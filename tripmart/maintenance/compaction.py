"""Compact small files into fewer, larger ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.object_names import LAKE_PREFIX, is_hidden
from tripmart.maintenance.verification import RowMismatchError
from tripmart.operators.skew import lookup_join, salt
from tripmart.schema import PARTITION_COLUMNS
from tripmart.sources import storage
from tripmart.sources.listing import build_file_inventory, log_object_names
from tripmart.sources.scratch import materialize
from tripmart.sources.validation import inspect_files

# Tens of megabytes of compressed trip data, which one task can write in a few seconds.
ROWS_PER_FILE = 1_000_000

_PARTITION_KEYS = list(PARTITION_COLUMNS)


def compact(
    objects: DataFrame,
    object_rows: DataFrame,
    root: str,
    prefix: str = LAKE_PREFIX,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write each partition of the listed lake to `root` in as few files as `rows_per_file` allows.

    Rows are unchanged and stay in their source file's partition, and a partition's file count never increases.
    Large partitions are written with one task per output file. The job fails if any partition's row count changes.
    Files outside an hour partition are skipped and logged; use `repair_lake` to assign their rows to partitions.
    Returns files_before, bytes_before, row_count and files_after for each partition.
    """
    inventory = materialize(build_file_inventory(objects, prefix))
    log_object_names(
        inventory.filter(F.isnull("date") & ~is_hidden(F.col("object_name"))),
        "Left out, being in no hour folder",
    )
    files = inventory.filter(F.isnotnull("date")).drop("object_name")
    partition_stats = materialize(
        files.join(object_rows.groupBy("object_id").count(), "object_id", "left")
        .groupBy(_PARTITION_KEYS)
        .agg(
            F.count("*").alias("files_before"),
            F.sum("size_bytes").alias("bytes_before"),
            F.zeroifnull(F.sum("count")).alias("rows_before"),
        )
    )
    file_count = F.least(
        "files_before", F.ceil(F.col("rows_before") / rows_per_file)
    ).alias("_files")
    targets = lookup_join(
        files.drop("size_bytes"),
        partition_stats.select(*_PARTITION_KEYS, file_count),
        _PARTITION_KEYS,
    )

    salted_rows = lookup_join(object_rows, targets, ["object_id"]).withColumn(
        "_file", salt(object_rows, F.col("_files"))
    )
    repartitioned = (
        salted_rows.drop("object_id", "_files")
        .repartition(*_PARTITION_KEYS, "_file")
        .drop("_file")
    )
    storage.write_parquet(
        repartitioned, root, partition_by=PARTITION_COLUMNS, maxRecordsPerFile="0"
    )
    return _verify_compaction(partition_stats, root)


def _verify_compaction(input_stats: DataFrame, root: str) -> DataFrame:
    output_stats = (
        inspect_files(input_stats.sparkSession, root)
        .groupBy(_PARTITION_KEYS)
        .agg(F.sum("num_rows").alias("row_count"), F.count("*").alias("files_after"))
    )
    report = materialize(
        input_stats.join(output_stats, _PARTITION_KEYS, "full").fillna(0)
    )
    mismatch = report.filter(F.col("row_count") != F.col("rows_before")).first()
    if mismatch:
        raise RowMismatchError(
            f"{root} has {mismatch.row_count} rows for {mismatch.date} hour {mismatch.hour}, not {mismatch.rows_before}"
        )
    return report.drop("rows_before")
