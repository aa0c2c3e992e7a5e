"""Move misplaced rows to the partition that matches their start time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.object_names import (
    LAKE_PREFIX,
    build_partition_path,
    parent_folder,
)
from tripmart.maintenance.verification import require_same_rows
from tripmart.operators.skew import lookup_join
from tripmart.sources import storage
from tripmart.sources.lake import Lake, to_lake_rows, require_disjoint_paths
from tripmart.sources.scratch import materialize

QUARANTINE_FOLDER = "quarantine"


def find_misplaced(
    objects: DataFrame, object_rows: DataFrame, prefix: str = LAKE_PREFIX
) -> DataFrame:
    """Count misplaced rows and their files by current (`old_folder`) and expected (`new_folder`) location."""
    new_folder = F.coalesce(
        build_partition_path(F.col("start_time"), prefix), F.lit(QUARANTINE_FOLDER)
    )
    file_row_counts = object_rows.groupBy(
        "object_id", new_folder.alias("new_folder")
    ).count()
    current_folders = objects.select(
        "object_id", parent_folder(F.col("object_name")).alias("old_folder")
    )
    return (
        file_row_counts.join(current_folders, "object_id")
        .filter(F.col("old_folder") != F.col("new_folder"))
        .groupBy("old_folder", "new_folder")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("file_count"))
    )


def repair_misplaced(
    objects: DataFrame,
    object_rows: DataFrame,
    root: str,
    quarantine_root: str,
    prefix: str = LAKE_PREFIX,
) -> DataFrame:
    """Write the rows of all listed files to a new, correctly partitioned lake and return counts of the moved rows.

    Rows without a start time are written to `quarantine_root`. Both outputs are read back, and the job fails
    unless their union matches the input rows exactly.
    """
    spark = object_rows.sparkSession
    require_disjoint_paths(spark, root, quarantine_root)
    # Few files are unlisted, so an anti join on them rarely needs a shuffle, unlike a semi join on the listed files.
    unlisted_files = materialize(_find_unlisted_files(objects, object_rows))
    rows = lookup_join(object_rows, unlisted_files, ["object_id"], "anti").drop(
        "object_id"
    )
    lake = Lake(spark, root)
    lake.create(to_lake_rows(rows))
    storage.write_parquet(
        rows.filter(F.isnull("start_time")).hint("rebalance"), quarantine_root
    )
    quarantined_rows = spark.read.schema(rows.schema).parquet(quarantine_root)
    require_same_rows(rows, lake.read(rows.schema).union(quarantined_rows), root)
    return find_misplaced(objects, object_rows, prefix)


def _find_unlisted_files(objects: DataFrame, object_rows: DataFrame) -> DataFrame:
    listed_ids = objects.select("object_id", F.lit(True).alias("is_listed"))
    all_ids = listed_ids.union(object_rows.select("object_id", F.lit(False)))
    files = all_ids.groupBy("object_id").agg(F.bool_or("is_listed").alias("is_listed"))
    return files.filter(~F.col("is_listed")).select("object_id")
