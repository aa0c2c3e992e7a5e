"""Readers for lakes whose files may be empty, stored outside the partition layout, or have different schemas."""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.object_names import is_data_file
from tripmart.sources import storage
from tripmart.sources.footers import scan_footers
from tripmart.sources.lake import DATA_FILE_GLOB
from tripmart.sources.listing import log_object_names, relative_object_name
from tripmart.sources.scratch import materialize


def read_schema_groups(spark: SparkSession, root: str) -> list[DataFrame]:
    """Read the files under `root` into one DataFrame per distinct schema, adding the source file's `object_id`.

    Zero-byte files, such as those left by failed uploads, are skipped. Any other unreadable file may contain rows,
    so the read fails with an error naming it. A directory whose files share a schema is passed to Spark as a
    single path; only mixed-schema directories are passed file by file.
    """
    object_name = F.col("object_name")
    footers = scan_footers(spark, root).filter(
        is_data_file(object_name, prefix="") & (F.col("size_bytes") > 0)
    )
    schema_hash = F.xxhash64("columns.name", "columns.type")
    folder = F.substring_index(object_name, "/", 2)
    files = materialize(
        footers.select(
            object_name, "error", schema_hash.alias("layout"), folder.alias("folder")
        )
    )
    unreadable_files = files.filter(F.isnotnull("error"))
    if first_unreadable := unreadable_files.orderBy(object_name).first():
        log_object_names(unreadable_files, f"Unreadable files in {root}")
        raise ValueError(
            f"{storage.join(root, first_unreadable.object_name)} is unreadable: {first_unreadable.error}"
        )

    folders = files.groupBy("folder").agg(
        (F.min("layout") == F.max("layout")).alias("agrees")
    )
    path_groups = files.join(folders, "folder").groupBy(
        "layout", F.when(F.col("agrees"), F.col("folder")).otherwise(object_name)
    )
    paths_by_schema = defaultdict(list)
    sample_files = {}
    for schema_key, path, sample_file in path_groups.agg(F.min(object_name)).collect():
        paths_by_schema[schema_key].append(storage.glob_escaped_path(root, path))
        sample_files[schema_key] = storage.glob_escaped_path(root, sample_file)
    if not paths_by_schema:
        raise FileNotFoundError(f"there are no Parquet files under {root}")

    def read_group(schema_key: int) -> DataFrame:
        reader = spark.read.schema(spark.read.parquet(sample_files[schema_key]).schema)
        df = reader.options(
            recursiveFileLookup=True, pathGlobFilter=DATA_FILE_GLOB
        ).parquet(*paths_by_schema[schema_key])
        return df.select(
            F.xxhash64(relative_object_name(spark, root)).alias("object_id"), "*"
        )

    return [read_group(schema_key) for schema_key in sorted(paths_by_schema)]


def read_object_rows(spark: SparkSession, root: str) -> DataFrame:
    """Union all schema groups by name, filling missing columns with nulls. Raise ValueError on conflicting types."""
    schema_groups = read_schema_groups(spark, root)
    column_types = {}
    for column, dtype in (pair for df in schema_groups for pair in df.dtypes):
        if column_types.setdefault(column, dtype) != dtype:
            raise ValueError(
                f"{root} stores {column} as {column_types[column]} and {dtype}; repair or conform it first"
            )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), schema_groups
    )
