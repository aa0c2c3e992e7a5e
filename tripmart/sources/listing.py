"""Bucket listings as DataFrames, and the file inventory and table statistics derived from them.

A listing has one row per object: object_id, object_name, size_bytes and uploaded_at. It can come from
`list_objects` or from the inventory report of an object store.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.functions.object_names import LAKE_PREFIX, is_data_file, extract_partition
from tripmart.schema import LISTING_SCHEMA
from tripmart.session import create_small_dataframe
from tripmart.sources import storage
from tripmart.sources.lake import Lake

# Pickle this module by value so that executors need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

NAMES_PER_LOG_LINE = 100

_ARROW_LISTING_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "size_bytes": pa.int64(),
        "uploaded_at": pa.timestamp("us", "UTC"),
    }
)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under `root`, with names relative to it. Spark tasks list the days in parallel.

    If Arrow can't access the file system, fall back to Spark's file listing, which omits only hidden files. The
    same fallback is used for a streaming sink, where it returns the files recorded in the metadata log.
    """
    entries = storage.list_folder(spark, root)
    if not entries:
        return create_small_dataframe(spark, [], LISTING_SCHEMA)
    arrow_location = storage.arrow_location(spark, root)
    if arrow_location is None or Lake(spark, root).is_streamed():
        return _list_objects_with_spark(spark, root)
    folders = create_small_dataframe(
        spark, ({"name": name} for name in entries), "name string"
    )
    files = folders.mapInArrow(
        partial(_list_files_recursively, *arrow_location),
        from_arrow_schema(_ARROW_LISTING_SCHEMA),
    )
    return files.select(F.xxhash64("object_name").alias("object_id"), "*")


def _list_files_recursively(
    file_system: FileSystem, root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = file_system.get_file_info(
            [f"{root}/{name}" for name in batch["name"].to_pylist()]
        )
        pending_dirs = []
        while True:
            files = [
                (info.path[len(root) + 1 :], info.size, info.mtime)
                for info in entries
                if info.is_file
            ]
            if files:
                yield pa.record_batch(list(zip(*files)), schema=_ARROW_LISTING_SCHEMA)
            pending_dirs += [
                info.path for info in entries if info.type == FileType.Directory
            ]
            if not pending_dirs:
                break
            entries = file_system.get_file_info(
                FileSelector(pending_dirs.pop(), allow_not_found=True)
            )


def _list_objects_with_spark(spark: SparkSession, root: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    non_empty_files = files.select(
        relative_object_name(spark, root).alias("object_name"),
        "length",
        "modificationTime",
    )
    # A scan skips empty files, but Spark's file index includes them. The paths stay in the JVM.
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    input_files = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(files._jdf.inputFiles())
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    object_names = paths_df.select(
        relative_object_name(spark, root, "value").alias("object_name")
    )
    return object_names.join(non_empty_files, "object_name", "left").select(
        F.xxhash64("object_name").alias("object_id"),
        "object_name",
        F.zeroifnull("length").alias("size_bytes"),
        F.col("modificationTime").alias("uploaded_at"),
    )


def relative_object_name(
    spark: SparkSession, root: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Convert the file URI in `uri_col` to an object name relative to `root`."""
    # Escape plus signs, which are literal in a URI but would be decoded as spaces by url_decode.
    path = F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, r"\A(\w+):///", "$1:/")
    return F.substr(path, F.lit(len(storage.qualify_path(spark, root).rstrip("/")) + 2))


def log_object_names(objects: DataFrame, message: str) -> None:
    """Log every `object_name` at warning level, fetching one partition at a time to the driver."""
    names = (
        name
        for (name,) in objects.select("object_name").hint("rebalance").toLocalIterator()
    )
    while batch := list(islice(names, NAMES_PER_LOG_LINE)):
        logger.warning("%s: %s", message, ", ".join(sorted(batch)))


def build_file_inventory(objects: DataFrame, prefix: str = LAKE_PREFIX) -> DataFrame:
    """Return the Parquet files under the lake's prefix, with `date` and `hour` for those inside a partition."""
    object_name = F.col("object_name")
    files = objects.where(is_data_file(object_name, prefix)).select(
        "object_id", "object_name", "size_bytes"
    )
    return files.withColumns(extract_partition(object_name, prefix))


def compute_table_stats(
    objects: DataFrame, object_rows: DataFrame, prefix: str = LAKE_PREFIX
) -> DataFrame:
    """Return one row with the file count, row count, total bytes and latest upload time of the listed lake."""
    rows_per_file = object_rows.groupBy("object_id").count()
    files = objects.where(is_data_file(F.col("object_name"), prefix)).join(
        rows_per_file, "object_id", "left"
    )
    return files.agg(
        F.count("*").alias("num_files"),
        F.zeroifnull(F.sum("count")).alias("num_rows"),
        F.zeroifnull(F.sum("size_bytes")).alias("num_bytes"),
        F.max("uploaded_at").alias("last_modified"),
    )
