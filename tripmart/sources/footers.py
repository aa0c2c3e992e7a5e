"""Per-file metadata for a lake, read from the Parquet footers by Spark tasks.

Spark's reader exposes only the merged schema and fails on the first corrupt file. Reading the footers gives
each file's column types, row count and null counts without scanning the data.
"""

from __future__ import annotations

import logging
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.errors import PySparkException, PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tripmart.functions.object_names import DATA_SUFFIX, is_hidden
from tripmart.schema import project
from tripmart.session import create_small_dataframe, get_task_slots
from tripmart.sources import storage
from tripmart.sources.listing import list_objects, relative_object_name
from tripmart.sources.scratch import materialize, new_scratch_path
from tripmart.sources.snapshots import publish_snapshot, read_snapshot

logger = logging.getLogger(__name__)

# Pickle this module by value so that executors need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Which columns to decode in addition to reading the footer: none, those without null count statistics, or all of
# them, which also detects corrupt data pages in a file with a valid footer.
DecodeMode = Literal["nothing", "uncounted", "everything"]

# Footer cache directory inside the lake. The cache is stored as JSON so it can't be mistaken for data files.
FOOTER_CACHE_FOLDER = "_footers"
FILES_PER_LOCAL_BATCH = 10_000
LOCAL_READERS = 16

# With these options Spark skips the rest of a corrupt file instead of failing, so corruption shows up as a row
# count mismatch.
_PAGE_CHECK_OPTIONS = {
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
    "parquet.page.verify-checksum.enabled": "true",
}
_FILE_KEY_COLUMNS = ["object_name", "size_bytes", "modified_ms"]
_COLUMN_STATS_TYPE = pa.struct(
    [("name", pa.string()), ("type", pa.string()), ("non_null_count", pa.int64())]
)
_FOOTER_SCHEMA = pa.schema(
    [
        ("object_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_ms", pa.int64()),
        ("num_rows", pa.int64()),
        ("columns", pa.list_(_COLUMN_STATS_TYPE)),
        ("error", pa.string()),
        ("is_new", pa.bool_()),
    ]
)


def scan_footers(
    spark: SparkSession,
    root: str,
    decode: DecodeMode = "nothing",
    only_new: bool = False,
) -> DataFrame:
    """Return one row of footer metadata per non-hidden file under `root`.

    Each row has object_name, size_bytes, modified_ms, num_rows, columns, error and is_new. Files not ending in
    `.parquet` are not opened. With `only_new`, readable files whose name, size and modification time match an
    entry from `write_footer_cache` are served from the cache, with `is_new` set to false.
    """
    schema = from_arrow_schema(_FOOTER_SCHEMA)
    if not storage.exists(spark, root):
        return create_small_dataframe(spark, [], schema)
    visible_files = list_objects(spark, root).where(~is_hidden(F.col("object_name")))
    files = visible_files.withColumn("modified_ms", F.unix_millis("uploaded_at"))
    if only_new:
        files = files.join(
            _read_footer_cache(spark, root).where(F.isnull("error")),
            _FILE_KEY_COLUMNS,
            "left",
        )
    files = project(files, schema).withColumn("is_new", F.isnull("is_new"))
    arrow_location = storage.arrow_location(spark, root)
    if arrow_location is None:
        return _read_footers_on_driver(materialize(files), root, decode)
    # Repartition before opening any files to avoid skew, since one day may hold most of them.
    repartitioned_files = files.repartition(get_task_slots(spark), "object_name")
    return repartitioned_files.mapInArrow(
        partial(_read_footer_batches, *arrow_location, decode), schema
    )


def write_footer_cache(footers: DataFrame, root: str) -> DataFrame:
    """Cache the result of `scan_footers` in the lake for reuse across sessions, and return the cached copy."""
    if not storage.exists(footers.sparkSession, root):
        return footers
    publish_snapshot(
        footers, storage.join(root, FOOTER_CACHE_FOLDER), file_format="json"
    )
    return _read_footer_cache(footers.sparkSession, root)


def _read_footer_cache(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(
        spark,
        storage.join(root, FOOTER_CACHE_FOLDER),
        from_arrow_schema(_FOOTER_SCHEMA),
        "json",
    )


def _read_footer_batches(
    file_system: FileSystem,
    root: str,
    decode: DecodeMode,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        footers = [
            _read_footer(
                file,
                partial(file_system.open_input_file, f"{root}/{file['object_name']}"),
                decode,
            )
            for file in batch.filter(batch["is_new"]).to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(footers, _FOOTER_SCHEMA)
        yield batch.filter(pc.invert(batch["is_new"])).cast(_FOOTER_SCHEMA)


def _read_footers_on_driver(
    files: DataFrame, root: str, decode: DecodeMode
) -> DataFrame:
    """Read the footers of new files in batches on the driver, since Python tasks can't use Hadoop file systems.

    Spark's reader decodes the data pages on the executors. Only files that it can't fully read are decoded on
    the driver, to distinguish corruption from types that Spark doesn't support.
    """
    logger.warning(
        "Arrow can't reach %s, so footers are read by this process instead of the executors",
        root,
    )
    spark = files.sparkSession
    scratch_path = new_scratch_path(files.sparkSession, "footers")

    def read_remote_footer(decode: DecodeMode, file: dict) -> dict:
        open_file = partial(
            storage.RemoteFile,
            spark,
            storage.join(root, file["object_name"]),
            file["size_bytes"],
        )
        return _read_footer(file, open_file, decode)

    def fill_non_null_counts(counts_by_file: dict, file: dict, footer: dict) -> dict:
        if not _columns_to_decode(footer, decode):
            return footer
        counts = counts_by_file.get((footer["object_name"], footer["num_rows"]))
        if counts is None:
            return read_remote_footer(decode, file)
        for column in footer["columns"]:
            column["non_null_count"] = counts.get(
                column["name"], column["non_null_count"]
            )
        return footer

    new_files = (file.asDict() for file in files.where("is_new").toLocalIterator())
    with ThreadPoolExecutor(LOCAL_READERS) as pool:
        while batch := list(islice(new_files, FILES_PER_LOCAL_BATCH)):
            footers = list(pool.map(partial(read_remote_footer, "nothing"), batch))
            footers_with_counts = pool.map(
                partial(
                    fill_non_null_counts,
                    _count_non_null_values(spark, root, footers, decode),
                ),
                batch,
                footers,
            )
            storage.write_parquet(
                create_small_dataframe(spark, footers_with_counts, files.schema),
                scratch_path,
                "append",
            )
    return files.where(~F.col("is_new")).union(
        storage.read_parquet(spark, scratch_path, files.schema)
    )


def _columns_to_decode(footer: dict, decode: DecodeMode) -> tuple[tuple[str, str], ...]:
    return tuple(
        (column["name"], column["type"])
        for column in footer["columns"] or ()
        if decode == "everything"
        or (decode == "uncounted" and column["non_null_count"] is None)
    )


def _count_non_null_values(
    spark: SparkSession, root: str, footers: list[dict], decode: DecodeMode
) -> dict:
    """Return the non-null count of each decoded column, keyed by (object name, number of rows Spark could read)."""
    paths_by_schema = defaultdict(list)
    counts_by_file = {}
    for footer in footers:
        if columns := _columns_to_decode(footer, decode):
            paths_by_schema[columns].append(
                storage.glob_escaped_path(root, footer["object_name"])
            )
    for columns, paths in paths_by_schema.items():
        names, types = zip(*columns)
        quoted_names = [f"`{name.replace('`', '``')}`" for name in names]
        # A count only checks for nulls, so hash the values to force Spark to decode them.
        agg_exprs = (
            F.count("*"),
            F.array(*map(F.count, quoted_names)),
            F.max(F.xxhash64(*quoted_names)),
        )
        try:
            reader = spark.read.schema(
                ", ".join(map(" ".join, zip(quoted_names, types)))
            ).options(**_PAGE_CHECK_OPTIONS)
            file_stats = (
                reader.parquet(*paths)
                .groupBy(relative_object_name(spark, root))
                .agg(*agg_exprs)
                .collect()
            )
        except (PySparkException, Py4JJavaError) as error:
            logger.warning(
                "Spark can't decode %d files, so this process does: %s",
                len(paths),
                error,
            )
            continue
        counts_by_file |= {
            (name, num_rows): dict(zip(names, counts))
            for name, num_rows, counts, _ in file_stats
        }
    return counts_by_file


def _read_footer(
    file: dict, open_file: Callable[[], pa.NativeFile], decode: DecodeMode
) -> dict:
    if not file["object_name"].endswith(DATA_SUFFIX):
        return file
    try:
        with open_file() as stream:
            parquet_file = pq.ParquetFile(stream, page_checksum_verification=True)
            return {
                **file,
                "num_rows": parquet_file.metadata.num_rows,
                "columns": _get_column_stats(parquet_file, decode),
            }
    except (pa.ArrowException, OSError) as error:
        return {**file, "error": str(error)}


def _get_column_stats(parquet_file: pq.ParquetFile, decode: DecodeMode) -> list[dict]:
    footer = parquet_file.metadata
    column_indexes = {
        footer.schema.column(index).path: index for index in range(footer.num_columns)
    }
    column_stats = []
    for field in parquet_file.schema_arrow:
        column_index = column_indexes.get(field.name)
        physical_type = (
            None
            if column_index is None
            else footer.schema.column(column_index).physical_type
        )
        null_count = (
            None
            if column_index is None
            else _get_footer_null_count(footer, column_index)
        )
        if decode == "everything" or (decode == "uncounted" and null_count is None):
            batches = parquet_file.iter_batches(columns=[field.name], use_threads=False)
            null_count = sum(batch[0].null_count for batch in batches)
        non_null_count = None if null_count is None else footer.num_rows - null_count
        column_stats.append(
            {
                "name": field.name,
                "type": _to_spark_type(field.type, physical_type),
                "non_null_count": non_null_count,
            }
        )
    return column_stats


def _get_footer_null_count(footer: pq.FileMetaData, column_index: int) -> int | None:
    """Return a column's null count from the footer, or None if the writer omitted the statistics."""
    row_group_stats = [
        footer.row_group(index).column(column_index).statistics
        for index in range(footer.num_row_groups)
    ]
    if any(
        statistics is None or not statistics.has_null_count
        for statistics in row_group_stats
    ):
        return None
    return sum(statistics.null_count for statistics in row_group_stats)


def _to_spark_type(arrow_type: pa.DataType, physical_type: str | None) -> str:
    """Return the name of the type Spark would read, or the Arrow type name if Spark doesn't support it."""
    if physical_type == "INT96":
        return "timestamp"
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        return str(arrow_type)
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except PySparkTypeError:
        return str(arrow_type)
