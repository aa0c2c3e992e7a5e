"""Intermediate tables, stored in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import session_defaults
from tripmart.sources import storage

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_MATERIALIZE_DEFAULTS = {
    # Shuffle files are not reused once a table is materialized, but Spark would keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Wide rows would be sent to Python in 64 MB batches, with several copies of each batch held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return sc.getCheckpointDir()


def new_scratch_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return storage.join(
        _scope.get() or storage.join(get_shared_folder(spark), "tripmart"),
        new_scratch_name(prefix),
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on successful exit. Consume their DataFrames inside the block."""
    with storage.own_folder(
        spark, storage.join(get_shared_folder(spark), "tripmart")
    ) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to scratch storage.

    A Parquet table is smaller than a checkpoint, supports column pruning, and gives the optimizer accurate
    size statistics.
    """
    return _write_and_read_back(
        df, new_scratch_path(df.sparkSession, "step"), partition_by
    )


def materialize_with_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame], location: str | None = None
) -> DataFrame:
    """Materialize the result of `job()`, then delete the job's intermediate tables.

    To keep the result permanently, pass a new `location` outside scratch storage.
    """
    location = location or new_scratch_path(spark, "step")
    with scratch_scope(spark):
        return _write_and_read_back(job(), location, ())


def _write_and_read_back(
    df: DataFrame, location: str, partition_by: tuple[str, ...]
) -> DataFrame:
    with session_defaults(df.sparkSession, _MATERIALIZE_DEFAULTS):
        storage.write_parquet(df, location, partition_by=partition_by)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(location)
    return materialized_df.select(df.columns) if partition_by else materialized_df
