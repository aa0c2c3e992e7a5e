"""Versioned snapshots of a table that is repeatedly overwritten in full, e.g. by every micro-batch of a stream.

Versions rotate through a fixed set of slot directories, and each write ends with a commit marker. Readers use the
latest committed version, so they always see a complete table, even during a write or after a crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.session import create_small_dataframe
from tripmart.sources import storage

NUM_SLOTS = 3
_COMMIT_MARKER = "_batch"


def publish_snapshot(
    df: DataFrame, root: str, version: int | None = None, file_format: str = "parquet"
) -> None:
    """Publish `df` as snapshot `version` (default: the next version). `df` may derive from the current snapshot."""
    slot_versions = get_committed_slots(df.sparkSession, root)
    current_slot = max(slot_versions, key=slot_versions.get, default=-1)
    version = slot_versions.get(current_slot, -1) + 1 if version is None else version
    write_slot(df, root, (current_slot + 1) % NUM_SLOTS, version, file_format)


def read_snapshot(
    spark: SparkSession,
    root: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the latest committed snapshot, or return an empty DataFrame if there is none."""
    slot_versions = get_committed_slots(spark, root)
    if not slot_versions:
        return create_small_dataframe(spark, [], schema)
    return read_slot(
        spark, root, max(slot_versions, key=slot_versions.get), schema, file_format
    )


def get_snapshot_version(spark: SparkSession, root: str) -> int:
    """Return the latest committed version, or -1 if there is none."""
    return max(get_committed_slots(spark, root).values(), default=-1)


def get_committed_slots(spark: SparkSession, root: str) -> dict[int, int]:
    """Return a mapping from each committed slot to its version."""
    slots = (
        int(name.removeprefix("slot="))
        for name in storage.list_folder(spark, root)
        if name.startswith("slot=")
    )
    markers = {
        slot: storage.join(_slot_path(root, slot), _COMMIT_MARKER) for slot in slots
    }
    return {
        slot: int(storage.read_text(spark, path))
        for slot, path in markers.items()
        if storage.exists(spark, path)
    }


def write_slot(
    df: DataFrame, root: str, slot: int, version: int, file_format: str = "parquet"
) -> None:
    """Overwrite a slot, then write its commit marker."""
    if file_format == "parquet":
        storage.write_parquet(df, _slot_path(root, slot), "overwrite")
    else:
        df.write.save(
            _slot_path(root, slot), file_format, "overwrite", compression="gzip"
        )
    storage.write_text(
        df.sparkSession,
        storage.join(_slot_path(root, slot), _COMMIT_MARKER),
        str(version),
    )


def read_slot(
    spark: SparkSession,
    root: str,
    slot: int,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a committed slot."""
    return spark.read.load(_slot_path(root, slot), file_format, schema)


def _slot_path(root: str, slot: int) -> str:
    return storage.join(root, f"slot={slot}")
