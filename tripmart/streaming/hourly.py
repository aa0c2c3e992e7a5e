"""Finalized hourly counts of trip starts per station, with late-arriving rows stored separately.

Spark's watermark would close the windows but silently drop late rows, so each batch persists the state itself:

    closed/batch=N   windows closed by this batch, published once and immutable
    late/batch=N     this batch's rows for windows that were already closed
    open/slot=N      counts for open windows, and the cutoff before which all windows are closed

Batches are idempotent: each reads only the previous batch's state and overwrites only its own directories. State
alternates between two slots, and no directory is created for empty output.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.clock import SECONDS_PER_HOUR, hour_start
from tripmart.session import create_small_dataframe
from tripmart.sources import storage
from tripmart.streaming.runtime import start

# A window closes once a trip arrives whose start time is at least this long after the window's end.
ALLOWED_LATENESS_HOURS = 2

_KEY_COLUMNS = ["start_station_id", "hour_start"]
_COUNT_SCHEMA = "start_station_id bigint, hour_start timestamp, on_time_rows bigint"
_BOUNDARY = "_closed_before"
_FLUSHING = "_flushing"
_FLUSHED = "_flushed"


@dataclass(frozen=True)
class _WindowState:
    """Counts for open windows, and the cutoff in epoch seconds before which windows are closed (initially None)."""

    open_counts: DataFrame
    closed_before: int | None


def start_hourly_starts(
    trips: DataFrame,
    root: str,
    checkpoint: str,
    interval: str | None = None,
    grace_hours: int = ALLOWED_LATENESS_HOURS,
) -> StreamingQuery:
    """Publish trip start counts per station as each hourly window closes."""
    writer = trips.filter(F.isnotnull("start_time")).writeStream.foreachBatch(
        partial(_process_batch, root, grace_hours)
    )
    return start(trips.sparkSession, writer, checkpoint, interval)


def close_open_windows(spark: SparkSession, root: str) -> None:
    """Flush the open windows after the stream is drained and stopped. They stay closed if the stream resumes."""
    slot_paths = [
        storage.join(root, "open", name)
        for name in storage.list_folder(spark, storage.join(root, "open"))
    ]
    if not slot_paths:
        return
    batch_ids = [_read_commit_metadata(spark, path).get("batch") for path in slot_paths]
    if None in batch_ids:
        raise RuntimeError(
            "the last batch is unfinished; drain the stream before closing its hours"
        )
    last_batch_id = max(batch_ids)
    if _FLUSHING not in storage.list_folder(spark, _state_path(root, last_batch_id)):
        storage.write_text(
            spark, storage.join(_state_path(root, last_batch_id), _FLUSHING)
        )
    _restore_state(spark, root, last_batch_id)


def read_hourly_starts(spark: SparkSession, root: str) -> DataFrame:
    """Return the published `on_time_rows`, the `late_rows` and their total `row_count` per station and hour."""
    published_df = storage.read_parquet(
        spark, storage.join(root, "closed"), _COUNT_SCHEMA
    )
    late_df = storage.read_parquet(
        spark,
        storage.join(root, "late"),
        "start_station_id bigint, start_time timestamp",
    )
    return (
        published_df.unionByName(
            _count_hourly_starts(late_df, "late_rows"), allowMissingColumns=True
        )
        .groupBy(_KEY_COLUMNS)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("on_time_rows", "late_rows")
            )
        )
        .withColumn("row_count", F.col("on_time_rows") + F.col("late_rows"))
    )


def _process_batch(
    root: str, grace_hours: int, batch: DataFrame, batch_id: int
) -> None:
    spark = batch.sparkSession
    state_dir = _state_path(root, batch_id)
    if _read_commit_metadata(spark, state_dir).get("batch") == batch_id:
        return
    state = _restore_state(spark, root, batch_id - 1)
    is_late = _is_before("start_time", state.closed_before)
    _write_if_not_empty(batch.filter(is_late), _batch_path(root, "late", batch_id))

    new_counts = _count_hourly_starts(batch.filter(~is_late), "on_time_rows")
    counts = (
        state.open_counts.union(new_counts)
        .groupBy(_KEY_COLUMNS)
        .agg(F.sum("on_time_rows").alias("on_time_rows"))
    )
    # Include the closing windows in the state so the batch is aggregated only once. State readers filter them out.
    storage.write_parquet(counts, state_dir, "overwrite")
    state_df = storage.read_parquet(spark, state_dir, _COUNT_SCHEMA)

    latest_hour = _get_latest_hour(state_df)
    watermark = (
        None if latest_hour is None else latest_hour - grace_hours * SECONDS_PER_HOUR
    )
    closed_before = max(
        (cutoff for cutoff in (state.closed_before, watermark) if cutoff is not None),
        default=None,
    )
    _write_if_not_empty(
        state_df.filter(_is_before("hour_start", closed_before)),
        _batch_path(root, "closed", batch_id),
    )
    metadata = {"batch": batch_id, "closed_before": closed_before}
    storage.write_text(spark, storage.join(state_dir, _BOUNDARY), json.dumps(metadata))


def _read_commit_metadata(spark: SparkSession, state_dir: str) -> dict:
    """Return a state slot's commit metadata, or an empty dict if the slot is uncommitted."""
    metadata_path = storage.join(state_dir, _BOUNDARY)
    return (
        json.loads(storage.read_text(spark, metadata_path))
        if storage.exists(spark, metadata_path)
        else {}
    )


def _restore_state(spark: SparkSession, root: str, batch_id: int) -> _WindowState:
    """Restore the state committed by a batch, first completing any pending flush of its open windows."""
    empty_df = create_small_dataframe(spark, [], _COUNT_SCHEMA)
    if batch_id < 0:
        return _WindowState(empty_df, None)
    state_dir = _state_path(root, batch_id)
    closed_before = _read_commit_metadata(spark, state_dir)["closed_before"]
    state_df = storage.read_parquet(spark, state_dir, _COUNT_SCHEMA)
    open_counts = state_df.filter(~_is_before("hour_start", closed_before))
    file_names = storage.list_folder(spark, state_dir)
    if _FLUSHING not in file_names:
        return _WindowState(open_counts, closed_before)

    if _FLUSHED not in file_names:
        _write_if_not_empty(
            open_counts, _batch_path(root, "closed", f"{batch_id}-flush")
        )
        storage.write_text(spark, storage.join(state_dir, _FLUSHED))
    latest_hour = _get_latest_hour(open_counts)
    return _WindowState(
        empty_df,
        closed_before if latest_hour is None else latest_hour + SECONDS_PER_HOUR,
    )


def _get_latest_hour(counts: DataFrame) -> int | None:
    return counts.agg(F.max(F.unix_seconds("hour_start"))).first()[0]


def _is_before(time_col: str, cutoff_seconds: int | None) -> Column:
    return (
        F.lit(False)
        if cutoff_seconds is None
        else F.col(time_col) < F.timestamp_seconds(F.lit(cutoff_seconds))
    )


def _count_hourly_starts(trips: DataFrame, alias: str) -> DataFrame:
    return trips.groupBy(
        "start_station_id", hour_start("start_time").alias("hour_start")
    ).agg(F.count("*").alias(alias))


def _batch_path(root: str, table: str, batch: int | str) -> str:
    return storage.join(root, table, f"batch={batch}")


def _state_path(root: str, batch_id: int) -> str:
    return storage.join(root, "open", f"slot={batch_id % 2}")


def _write_if_not_empty(df: DataFrame, output_path: str) -> None:
    if not df.isEmpty():
        storage.write_parquet(df, output_path, "overwrite")
