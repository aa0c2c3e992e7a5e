"""Streaming ingestion of trips into the lake, and of updates into an append-only log or a current-state table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tripmart.plans.merging import get_latest_versions, set_aside, upsert
from tripmart.schema import PARTITION_COLUMNS, TRIP_SCHEMA, conform, project
from tripmart.sources import storage
from tripmart.sources.lake import Lake, to_lake_rows, require_disjoint_paths
from tripmart.sources.scratch import materialize, scratch_scope
from tripmart.streaming.runtime import deduplicate_stream, start

ROWS_PER_SHARD = 250_000
MIN_SHARDS = 16

# Trip columns plus the ID of the last applied update, which is null for unmodified source rows.
CURRENT_SCHEMA = StructType([*TRIP_SCHEMA.fields, StructField("update_id", LongType())])
_SHARD_COUNT_FILE = "_shards"


def start_lake_load(
    trips: DataFrame, root: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append each trip to the partition for its start time, however late it arrives.

    Spark's file sink records each committed batch's files in a metadata log in the lake, which its readers rely on.
    This prevents duplicates when a batch is replayed, but means that no other job may write to the same lake.
    """
    lake_df = to_lake_rows(conform(trips)).hint("rebalance", *PARTITION_COLUMNS)
    writer = (
        lake_df.writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", root)
    )
    return start(trips.sparkSession, writer, checkpoint, interval)


def start_update_log(
    updates: DataFrame,
    root: str,
    checkpoint: str,
    interval: str | None = None,
    expect_floods: bool = False,
) -> StreamingQuery:
    """Append each update to a table exactly once, regardless of how often or how late it is redelivered.

    Set `expect_floods` if duplicates of a single update may heavily skew a batch; see `deduplicate_stream`.
    """
    writer = (
        deduplicate_stream(updates, ["update_id"], expect_floods)
        .writeStream.format("parquet")
        .option("path", root)
    )
    return start(updates.sparkSession, writer, checkpoint, interval)


def create_current_trips(
    trips: DataFrame, root: str, num_shards: int | None = None
) -> None:
    """Load all trips into a new current-state table for `start_update_merge` to maintain.

    The table is hash-partitioned by trip ID into `num_shards` shards, so updates don't need a full scan. The shard
    count is fixed for the life of the table, and by default is derived from the initial row count.
    """
    spark = trips.sparkSession
    metadata_path = storage.join(root, _SHARD_COUNT_FILE)
    if not _get_sharded_lake(spark, root).is_empty():
        raise FileExistsError(root)
    if not storage.exists(spark, metadata_path):
        storage.write_text(
            spark,
            metadata_path,
            str(
                num_shards or max(MIN_SHARDS, math.ceil(trips.count() / ROWS_PER_SHARD))
            ),
        )
    _get_sharded_lake(spark, root).create(
        _to_sharded_rows(trips, int(storage.read_text(spark, metadata_path)))
    )


def read_current_trips(spark: SparkSession, root: str) -> DataFrame:
    """Read the current-state table maintained by `start_update_merge`."""
    return _get_sharded_lake(spark, root).read(CURRENT_SCHEMA)


def start_update_merge(
    updates: DataFrame,
    root: str,
    set_aside_root: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch into the current-state table. Updates without a trip ID are quarantined at `set_aside_root`.

    A version replaces only older ones, so stale, redelivered or replayed updates are no-ops. Each batch lists and
    reads only the shards containing its trips, and rewrites only those that change.
    """
    require_disjoint_paths(updates.sparkSession, root, set_aside_root)
    if not storage.exists(updates.sparkSession, storage.join(root, _SHARD_COUNT_FILE)):
        raise FileNotFoundError(
            f"{root} is no table of current trips; create one first"
        )
    num_shards = int(
        storage.read_text(updates.sparkSession, storage.join(root, _SHARD_COUNT_FILE))
    )

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        table = _get_sharded_lake(batch.sparkSession, root)
        table.prepare_for_writing()
        set_aside(batch.filter(F.isnull("trip_id")), set_aside_root)
        with scratch_scope(table.spark):
            source_df = materialize(
                _to_sharded_rows(get_latest_versions(batch), num_shards)
            )
            target_df = table.read_partitions(
                table.partitions_of(source_df),
                "trip_id string, update_id bigint, shard int",
            )
            # An updated trip has exactly one row, so the join key is not skewed on either side.
            applied_df = target_df.select(
                "trip_id", F.col("update_id").alias("applied_id")
            ).dropna()
            is_newer = F.isnull("applied_id") | (
                F.col("update_id") > F.col("applied_id")
            )
            newer_df = (
                source_df.join(applied_df, "trip_id", "left")
                .filter(is_newer)
                .drop("applied_id")
            )
            upsert(table, target_df, materialize(newer_df))

    return start(
        updates.sparkSession,
        updates.writeStream.foreachBatch(merge_batch),
        checkpoint,
        interval,
    )


def _get_sharded_lake(spark: SparkSession, root: str) -> Lake:
    return Lake(spark, root, ("shard",))


def _to_sharded_rows(df: DataFrame, num_shards: int) -> DataFrame:
    """Assign shards by trip ID hash. Trips with a null ID can't be updated, so they get a shard that no batch reads."""
    shard = F.when(F.isnull("trip_id"), num_shards).otherwise(
        F.pmod(F.hash("trip_id"), num_shards)
    )
    return project(conform(df), CURRENT_SCHEMA).withColumn("shard", shard)
