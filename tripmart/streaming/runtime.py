"""Helpers for reading Parquet files as a stream and starting streaming queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripmart.session import session_defaults
from tripmart.sources.lake import DATA_FILE_GLOB
from tripmart.sources.storage import PARTITIONED_WRITE_DEFAULTS, writer_options

# Process a backlog in micro-batches of about this size rather than all at once.
MAX_BYTES_PER_BATCH = 64 * 2**30

_STATE_STORE_DEFAULTS = {
    # Use RocksDB to keep unbounded state on executor disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# With the default maxFileAge, Spark skips files more than a week older than the newest one it has seen.
_LANDING_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": DATA_FILE_GLOB,
    "maxFileAge": "36500d",
}
_POLL_SECONDS = 0.05


def read_landing_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Recursively read existing and newly arriving Parquet files under `location` as a stream."""
    return (
        spark.readStream.schema(schema)
        .options(**_LANDING_OPTIONS, maxBytesPerTrigger=batch_bytes)
        .parquet(location)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval` or, without one, processes the available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_defaults(spark, PARTITIONED_WRITE_DEFAULTS | _STATE_STORE_DEFAULTS):
        return (
            writer.options(checkpointLocation=checkpoint, **writer_options(spark))
            .trigger(**trigger)
            .start()
        )


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a query as soon as it has finished one micro-batch, even if that interrupts the next."""
    while not query.awaitTermination(_POLL_SECONDS):
        if query.lastProgress:
            query.stop()
            return


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], expect_floods: bool = False
) -> DataFrame:
    """Keep only the first row for each key. There is no watermark, so state is never evicted.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key are shuffled to one task. With
    `expect_floods`, each task first deduplicates within each Arrow batch, which requires no state. This sends all
    rows through Python, which slows a stream of wide rows by about 25%.
    """

    def dedup_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(range(len(batch)), pa.int32())
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return (
        stream.mapInArrow(dedup_batches, stream.schema) if expect_floods else stream
    ).dropDuplicates(list(keys))
