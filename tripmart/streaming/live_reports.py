"""Streaming reports that are updated after every micro-batch. Late-arriving rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.clock import utc_day
from tripmart.functions.rows import ascending
from tripmart.operators.ranking import top_n
from tripmart.reports.standard import count_rows_per_route
from tripmart.schema import ROUTE
from tripmart.sources import snapshots, storage
from tripmart.sources.lake import Lake
from tripmart.streaming.runtime import deduplicate_stream, start

TOP_ROUTES = 5
BATCHES_PER_COMPACTION = 16

_DAILY_REPORT_SCHEMA = (
    "date date, daily_total_count_trip bigint, daily_average_duration_minutes double"
)
_ROUTE_RANKING_SCHEMA = "place int, start_station_id bigint, end_station_id string, total_trip_route_count bigint"
_BIKE_POSITION_SCHEMA = "bikeid string, last_start_time timestamp, last_end_time timestamp, last_end_station_id string, row_count bigint"


def start_daily_reports(
    trips: DataFrame, root: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of the exact distinct trip count and average duration per day.

    Structured Streaming does not support distinct aggregations, so trip IDs are deduplicated per day and then
    counted. Each batch rewrites only the days that it changes.
    """
    dated_trips = trips.withColumn("date", utc_day("start_time"))
    trip_ids = dated_trips.select("date", "trip_id").filter(F.isnotnull("trip_id"))
    distinct_ids = deduplicate_stream(trip_ids, ["date", "trip_id"], expect_floods=True)
    report_df = (
        distinct_ids.unionByName(
            dated_trips.select("date", "duration_minutes"), allowMissingColumns=True
        )
        .groupBy("date")
        .agg(
            F.count("trip_id").alias("daily_total_count_trip"),
            F.avg("duration_minutes").alias("daily_average_duration_minutes"),
        )
    )

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        Lake.by_day(batch.sparkSession, root).replace_days(batch)

    writer = report_df.writeStream.outputMode("update").foreachBatch(publish_batch)
    return start(trips.sparkSession, writer, checkpoint, interval)


def read_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read the table maintained by `start_daily_reports`."""
    return Lake.by_day(spark, root).read(_DAILY_REPORT_SCHEMA)


def start_top_routes(
    trips: DataFrame,
    root: str,
    checkpoint: str,
    interval: str | None = None,
    count: int = TOP_ROUTES,
) -> StreamingQuery:
    """Maintain an exact top-N ranking of routes by trip count.

    Counts only increase, so the new top N must come from the previous top N and the routes updated by the batch.
    The cost of a batch therefore scales with its own routes, not with all routes the stream has seen.
    """
    count_desc = F.desc("total_trip_route_count")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        candidates_df = (
            batch.unionByName(read_top_routes(batch.sparkSession, root).drop("place"))
            .groupBy(*ROUTE)
            .agg(F.max("total_trip_route_count").alias("total_trip_route_count"))
        )
        rank = (
            F.row_number()
            .over(Window.orderBy(count_desc, *ascending(*ROUTE)))
            .alias("place")
        )
        snapshots.publish_snapshot(
            top_n(candidates_df, count_desc, ROUTE, count).select(rank, "*"),
            root,
            batch_id,
        )

    writer = (
        count_rows_per_route(trips)
        .writeStream.outputMode("update")
        .foreachBatch(publish_batch)
    )
    return start(trips.sparkSession, writer, checkpoint, interval)


def read_top_routes(spark: SparkSession, root: str) -> DataFrame:
    """Read the ranking maintained by `start_top_routes`."""
    return snapshots.read_snapshot(spark, root, _ROUTE_RANKING_SCHEMA)


def start_bike_tracking(
    trips: DataFrame, root: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Track each bike's last known position. Each batch writes its updated bikes to a slot under `root/changes`.

    The state is a max and a count, so a late trip is counted but never replaces a newer one. Changes are periodically
    compacted into a snapshot and their slots reused, which keeps the number of directories bounded.
    """
    last_trip = F.max(
        F.struct(
            *(
                F.col(c).alias(f"last_{c}")
                for c in ("start_time", "end_time", "end_station_id")
            )
        )
    )
    positions_df = (
        trips.dropna(subset=["bikeid", "start_time"])
        .groupBy("bikeid")
        .agg(last_trip.alias("last_trip"), F.count("*").alias("row_count"))
        .select("bikeid", "last_trip.*", "row_count")
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snapshot_path = storage.join(root, "snapshot")
        # Use twice the slots that a compaction needs, so readers have a full compaction interval to finish.
        snapshots.write_slot(
            batch,
            storage.join(root, "changes"),
            batch_id % (2 * BATCHES_PER_COMPACTION),
            batch_id,
        )
        if (
            batch_id - snapshots.get_snapshot_version(spark, snapshot_path)
            >= BATCHES_PER_COMPACTION
        ):
            snapshots.publish_snapshot(
                read_bike_positions(spark, root), snapshot_path, batch_id
            )

    writer = positions_df.writeStream.outputMode("update").foreachBatch(publish_batch)
    return start(trips.sparkSession, writer, checkpoint, interval)


def read_bike_positions(spark: SparkSession, root: str) -> DataFrame:
    """Return each bike's latest position by merging the `start_bike_tracking` snapshot with subsequent changes."""
    snapshot_path = storage.join(root, "snapshot")
    changes_path = storage.join(root, "changes")
    snapshot_version = snapshots.get_snapshot_version(spark, snapshot_path)
    positions_df = snapshots.read_snapshot(spark, snapshot_path, _BIKE_POSITION_SCHEMA)
    for slot, batch_id in snapshots.get_committed_slots(spark, changes_path).items():
        if batch_id > snapshot_version:
            positions_df = positions_df.union(
                snapshots.read_slot(spark, changes_path, slot, _BIKE_POSITION_SCHEMA)
            )
    # Every update increases a bike's row count, so the highest count identifies its latest record.
    latest = F.max_by(F.struct(*positions_df.columns), "row_count").alias("latest")
    return positions_df.groupBy("bikeid").agg(latest).select("latest.*")
