import os
import uuid
from functools import partial
from pathlib import Path

import pytest

from tests.support.compare import collect_rows, collect_values
from tests.support.folders import get_data_file_mtimes, write_rows
from tests.support.plans import measure_shuffle_bytes
from tests.support.rows import JAN_4, JAN_5, trip, make_trips_df, update
from tripmart.plans.loading import load_day
from tripmart.plans.registration import register
from tripmart.schema import DECLARED_SCHEMA
from tripmart.session import session_settings
from tripmart.sources.lake import Lake
from tripmart.streaming import ingest
from tripmart.streaming.runtime import stop_after_first_batch


def test_late_and_duplicate_rows_are_each_written_to_their_partition_exactly_once(
    spark, trip_feed, root
):
    job = partial(ingest.start_lake_load, root=root)
    trip_feed.deliver(job, trip("a"), trip("a"), trip("untimed", None))
    trip_feed.deliver(job, trip("late", "2024-01-04 23:59:59.999999"))
    trip_feed.repeat_last_batch(job)
    assert collect_rows(Lake(spark, root).read(), "trip_id", "date", "hour") == [
        *[("a", JAN_5, "07")] * 2,
        ("late", JAN_4, "23"),
    ]


def test_load_stopped_mid_backlog_resumes_from_checkpoint(spark, trip_feed, root):
    for i in range(8):
        trip_feed.land(trip(str(i)))
    throttled_stream = trip_feed.stream(batch_bytes=1)
    stop_after_first_batch(
        ingest.start_lake_load(throttled_stream, root, trip_feed.checkpoint)
    )
    assert 0 < Lake(spark, root).read().count() < 8
    trip_feed.drain(partial(ingest.start_lake_load, root=root))
    assert collect_values(Lake(spark, root).read(), "trip_id") == list("01234567")


def test_skewed_partition_in_batch_is_written_by_multiple_tasks(spark, trip_feed, root):
    for _ in range(8):
        trip_feed.land(*(trip(uuid.uuid4().hex) for _ in range(5000)))
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.files.minPartitionNum": "8",
    }
    with session_settings(spark, settings):
        trip_feed.drain(partial(ingest.start_lake_load, root=root))
    assert len(get_data_file_mtimes(root)) >= 4


def test_file_with_old_modification_time_is_not_skipped(spark, trip_feed, root):
    job = partial(ingest.start_lake_load, root=root)
    trip_feed.deliver(job, trip("a"))
    os.utime(trip_feed.land(trip("b")), (86_400, 86_400))
    trip_feed.drain(job)
    assert collect_values(Lake(spark, root).read(), "trip_id") == ["a", "b"]


def test_updates_are_deduplicated_across_restarts(spark, update_feed, root):
    job = partial(ingest.start_update_log, root=root)
    update_feed.deliver(job, update(2, "a"), update(2, "a"), update(3, None, None))
    update_feed.deliver(job, update(1, "a"), update(2, "a"))
    update_feed.repeat_last_batch(job)
    assert collect_rows(spark.read.parquet(root), "update_id", "trip_id") == [
        (1, "a"),
        (2, "a"),
        (3, None),
    ]


def test_duplicate_burst_is_reduced_before_reaching_state_store(update_feed, root):
    update_feed.land(*[update(1, "a")] * 30_000)
    query = ingest.start_update_log(
        update_feed.stream(), root, update_feed.checkpoint, expect_floods=True
    )
    query.awaitTermination()
    [state_operator] = query.recentProgress[0].stateOperators
    assert (
        state_operator.numRowsUpdated == 1
        and state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_older_version_never_overwrites_newer_version(
    spark, update_feed, root, tmp_path
):
    initial_trips = [
        trip("a"),
        trip("a", None),
        trip(None),
        trip(None),
        trip("still", "2024-01-04 07:00"),
    ]
    ingest.create_current_trips(make_trips_df(spark, *initial_trips), root)
    mtimes_before = get_data_file_mtimes(root)
    job = partial(
        ingest.start_update_merge, root=root, set_aside_root=str(tmp_path / "set_aside")
    )

    update_feed.deliver(
        job,
        update(5, "a", "2024-01-06 07:00"),
        update(2, "new", "2024-01-07 07:00"),
        update(3, None),
    )
    update_feed.deliver(job, update(4, "a"), update(6, "new", None), update(3, None))
    update_feed.repeat_last_batch(job)
    current_rows = collect_rows(
        ingest.read_current_trips(spark, root), "trip_id", "update_id"
    )
    assert current_rows == [
        ("a", 5),
        ("new", 6),
        ("still", None),
        (None, None),
        (None, None),
    ]
    assert collect_values(
        spark.read.parquet(str(tmp_path / "set_aside")), "update_id"
    ) == [3]
    unchanged_files = [
        f"{root}/{name}"
        for name, _ in get_data_file_mtimes(root).items() & mtimes_before.items()
    ]
    assert collect_values(spark.read.parquet(*unchanged_files), "trip_id") == [
        "still",
        None,
        None,
    ]


def test_small_batch_reads_only_affected_shards(spark, update_feed, root, tmp_path):
    ingest.create_current_trips(
        make_trips_df(spark, *(trip(str(i)) for i in range(99))), root
    )
    [shard] = collect_values(spark.read.parquet(root).filter("trip_id = '7'"), "shard")
    for name in get_data_file_mtimes(root):
        if not name.startswith(f"shard={shard}/"):
            # Corrupt the file so that reading it would fail.
            Path(root, name).write_bytes(b"not Parquet")
    job = partial(
        ingest.start_update_merge, root=root, set_aside_root=str(tmp_path / "set_aside")
    )
    update_feed.deliver(job, update(1, "7"))
    assert collect_values(
        spark.read.parquet(f"{root}/shard={shard}").filter("trip_id = '7'"), "update_id"
    ) == [1]


def test_table_over_streamed_lake_uses_sink_metadata_log(spark, trip_feed, root, table):
    job = partial(ingest.start_lake_load, root=root)
    trip_feed.deliver(job, trip("a"))
    write_rows(
        f"{root}/date=2024-01-05/hour=07/unfinished-batch.parquet", [trip("ghost")]
    )
    assert register(spark, table, root, dry_run=True) == register(spark, table, root)
    trip_feed.deliver(job, trip("b", "2024-01-04 09:00"))
    summary = register(spark, table, root)
    assert (summary.num_rows, summary.files_checked, summary.partitions_from) == (
        2,
        1,
        "stream log",
    )
    assert spark.table(table).schema == DECLARED_SCHEMA
    assert collect_rows(spark.table(table), "trip_id", "date", "hour") == [
        ("a", JAN_5, "07"),
        ("b", JAN_4, "09"),
    ]
    assert collect_values(Lake(spark, root).read(days=[JAN_5]), "trip_id") == ["a"]
    with pytest.raises(ValueError, match="belongs to a stream"):
        load_day(make_trips_df(spark, trip("c")), root, JAN_5)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_does_not_shuffle_unchanged_trips(
    spark, update_feed, root, tmp_path, broadcast_limit
):
    num_trips, name_bytes = 100_000, 32
    trips = (
        trip(str(i), start_station_name=uuid.uuid4().hex) for i in range(num_trips)
    )
    ingest.create_current_trips(
        spark.read.parquet(str(write_rows(tmp_path / "trips.parquet", list(trips)))),
        root,
        2,
    )
    update_feed.land(*(update(i, str(i)) for i in range(500)))
    job = partial(
        ingest.start_update_merge, root=root, set_aside_root=str(tmp_path / "set_aside")
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert (
            0
            < measure_shuffle_bytes(spark, lambda: update_feed.drain(job))
            < num_trips * name_bytes / 4
        )
    current_df = ingest.read_current_trips(spark, root)
    counts_df = current_df.selectExpr(
        "count(*)",
        "count(DISTINCT trip_id)",
        "count(update_id)",
        "count(start_station_name)",
    )
    assert counts_df.first() == (num_trips, num_trips, 500, num_trips - 500)
