from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows, collect_values
from tests.support.folders import (
    get_data_file_mtimes,
    list_partition_folders,
    write_rows,
)
from tests.support.rows import JAN_5, JAN_6, JAN_7, trip, make_trips_df
from tripmart.schema import DECLARED_SCHEMA
from tripmart.session import session_settings
from tripmart.sources.lake import Lake, to_lake_rows, require_disjoint_paths


@pytest.fixture
def lake(spark, root):
    write_rows(f"{root}/date=2024-01-05/hour=07/a.parquet", [trip("a")])
    write_rows(
        f"{root}/date=2024-01-05/hour=09/b.parquet", [trip("b", "2024-01-05 09:00")]
    )
    write_rows(
        f"{root}/date=2024-01-06/hour=07/c.parquet", [trip("c", "2024-01-06 07:00")]
    )
    return Lake(spark, root)


def test_writes_one_file_per_partition_with_timestamp_stats_and_no_partition_columns(
    spark, root
):
    trips_df = make_trips_df(
        spark,
        *[trip("a"), trip("b", "2024-01-05 23:59:59.999999"), trip("c", None)] * 20,
    )
    Lake(spark, root).create(to_lake_rows(trips_df.repartition(8)))
    assert list_partition_folders(root) == [
        "date=2024-01-05/hour=07",
        "date=2024-01-05/hour=23",
    ]
    metadata, _ = (
        pq.read_metadata(Path(root, name)) for name in get_data_file_mtimes(root)
    )
    assert metadata.schema.names == trips_df.columns
    assert (
        metadata.row_group(0)
        .column(trips_df.columns.index("start_time"))
        .statistics.has_min_max
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, root):
    ids_df = spark.range(0, 40_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("trip_id")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        Lake(spark, root).create(
            to_lake_rows(
                ids_df.withColumn(
                    "start_time", F.timestamp_seconds(F.length("trip_id"))
                )
            )
        )
    assert (
        len(list_partition_folders(root)) == 1 and len(get_data_file_mtimes(root)) >= 4
    )


def test_missing_lake_reads_as_empty(spark, root):
    for df in (Lake(spark, root).read(), Lake(spark, root).read_inferred()):
        assert df.schema == DECLARED_SCHEMA and df.isEmpty()


def test_read_prunes_partitions_by_day_and_hour(lake):
    # Corrupt both files so that reading either one would fail.
    for name in (
        "date=2024-01-05/hour=09/b.parquet",
        "date=2024-01-06/hour=07/c.parquet",
    ):
        Path(lake.root, name).write_bytes(b"not Parquet")
    assert collect_rows(
        lake.read(days=[JAN_5, JAN_7], hours=[7, 8]), "trip_id", "date", "hour"
    ) == [("a", JAN_5, "07")]


def test_read_ignores_files_without_parquet_extension(lake):
    partition_dir = Path(lake.root, "date=2024-01-05/hour=07")
    (partition_dir / "note.txt").write_text("a note")
    (partition_dir / "copy.parquet.bak").write_bytes(
        (partition_dir / "a.parquet").read_bytes()
    )
    assert (
        collect_values(lake.read(), "trip_id")
        == collect_values(lake.read_inferred(), "trip_id")
        == ["a", "b", "c"]
    )


def test_read_zero_pads_hour_partition_values(lake):
    write_rows(f"{lake.root}/date=2024-01-05/hour=7/d.parquet", [trip("d")])
    assert collect_rows(lake.read(days=[JAN_5], hours=[7]), "trip_id", "hour") == [
        ("a", "07"),
        ("d", "07"),
    ]


def test_read_inferred_merges_schemas_of_all_files(spark, lake):
    lake.append(
        to_lake_rows(
            make_trips_df(spark, trip("d", "2024-01-07 01:00")).withColumn(
                "wheels", F.lit(3)
            )
        )
    )
    expected = [("a", None, "07"), ("b", None, "09"), ("c", None, "07"), ("d", 3, "01")]
    assert collect_rows(lake.read_inferred(), "trip_id", "wheels", "hour") == expected


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_days_drops_stale_hours_and_preserves_other_days(
    spark, lake, session_mode
):
    other_day_mtimes = get_data_file_mtimes(f"{lake.root}/date=2024-01-06")
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        lake.replace_days(
            to_lake_rows(
                make_trips_df(spark, trip("new"), trip("later", "2024-01-07 01:00"))
            )
        )
    assert collect_values(lake.read(), "trip_id") == ["c", "later", "new"]
    assert "date=2024-01-05/hour=09" not in list_partition_folders(lake.root)
    assert get_data_file_mtimes(f"{lake.root}/date=2024-01-06") == other_day_mtimes


@pytest.mark.parametrize("write", [Lake.create, Lake.append, Lake.replace_days])
def test_write_does_not_commit_task_output_left_by_killed_job(spark, root, write):
    write_rows(
        f"{root}/_temporary/0/task_20240723_0001_m_000000/date=2024-01-05/hour=07/a.parquet",
        [trip("a")],
    )
    write(Lake(spark, root), to_lake_rows(make_trips_df(spark, trip("a"))))
    assert collect_values(Lake(spark, root).read(), "trip_id") == ["a"]


def test_create_fails_if_lake_exists(spark, lake):
    with pytest.raises(FileExistsError):
        lake.create(to_lake_rows(make_trips_df(spark, trip("d"))))


def test_replace_days_clears_requested_day_with_no_new_rows(spark, lake):
    lake.replace_days(to_lake_rows(make_trips_df(spark)), [JAN_6])
    assert collect_values(lake.read(), "trip_id") == ["a", "b"]


@pytest.mark.parametrize(
    "other", ["/data/lake", "/data/lake/quarantine", "file:/data", "/data/x/../lake/"]
)
def test_rejects_path_overlapping_lake(spark, other):
    require_disjoint_paths(spark, "/data/lake", "/data/lake_quarantine")
    with pytest.raises(ValueError, match="must lie outside"):
        require_disjoint_paths(spark, "/data/lake", other)
