import uuid
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import collect_rows
from tests.support.folders import write_rows
from tests.support.plans import largest_task_share
from tests.support.rows import trip, make_trips_df
from tripmart.plans.loading import backfill
from tripmart.schema import DRIFTED_SCHEMA
from tripmart.sources import storage
from tripmart.sources.footers import scan_footers
from tripmart.sources.validation import inspect_files, validate_lake

PARTITION = "date=2024-01-05/hour=07"


@pytest.fixture
def sound_file(root):
    return write_rows(
        f"{root}/{PARTITION}/a.parquet",
        [trip("a", duration_minutes=3), trip(""), trip(None)],
    )


@pytest.fixture
def hadoop_setting(spark):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    keys = []
    yield lambda key, value: keys.append(key) or hadoop_conf.set(key, value)
    for key in keys:
        hadoop_conf.unset(key)


def get_column_results(report):
    return {
        column.column_name: (column.status, column.non_null_count)
        for column in report.columns
    }


def test_valid_lake_with_extra_column_can_be_registered(spark, root, sound_file):
    report = validate_lake(spark, root)
    assert (report.may_register, report.num_files, report.num_rows) == (True, 1, 3)
    assert report.num_bytes == sound_file.stat().st_size
    assert (
        get_column_results(report).items()
        >= {"trip_id": ("ok", 2), "hour": ("ok", 3), "bike_type": ("extra", 0)}.items()
    )


def test_schema_drift_in_one_file_is_reported_as_type_mismatch(spark, root, sound_file):
    write_rows(
        f"{root}/{PARTITION}/b.parquet",
        [trip("b", duration_minutes=1.5)],
        DRIFTED_SCHEMA,
    )
    report = validate_lake(spark, root)
    assert get_column_results(report)["duration_minutes"] == ("type_mismatch", 2)
    assert "duration_minutes is stored as bigint and double" in report.problems
    [message] = report.bad_files
    assert (
        message
        == f"{PARTITION}/b.parquet is mistyped: start_station_id is double, duration_minutes is double"
    )


def test_reports_unreadable_and_misplaced_files(spark, root, sound_file):
    # Simulate a truncated upload and an empty upload.
    sound_file.with_name("cut.parquet").write_bytes(sound_file.read_bytes()[:-9])
    sound_file.with_name("empty.parquet").touch()
    write_rows(f"{root}/date=2024-02-30/hour=07/lost.parquet", [trip("b")])
    report = validate_lake(spark, root)
    assert not report.may_register
    assert [message.split(":")[0] for message in report.bad_files] == [
        f"{PARTITION}/cut.parquet is unreadable",
        f"{PARTITION}/empty.parquet is unreadable",
        "date=2024-02-30/hour=07/lost.parquet is misplaced",
    ]


def test_all_bad_files_are_logged_and_saved_when_report_is_truncated(
    spark, root, sound_file, tmp_path, caplog
):
    names = sorted(f"{PARTITION}/empty{i}.parquet" for i in range(102))
    for name in names:
        Path(root, name).touch()
    output_path = str(tmp_path / "bad_files")
    assert validate_lake(spark, root, bad_files_output=output_path).problems[100:] == [
        "and 2 more bad files"
    ]
    assert collect_rows(spark.read.parquet(output_path), "object_name", "verdict") == [
        (name, "unreadable") for name in names
    ]
    assert all(name in caplog.text for name in names)


def test_counts_non_parquet_files_and_ignores_hidden_files(spark, root, sound_file):
    sound_file.with_name("note.txt").write_text("a note")
    sound_file.with_name("_SUCCESS").touch()
    write_rows(f"{root}/_temporary/0/{PARTITION}/b.parquet", [trip("b")])
    report = validate_lake(spark, root)
    assert (report.may_register, report.stray_file_count, report.num_rows) == (
        True,
        1,
        3,
    )


def test_counts_nulls_when_footer_has_no_statistics(spark, root):
    write_rows(
        f"{root}/{PARTITION}/a.parquet", [trip("a"), trip(None)], write_statistics=False
    )
    assert get_column_results(validate_lake(spark, root))["trip_id"] == ("ok", 1)


def test_footer_only_validation_skips_data_pages_even_without_statistics(spark, root):
    write_rows(
        f"{root}/{PARTITION}/a.parquet", [trip("a"), trip(None)], write_statistics=False
    )
    report = validate_lake(spark, root, decode="nothing")
    assert (
        report.may_register,
        report.num_rows,
        get_column_results(report)["trip_id"],
    ) == (True, 2, ("ok", 0))


def test_lake_footers_include_null_counts_for_long_string_columns(spark, root):
    backfill(
        make_trips_df(spark, trip("a", start_station_name="Dock " * 2000), trip("b")),
        root,
    )
    assert get_column_results(validate_lake(spark, root, decode="nothing"))[
        "start_station_name"
    ] == ("ok", 1)


def test_only_full_decode_detects_corrupt_page_with_valid_footer(
    spark, root, sound_file
):
    # Corrupt the first page.
    content = sound_file.read_bytes()
    sound_file.write_bytes(content[:4] + b"\xff" * 30 + content[34:])
    assert validate_lake(spark, root).may_register
    assert not validate_lake(spark, root, decode="everything").may_register


def test_spark_only_filesystem_gives_same_report_as_arrow(
    spark, root, sound_file, monkeypatch
):
    sound_file.with_name("note.txt").write_text("a note")
    # Simulate a truncated upload and an empty upload.
    sound_file.with_name("cut.parquet").write_bytes(sound_file.read_bytes()[:-9])
    sound_file.with_name("empty.parquet").touch()
    large_file = write_rows(
        sound_file.with_name("large.parquet"),
        [trip(uuid.uuid4().hex) for _ in range(30_000)],
    )
    arrow_report = validate_lake(spark, root)

    read_sizes = []
    readinto = storage.RemoteFile.readinto
    monkeypatch.setattr(storage, "arrow_location", lambda *_: None)
    monkeypatch.setattr(
        storage.RemoteFile,
        "readinto",
        lambda file, buf: read_sizes.append(len(buf)) or readinto(file, buf),
    )
    fallback_report = validate_lake(spark, root)
    assert replace(fallback_report, bad_files=()) == replace(arrow_report, bad_files=())
    for report in (arrow_report, fallback_report):
        assert [message.split(":")[0] for message in report.bad_files] == [
            f"{PARTITION}/cut.parquet is unreadable",
            f"{PARTITION}/empty.parquet is unreadable",
        ]
    assert 0 < sum(read_sizes) < large_file.stat().st_size / 5


def test_viewfs_mounted_lake_is_read_on_executors(
    spark, root, sound_file, hadoop_setting, monkeypatch
):
    hadoop_setting("fs.viewfs.mounttable.single.link./data", Path(root).parent.as_uri())
    monkeypatch.delattr(storage, "RemoteFile")
    viewfs_footers = scan_footers(
        spark, "viewfs://single/data/lake", "everything"
    ).collect()
    assert viewfs_footers == scan_footers(spark, root, "everything").collect()
    assert [footer.num_rows for footer in viewfs_footers] == [3]


def test_scans_all_files_across_multiple_viewfs_mounts(
    spark, root, sound_file, tmp_path, hadoop_setting
):
    write_rows(
        f"{tmp_path}/elsewhere/hour=07/b.parquet", [trip("b", "2024-01-06 07:00")]
    )
    hadoop_setting("fs.viewfs.mounttable.nested.link./lake", Path(root).as_uri())
    hadoop_setting(
        "fs.viewfs.mounttable.nested.link./lake/date=2024-01-06",
        (tmp_path / "elsewhere").as_uri(),
    )
    assert storage.arrow_location(spark, "viewfs://nested/lake") is None
    hadoop_setting(
        "fs.viewfs.mounttable.split.link./lake/date=2024-01-05",
        sound_file.parents[1].as_uri(),
    )
    hadoop_setting(
        "fs.viewfs.mounttable.split.link./lake/date=2024-01-06",
        (tmp_path / "elsewhere").as_uri(),
    )
    hadoop_setting("fs.viewfs.mount.links.as.symlinks", "false")
    assert collect_rows(
        scan_footers(spark, "viewfs://split/lake", "everything"), "num_rows"
    ) == [(1,), (3,)]


def test_arrow_s3_filesystem_uses_hadoop_bucket_credentials(spark, hadoop_setting):
    # The credentials and endpoint are dummy values; no connection is made.
    assert storage._s3_filesystem_from_conf(spark, "s3://trips/lake") is None
    settings = {
        "access.key": "any",
        "bucket.trips.access.key": "own",
        "secret.key": "x",
        "endpoint": "store.invalid",
    }
    for key, value in (settings | {"endpoint.region": "eu-west-1"}).items():
        hadoop_setting(f"fs.s3a.{key}", value)
    expected = pa.fs.S3FileSystem(
        access_key="own",
        secret_key="x",
        endpoint_override="store.invalid",
        region="eu-west-1",
    )
    assert storage._s3_filesystem_from_conf(spark, "s3://trips/lake") == (
        expected,
        "trips/lake",
    )
    hadoop_setting("fs.s3a.encryption.algorithm", "SSE-C")
    assert storage._s3_filesystem_from_conf(spark, "s3://trips/lake") is None


@pytest.mark.parametrize("decode", ["uncounted", "everything"])
def test_executors_decode_pages_on_spark_only_filesystem(
    spark, root, sound_file, monkeypatch, decode
):
    rows = [trip(uuid.uuid4().hex if i % 9 else None) for i in range(60_000)]
    large_file = write_rows(
        sound_file.with_name("large [1] a+5%.parquet"), rows, write_statistics=False
    )
    for name, dtype in {
        "nanos": pa.timestamp("ns"),
        "digits": pa.decimal256(50, 2),
    }.items():
        spark_incompatible_table = pa.table({name: pa.array([1, None], dtype)})
        pq.write_table(
            spark_incompatible_table,
            sound_file.with_name(f"{name}.parquet"),
            write_statistics=False,
        )
    # Corrupt a page header and a value. Only the page checksum can detect the corrupt value.
    content = sound_file.read_bytes()
    sound_file.with_name("header.parquet").write_bytes(
        content[:4] + b"\xff" * 30 + content[34:]
    )
    corrupt_file = sound_file.with_name("value.parquet")
    pq.write_table(
        pa.table({"a.b": ["sound"]}),
        corrupt_file,
        compression="none",
        write_page_checksum=True,
    )
    corrupt_file.write_bytes(corrupt_file.read_bytes().replace(b"sound", b"wound", 1))
    result_columns = "object_name", "num_rows", "columns", "error"
    arrow_footers = sorted(
        scan_footers(spark, root, decode).select(*result_columns).collect()
    )
    assert sum(footer.error is not None for footer in arrow_footers) == (
        2 if decode == "everything" else 0
    )

    read_sizes = []
    readinto = storage.RemoteFile.readinto
    monkeypatch.setattr(storage, "arrow_location", lambda *_: None)
    monkeypatch.setattr(
        storage.RemoteFile,
        "readinto",
        lambda file, buf: read_sizes.append(len(buf)) or readinto(file, buf),
    )
    assert (
        sorted(scan_footers(spark, root, decode).select(*result_columns).collect())
        == arrow_footers
    )
    assert sum(read_sizes) < large_file.stat().st_size / 5


def test_files_in_skewed_partition_are_distributed_across_tasks(
    spark, root, sound_file
):
    for i in range(200):
        Path(root, PARTITION, f"{i}.parquet").write_bytes(sound_file.read_bytes())
    files_df = inspect_files(spark, root)
    assert collect_rows(files_df.groupBy("verdict").count()) == [("data", 201)]
    assert largest_task_share(files_df) <= max(
        2 / spark.sparkContext.defaultParallelism, 0.25
    )
