import os

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import collect_rows, collect_values
from tests.support.folders import get_data_file_mtimes, write_rows
from tests.support.rows import JAN_5, trip, make_trips_df
from tripmart.plans.loading import load_day
from tripmart.plans.registration import TableSummary, register
from tripmart.schema import DECLARED_SCHEMA, DRIFTED_SCHEMA, STORED_SCHEMA, TRIP_SCHEMA
from tripmart.sources import catalog, storage
from tripmart.sources.catalog import NotExternalError, read_registered_table
from tripmart.sources.tables import read_source
from tripmart.sources.validation import InvalidLakeError

PARTITION = "date=2024-01-05/hour=07"


@pytest.fixture
def first_file(root):
    return write_rows(f"{root}/{PARTITION}/a.parquet", [trip("a", bike_type="cargo")])


def read_registered_ids(spark, table):
    return collect_values(read_registered_table(spark, table), "trip_id")


def test_creates_external_table_with_declared_schema(spark, root, table, first_file):
    summary = register(spark, table, root)
    size = first_file.stat().st_size
    assert summary == TableSummary(
        "create",
        "spark_catalog",
        "default",
        table,
        1,
        size,
        1,
        1,
        1,
        1,
        1,
        0,
        "catalog",
    )
    assert spark.table(table).schema == DECLARED_SCHEMA
    assert collect_rows(spark.table(table), "trip_id", "date", "hour") == [
        ("a", JAN_5, "07")
    ]
    spark.sql(f"DROP TABLE {table}")
    assert first_file.exists()


def test_update_discovers_new_files_and_partitions(spark, root, table, first_file):
    register(spark, table, root)
    assert read_registered_ids(spark, table) == ["a"]
    write_rows(f"{root}/{PARTITION}/b.parquet", [trip("b")])
    write_rows(
        f"{root}/date=2024-01-06/hour=07/c.parquet", [trip("c", "2024-01-06 07:00")]
    )
    assert register(spark, table, root).action == "update"
    assert read_registered_ids(spark, table) == ["a", "b", "c"]


def test_update_drops_stale_partitions(spark, root, table, first_file):
    register(spark, table, root)
    load_day(make_trips_df(spark, trip("b", "2024-01-05 09:00")), root, JAN_5)
    register(spark, table, root)
    assert collect_rows(spark.sql(f"SHOW PARTITIONS {table}")) == [
        ("date=2024-01-05/hour=09",)
    ]


def test_update_applies_new_location_and_schema(
    spark, root, table, first_file, tmp_path
):
    register(spark, table, root)
    new_root = tmp_path / "it's another lake"
    write_rows(new_root / PARTITION / "b.parquet", [trip("b", bike_type="pedal")])
    for _ in range(2):
        register(spark, table, str(new_root), STORED_SCHEMA)
        assert collect_rows(spark.table(table), "trip_id", "bike_type") == [
            ("b", "pedal")
        ]
    assert first_file.exists()


def test_preserves_existing_table_when_catalog_rejects_definition(
    spark, root, table, first_file
):
    register(spark, table, root)
    with pytest.raises(AnalysisException):
        register(spark, table, root, TRIP_SCHEMA)
    assert read_registered_ids(spark, table) == ["a"]


def test_table_ignores_non_data_files(spark, root, table, first_file):
    register(spark, table, root)
    first_file.with_name("note.txt").write_text("a note")
    first_file.with_name("copy.parquet.bak").write_bytes(first_file.read_bytes())
    summary = register(spark, table, root)
    assert (summary.num_rows, summary.stray_files, summary.partitions_from) == (
        1,
        2,
        "folders",
    )
    assert collect_rows(spark.table(table), "trip_id", "hour") == [("a", "07")]

    write_rows(
        f"{root}/date=2024-01-06/hour=07/c.parquet", [trip("c", "2024-01-06 07:00")]
    )
    assert len(read_source(spark, table, days=[JAN_5]).inputFiles()) == 1


@pytest.mark.parametrize("through_arrow", [True, False])
def test_validates_only_new_and_modified_files(
    spark, root, table, first_file, monkeypatch, through_arrow
):
    if not through_arrow:
        monkeypatch.setattr(storage, "arrow_location", lambda *_: None)
    modified_file = write_rows(f"{root}/{PARTITION}/b.parquet", [trip("b")] * 5)
    register(spark, table, root)
    # Corrupt the file but preserve its size and mtime, so only reading it would detect the change.
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_rows(modified_file, [trip("shorter")])
    write_rows(
        f"{root}/date=2024-01-06/hour=07/c.parquet", [trip("c", "2024-01-06 07:00")] * 2
    )

    summary = register(spark.newSession(), table, root)
    assert (
        summary.files_checked,
        summary.rows_checked,
        summary.partitions_checked,
    ) == (2, 3, 2)
    assert (summary.num_files, summary.num_rows, summary.num_partitions) == (3, 4, 2)
    with pytest.raises(InvalidLakeError, match="a.parquet is unreadable"):
        register(spark, table, root, remember=False)


def test_rejects_unpadded_hour_partition(spark, root, table, first_file):
    write_rows(f"{root}/date=2024-01-05/hour=7/b.parquet", [trip("b")])
    with pytest.raises(InvalidLakeError, match="hour=7/b.parquet is misplaced"):
        register(spark, table, root)


def test_failed_create_is_rolled_back(spark, root, table, first_file, monkeypatch):
    monkeypatch.setattr(
        catalog, "_partition_clause", lambda _: "PARTITION (unknown = 1)"
    )
    with pytest.raises(AnalysisException):
        register(spark, table, root)
    assert not spark.catalog.tableExists(table) and first_file.exists()


def test_creates_empty_table_for_missing_lake(spark, root, table):
    assert register(spark, table, root).num_rows == 0
    assert (
        spark.table(table).schema == DECLARED_SCHEMA
        and read_registered_ids(spark, table) == []
    )


def test_failed_validation_leaves_catalog_unchanged(spark, root, table, first_file):
    register(spark, table, root)
    write_rows(f"{root}/date=2024-01-06/hour=07/b.parquet", [trip("b")], DRIFTED_SCHEMA)
    for dry_run in (True, False):
        with pytest.raises(
            InvalidLakeError, match="duration_minutes is stored as bigint and double"
        ):
            register(spark, table, root, dry_run=dry_run)
    assert collect_rows(spark.sql(f"SHOW PARTITIONS {table}")) == [(PARTITION,)]


def test_dry_run_returns_same_summary_without_side_effects(
    spark, root, table, first_file
):
    mtimes_before = get_data_file_mtimes(root)
    preview = register(spark, table, root, dry_run=True)
    assert (
        not spark.catalog.tableExists(table)
        and get_data_file_mtimes(root) == mtimes_before
    )
    assert register(spark, table, root) == preview


def test_does_not_replace_managed_table(spark, root, table, first_file):
    make_trips_df(spark, trip("owned")).write.saveAsTable(table)
    with pytest.raises(NotExternalError, match="MANAGED"):
        register(spark, table, root)
    assert read_registered_ids(spark, table) == ["owned"]


def test_registers_table_in_non_default_database(spark, root, table, first_file):
    with pytest.raises(AnalysisException, match="SCHEMA_NOT_FOUND"):
        register(spark, f"{table}.trips", root)
    spark.sql(f"CREATE DATABASE {table}")
    for schema in (DECLARED_SCHEMA, STORED_SCHEMA):
        assert (
            register(spark, f"spark_catalog.{table}.trips", root, schema).dataset_id
            == table
        )
        assert read_registered_ids(spark, f"{table}.trips") == ["a"]


# The SQL injection payload is synthetic test data.
@pytest.mark.parametrize(
    "name", ["", "a.b.c.d", "trips`; DROP TABLE x", "a..b", "trips\n"]
)
def test_rejects_invalid_table_name(spark, root, name):
    with pytest.raises(ValueError, match="not a table name"):
        register(spark, name, root)
