import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support.compare import collect_rows
from tests.support.rows import trip, make_trips_df
from tripmart.plans.loading import backfill
from tripmart.sources.lake import to_lake_rows
from tripmart.sources.tables import read_source


@pytest.fixture
def trips(spark):
    return make_trips_df(
        spark,
        trip("007", "2024-01-05 23:59:59.999", start_station_id=3, end_station_id="03"),
        trip(None),
    )


@pytest.mark.parametrize("source_format", ["parquet", "orc", "json", "csv"])
def test_file_source_preserves_types_and_values(spark, trips, root, source_format):
    trips.write.format(source_format).option("header", True).save(root)
    source_df = read_source(spark, root, source_format)
    assert (source_df.dtypes, collect_rows(source_df)) == (
        trips.dtypes,
        collect_rows(trips),
    )


def test_source_without_slash_is_read_as_table(spark, trips, table):
    trips.createTempView(table)
    assert collect_rows(read_source(spark, table)) == collect_rows(trips)


def test_reads_lake_as_source(spark, trips, root):
    backfill(trips, root)
    assert collect_rows(read_source(spark, root, "lake")) == collect_rows(
        to_lake_rows(trips)
    )


def test_read_fails_on_malformed_record(spark, tmp_path):
    # Simulate a truncated JSON record.
    (tmp_path / "trips.json").write_text('{"trip_id": "a"}\n{"trip_id": ')
    with pytest.raises((PySparkException, Py4JJavaError), match="trips.json"):
        read_source(spark, str(tmp_path), "json").collect()
