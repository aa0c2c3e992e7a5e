from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.rows import JAN_5, make_df
from tripmart.functions.object_names import (
    parent_folder,
    is_data_file,
    is_hidden,
    extract_partition,
    extract_write_id,
)


def parse_object_names(spark, names, *columns):
    rows = collect_rows(
        make_df(spark, "name string", *((name,) for name in names)).select(
            "name", *columns
        )
    )
    return {
        name: values[0] if len(values) == 1 else tuple(values) for name, *values in rows
    }


def test_extract_partition_requires_file_directly_under_valid_partition(spark):
    expected = {
        "trips/date=2024-01-05/hour=07/a.parquet": (JAN_5, "07"),
        "trips/date=2024-01-05/hour=7/a.parquet": (JAN_5, "07"),
        "trips/date=2024-01-05/hour=24/a.parquet": (None, None),
        "trips/date=2024-01-05/hour=007/a.parquet": (None, None),
        "trips/date=2023-02-29/hour=07/a.parquet": (None, None),
        "trips/date=2024-01-05/hour=07/more/a.parquet": (None, None),
        "trips_old/date=2024-01-05/hour=07/a.parquet": (None, None),
    }
    assert (
        parse_object_names(spark, expected, *extract_partition(F.col("name")).values())
        == expected
    )


def test_detects_data_and_hidden_files_by_name(spark):
    expected = {
        "trips/a_b/c.parquet": (True, False),
        "trips/_temporary/c.parquet": (True, True),
        "trips/.c.parquet.crc": (False, True),
        "trips/c.PARQUET": (False, False),
        "_SUCCESS": (False, True),
    }
    assert (
        parse_object_names(
            spark, expected, is_data_file(F.col("name")), is_hidden(F.col("name"))
        )
        == expected
    )


def test_parent_folder_returns_prefix_before_last_slash(spark):
    expected = {"a/b/c": "a/b", "a/": "a", "/c": "", "c": "", "": ""}
    assert parse_object_names(spark, expected, parent_folder(F.col("name"))) == expected


def test_extract_write_id_returns_first_lowercase_uuid(spark):
    first = "aaaaaaaa-0000-0000-0000-000000000001"
    second = "bbbbbbbb-0000-0000-0000-000000000002"
    expected = {
        f"part-{first}-{second}.parquet": first,
        f"part-{first.upper()}.parquet": None,
    }
    assert (
        parse_object_names(spark, expected, extract_write_id(F.col("name"))) == expected
    )
