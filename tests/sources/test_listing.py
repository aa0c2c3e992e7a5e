import datetime as dt
import os

import pytest

from tests.support.compare import collect_rows
from tests.support.folders import write_rows
from tests.support.rows import JAN_5, to_datetime, trip
from tripmart.sources import storage
from tripmart.sources.layouts import read_object_rows
from tripmart.sources.listing import (
    build_file_inventory,
    compute_table_stats,
    list_objects,
)

UPLOADED_AT = to_datetime("2024-07-23 01:00")


@pytest.mark.parametrize("through_arrow", [True, False])
def test_listing_and_stored_rows_reference_same_files(
    spark, tmp_path, monkeypatch, through_arrow
):
    if not through_arrow:
        monkeypatch.setattr(storage, "arrow_location", lambda *_: None)
    root = str(tmp_path / "a lake+é")
    partitioned_file = write_rows(
        f"{root}/date=2024-01-05/hour=7/a b+50%.parquet", [trip("a"), trip("b")]
    )
    unpartitioned_file = write_rows(f"{root}/loose.parquet", [trip("c")])
    partitioned_file.with_name("note.txt").write_text("a note")
    for path in (partitioned_file, unpartitioned_file):
        os.utime(path, (0, UPLOADED_AT.replace(tzinfo=dt.timezone.utc).timestamp()))

    objects_df = list_objects(spark, root)
    sizes = [path.stat().st_size for path in (partitioned_file, unpartitioned_file)]
    assert collect_rows(
        build_file_inventory(objects_df, prefix="").drop("object_id")
    ) == [
        ("date=2024-01-05/hour=7/a b+50%.parquet", sizes[0], JAN_5, "07"),
        ("loose.parquet", sizes[1], None, None),
    ]
    assert collect_rows(
        compute_table_stats(objects_df, read_object_rows(spark, root), prefix="")
    ) == [(2, 3, sum(sizes), UPLOADED_AT)]


def test_listing_is_empty_for_missing_folder(spark, root):
    assert list_objects(spark, root).isEmpty()
