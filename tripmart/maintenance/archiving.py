"""Retention: move closed months from the hourly lake to an archive partitioned by month."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.clock import parse_day
from tripmart.maintenance.verification import RowMismatchError
from tripmart.operators.skew import lookup_join
from tripmart.plans.registration import keeping_table
from tripmart.schema import PARTITION_COLUMNS, TRIP_SCHEMA
from tripmart.sources.lake import Lake, month_of_date, require_disjoint_paths
from tripmart.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


def archive_months(
    spark: SparkSession,
    root: str,
    archive_root: str,
    before: dt.date | str,
    table: str | None = None,
) -> dict[str, int]:
    """Move months that ended before the date `before` to `archive_root/month=YYYY-MM` and return their row counts.

    Each archived row records its source file in `lake_file`, and a month is deleted from the lake only after the
    archive's row counts match for all of its files. The job is safe to rerun after a failure at any point: it
    replaces the archived rows of files still in the lake and preserves all others. Late-arriving rows for an
    archived month are merged the same way. The lake tracks its archived months so that backfill, catch-up and
    sync jobs do not reload them.
    """
    require_disjoint_paths(spark, root, archive_root)
    lake = Lake(spark, root)
    archive = _open_archive(spark, archive_root)
    first_open_day = parse_day(before).replace(day=1)
    with keeping_table(spark, table, root), scratch_scope(spark):
        lake.prepare_for_writing()
        archive.prepare_for_writing()
        closed_days = [day for day in lake.days() if day < first_open_day]
        lake_rows = lake.read_inferred(closed_days)
        if lake_rows.isEmpty():
            return {}
        source_file_id = F.md5(
            F.concat_ws(
                "/", *PARTITION_COLUMNS, "_metadata.file_name", "_metadata.file_size"
            )
        )
        rows = lake_rows.withColumns(
            {"lake_file": source_file_id, "month": month_of_date()}
        ).drop(*PARTITION_COLUMNS)
        file_row_counts = materialize(rows.groupBy("month", "lake_file").count())
        _add_to_archive(archive, rows, file_row_counts)
        month_row_counts = dict(
            sorted(file_row_counts.groupBy("month").sum("count").collect())
        )
        lake.mark_archived(month_row_counts)
        lake.clear_days(
            day
            for day in closed_days
            if day.isoformat().startswith(tuple(month_row_counts))
        )
    logger.info("Archived %s", month_row_counts)
    return month_row_counts


def read_archive(
    spark: SparkSession, archive_root: str, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Read the archived trips."""
    return _open_archive(spark, archive_root).read(schema)


def _open_archive(spark: SparkSession, archive_root: str) -> Lake:
    return Lake(spark, archive_root, ("month",))


def _add_to_archive(archive: Lake, rows: DataFrame, file_row_counts: DataFrame) -> None:
    months = archive.partitions_of(file_row_counts)
    existing_rows = archive.read_partitions(months)
    if existing_rows.isEmpty():
        archive.replace_partitions(rows, months)
    else:
        retained_rows = lookup_join(
            existing_rows, file_row_counts.select("lake_file"), ["lake_file"], "anti"
        )
        archive.rewrite_partitions(
            rows.unionByName(retained_rows, allowMissingColumns=True), months
        )
    archived_counts = (
        archive.read_partitions(months, "lake_file string").groupBy("lake_file").count()
    )
    if mismatch := file_row_counts.join(
        archived_counts, ["lake_file", "count"], "anti"
    ).first():
        raise RowMismatchError(
            f"the archive at {archive.root} doesn't hold the lake's rows of {mismatch.month}"
        )
