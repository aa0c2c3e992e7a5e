"""Sync a lake with its source when no change data capture (CDC) feed is available."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rows import group_checksum
from tripmart.maintenance.verification import RowMismatchError
from tripmart.plans.loading import filter_trips_on_days
from tripmart.plans.registration import keeping_table
from tripmart.schema import (
    DECLARED_FIELDS,
    PARTITION_COLUMNS,
    conform,
    select_declared_columns_first,
)
from tripmart.sources.lake import Lake, collect_distinct_dates, to_lake_rows
from tripmart.sources.scratch import materialize

_PARTITION_KEYS = list(PARTITION_COLUMNS)


def sync_lake(trips: DataFrame, root: str, table: str | None = None) -> DataFrame:
    """Overwrite only the hour partitions that differ from the source on the declared columns.

    Each side is aggregated to a row count and a sum of row hashes per hour, so the comparison shuffles no trip rows.
    The source must be a full snapshot: hours missing from it are cleared. An interrupted job is safe to rerun.
    Returns each hour's `action` ('kept', 'loaded', 'replaced' or 'removed'), `rows_before` and `rows_after` (read
    back from storage). Archived months are excluded on both sides.
    """
    lake = Lake(trips.sparkSession, root)
    source = to_lake_rows(select_declared_columns_first(conform(trips)))
    with keeping_table(lake.spark, table, root):
        lake.prepare_for_writing()
        in_sync = (F.col("source_rows") == F.col("lake_rows")) & (
            F.col("source_digest") == F.col("lake_digest")
        )
        action = (
            F.when(F.isnull("lake_rows"), "loaded")
            .when(F.isnull("source_rows"), "removed")
            .when(in_sync, "kept")
            .otherwise("replaced")
        )
        digests = _compute_partition_digests(source, "source").join(
            _compute_partition_digests(lake.read(), "lake"), _PARTITION_KEYS, "full"
        )
        sync_plan = materialize(
            digests.filter(lake.is_open()).withColumn("action", action)
        )
        changed_hours = sync_plan.filter(F.col("action") != "kept")
        if partitions := lake.partitions_of(changed_hours):
            changed_day_rows = filter_trips_on_days(
                source,
                collect_distinct_dates(
                    changed_hours.filter(F.isnotnull("source_rows"))
                ),
            )
            lake.replace_partitions(
                changed_day_rows.filter(lake.lies_in(partitions)), partitions
            )

        counts_after = (
            lake.read()
            .filter(lake.is_open())
            .groupBy(_PARTITION_KEYS)
            .agg(F.count("*").alias("rows_after"))
        )
        report = materialize(
            sync_plan.join(counts_after, _PARTITION_KEYS, "full").fillna(0)
        )
        if mismatch := report.filter(
            F.col("rows_after") != F.col("source_rows")
        ).first():
            raise RowMismatchError(
                f"{root} still differs from its source on {mismatch.date} in hour {mismatch.hour}"
            )
        return report.select(
            *_PARTITION_KEYS,
            "action",
            F.col("lake_rows").alias("rows_before"),
            "rows_after",
        )


def _compute_partition_digests(rows: DataFrame, prefix: str) -> DataFrame:
    digest = group_checksum(*(field.name for field in DECLARED_FIELDS))
    return rows.groupBy(_PARTITION_KEYS).agg(
        F.count("*").alias(f"{prefix}_rows"), digest.alias(f"{prefix}_digest")
    )
