"""Upsert late-arriving and corrected trips into a lake, rewriting only the hourly partitions that change."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.membership import semi_join, anti_join_parts
from tripmart.plans.registration import keeping_table
from tripmart.schema import FEED_FIELDS, conform
from tripmart.sources import storage
from tripmart.sources.lake import Lake, to_lake_rows, require_disjoint_paths
from tripmart.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


def merge_updates(
    updates_df: DataFrame, root: str, set_aside_root: str, table: str | None = None
) -> list[str]:
    """Upsert the latest version of each updated trip as its only lake row, and return the rewritten partitions.

    Updates with a null trip ID or start time can't be merged and are quarantined at `set_aside_root`. Merging the
    same updates again writes nothing. The lake doesn't store update IDs, so batches of a feed must be merged
    in order; `start_update_merge` handles out-of-order batches. If given, `table` is kept in sync.
    """
    spark = updates_df.sparkSession
    lake = Lake(updates_df.sparkSession, root)
    require_disjoint_paths(spark, root, set_aside_root)
    updates_df = conform(updates_df)
    is_valid = F.isnotnull("trip_id") & F.isnotnull("start_time")
    with keeping_table(spark, table, root), scratch_scope(spark):
        lake.prepare_for_writing()
        set_aside(updates_df.filter(~is_valid), set_aside_root)
        latest_df = get_latest_versions(updates_df.filter(is_valid)).drop(
            *(field.name for field in FEED_FIELDS)
        )
        source_df = materialize(to_lake_rows(latest_df))
        return upsert(
            lake,
            lake.read(source_df.select("trip_id", *lake.partition_by).schema),
            source_df,
        )


def get_latest_versions(updates_df: DataFrame) -> DataFrame:
    """Return the update with the highest `update_id` per trip ID, using partial aggregation before the shuffle."""
    latest_update = F.max_by(F.struct(*updates_df.columns), "update_id").alias("newest")
    return (
        updates_df.filter(F.isnotnull("trip_id"))
        .groupBy("trip_id")
        .agg(latest_update)
        .select("newest.*")
    )


def set_aside(updates_df: DataFrame, path: str) -> None:
    """Append updates to a quarantine table for manual review, deduplicating by `update_id` across calls."""
    spark = updates_df.sparkSession
    new_df = updates_df.dropDuplicates(["update_id"])
    if storage.exists(spark, path):
        existing_df = spark.read.schema(updates_df.schema).parquet(path)
        new_df = new_df.join(existing_df, "update_id", "anti").select(
            updates_df.columns
        )
        if new_df.isEmpty():
            return
    storage.write_parquet(new_df, path, "append")


def upsert(lake: Lake, target_keys_df: DataFrame, source_df: DataFrame) -> list[str]:
    """Replace all rows of each trip in `source_df` (materialized, one row per trip) and return the changed partitions.

    `target_keys_df` has the trip ID and partition of every lake row that may match. These keys alone detect most
    changes. Values are compared only in partitions where every source row replaces exactly one target row.
    Unchanged rows are read partition by partition, and nearly all are rewritten without a shuffle.
    """
    keys = ["trip_id", *lake.partition_by]
    grouped_diff = _diff_versions(
        target_keys_df.select(keys), source_df.select(keys)
    ).groupBy(lake.partition_name())
    affected_partitions = dict(grouped_diff.agg(F.bool_or("_differs")).collect())
    changed_partitions = {
        partition
        for partition, keys_differ in affected_partitions.items()
        if keys_differ
    }
    target_df = lake.read_partitions(affected_partitions)
    if partitions_to_compare := affected_partitions.keys() - changed_partitions:
        diff_df = _diff_versions(
            *(
                df.filter(lake.lies_in(partitions_to_compare))
                for df in (target_df, source_df)
            )
        )
        changed_partitions.update(lake.partitions_of(diff_df.filter("_differs")))
    if changed_partitions:
        is_changed = lake.lies_in(changed_partitions)
        unshuffled_df, shuffled_df = anti_join_parts(
            target_df.filter(is_changed), source_df.select("trip_id")
        )
        combined_df = shuffled_df.unionByName(
            source_df.filter(is_changed), allowMissingColumns=True
        )
        rebalanced_df = combined_df.hint("rebalance", *lake.partition_by)
        lake.rewrite_partitions(
            unshuffled_df.unionByName(rebalanced_df, allowMissingColumns=True),
            changed_partitions,
        )
    logger.info("Rewrote %d partitions of %s", len(changed_partitions), lake.root)
    return sorted(changed_partitions)


def _diff_versions(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the distinct rows to delete or insert. `_differs` is false when a row replaces one identical row."""
    deletes_df = semi_join(target_df, source_df.select("trip_id")).withColumn(
        "_change", F.lit(-1)
    )
    changes_df = deletes_df.unionByName(
        source_df.withColumn("_change", F.lit(1)), allowMissingColumns=True
    )
    return changes_df.groupBy(changes_df.drop("_change").columns).agg(
        (F.sum("_change") != 0).alias("_differs")
    )
