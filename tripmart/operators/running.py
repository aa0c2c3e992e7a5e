"""Running aggregates over the preceding rows of groups that are too large for one task.

A window processes each group in a single task. Here the rows are instead range-partitioned by sort order, each
partition is scanned independently, and the aggregate of the preceding partitions is joined in from a small table.
This costs an extra shuffle and a materialization, so callers use it only for skewed groups.

The `order` must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tripmart.session import get_shuffle_partitions
from tripmart.sources.scratch import materialize

# Slices (range partitions) are hashed to tasks, so the load is balanced only if each task gets several.
SLICES_PER_TASK = 4


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Build a standard window over all preceding rows, for groups that fit in one task."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    result: str,
) -> DataFrame:
    """Add column `result` with the sum of `value` over the group's preceding rows, or 0 for its first row."""
    scanned_df = _prefix_scan(rows, keys, order, value, F.sum)
    return scanned_df.select(
        *rows.columns, (F.zeroifnull("_near") + F.zeroifnull("_far")).alias(result)
    )


def max_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    result: str,
) -> DataFrame:
    """Add column `result` with the maximum of `value` over the group's preceding rows, or null for its first row."""
    scanned_df = _prefix_scan(rows, keys, order, value, F.max)
    return scanned_df.select(*rows.columns, F.greatest("_near", "_far").alias(result))


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate each row's preceding rows within its slice as `_near`, and across preceding slices as `_far`."""
    # Range boundaries are sampled, so materialize the slices to guarantee that both reads below see the same ones.
    ranged_df = rows.repartitionByRange(
        SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession), *keys, *order
    )
    sliced_df = materialize(ranged_df.withColumn("_slice", F.spark_partition_id()))
    # Struct equality treats null fields as equal, which makes the join on these keys null-safe.
    sliced_df = sliced_df.withColumn("_group", F.struct(*keys))
    slice_keys = ["_group", "_slice"]
    totals_df = sliced_df.groupBy(*slice_keys).agg(agg_fn(value).alias("_total"))
    prefix_df = totals_df.select(
        *slice_keys,
        agg_fn(F.col("_total"))
        .over(preceding_rows_window(["_group"], ["_slice"]))
        .alias("_far"),
    )
    scanned_df = sliced_df.withColumn(
        "_near", agg_fn(value).over(preceding_rows_window(slice_keys, order))
    )
    return scanned_df.join(prefix_df.filter(F.isnotnull("_far")), slice_keys, "left")
