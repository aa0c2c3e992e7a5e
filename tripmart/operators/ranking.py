"""Top-N selection, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.rows import ascending

NUM_SALT_BUCKETS = 256


def top_n(df: DataFrame, order: Column, keys: Sequence[str], n: int = 1) -> DataFrame:
    """Return the first `n` rows sorted by `order`, breaking ties by `keys` ascending with nulls last."""
    return df.orderBy(order, *ascending(*keys)).limit(n)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in a new `place` column.

    Spark prunes each task's rows to `n` per group before the shuffle, which is sufficient for small `n`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, scaling to `n` in the thousands and groups of any size.

    Even after pruning, the rows from all input partitions would overload one task, so they are first ranked within
    salt buckets. The final ranking then processes at most NUM_SALT_BUCKETS * `n` rows per group.
    """
    salted_df = df.withColumn("_lane", F.spark_partition_id() % NUM_SALT_BUCKETS)
    candidates_df = top_per_group(salted_df, [*keys, "_lane"], order, n).drop(
        "_lane", "place"
    )
    return top_per_group(candidates_df, keys, order, n).drop("place")


def mode_per_group(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value of `value_col` per group, choosing the lowest on ties.

    Unlike Spark's `mode`, this never holds a group's distinct values in memory.
    """
    counts_df = df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    return top_per_group(
        counts_df, keys, [F.desc("count"), F.asc(value_col)], 1
    ).select(*keys, value_col)
