"""Skewed key detection, and skew-aware grouping and joins."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import (
    broadcast_limit,
    get_shuffle_partitions,
    create_small_dataframe,
)

BUCKETS_PER_TASK = 16
MAX_BUCKETS = 2**18
MIN_ROWS_PER_PIECE = 5_000
# Size of a row in a broadcast hash table, excluding string and binary data.
BYTES_PER_ROW = 48
BYTES_PER_FIELD = 8

Transform = Callable[[DataFrame], DataFrame]


def transform_with_skew_handling(
    rows: DataFrame, keys: Sequence[str], default: Transform, crowded: Transform
) -> DataFrame:
    """Apply separate, equivalent transforms to non-skewed and skewed keys, and union the results.

    `default` may process each key in a single task, as a window does, which is cheapest. `crowded` receives the rows
    of any skewed keys and must distribute them across tasks. Both must return the same columns.
    """
    skewed_buckets = list(_find_skewed_buckets(rows, keys))
    if not skewed_buckets:
        return default(rows)
    is_skewed = _bucket(rows, keys).isin(skewed_buckets)
    return default(rows.filter(~is_skewed)).unionByName(crowded(rows.filter(is_skewed)))


def salt(rows: DataFrame, choices: Column | int) -> Column:
    """Return a salt in [0, `choices`) that distributes the rows evenly.

    Hashing the input partition ID separates exact duplicates and, unlike a random number, is stable on task retry.
    """
    return F.pmod(F.hash(F.spark_partition_id(), *rows.columns), choices)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a lookup table of any size that has few rows per key.

    The lookup is measured, and broadcast if it fits the session's broadcast threshold. Otherwise both sides are
    shuffled, with skewed keys salted as in `SkewedKeys.join`. `how` is inner, left, semi or anti. Materialize the
    lookup first if it is expensive to compute.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"not a lookup join: {how!r}")
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    skewed_keys = SkewedKeys.of(fact_df, keys)
    return skewed_keys.join(
        fact_df, lookup_df if skewed_keys.pieces else lookup_df.hint("merge"), keys, how
    )


@dataclass(frozen=True)
class SkewedKeys:
    """Key skew statistics for a table. `pieces` maps each skewed hash bucket to its number of salts.

    Iterative algorithms can measure skew once, then join in every iteration without triggering a job.
    """

    pieces: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> SkewedKeys:
        """Measure the skew in `rows`, reading only the key columns."""
        return cls(_find_skewed_buckets(rows, keys))

    def join(
        self,
        fact_df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted join, spreading each skewed key's fact rows across tasks and replicating its lookup rows.

        `keys` must have the same types as the measured keys, but their names may differ.
        """
        if not self.pieces:
            return fact_df.join(lookup_df, list(keys), how)
        records = (
            {"_bucket": bucket, "_salts": count}
            for bucket, count in self.pieces.items()
        )
        salt_counts_df = F.broadcast(
            create_small_dataframe(
                fact_df.sparkSession, records, "_bucket bigint, _salts int"
            )
        )
        salt_count = F.coalesce("_salts", F.lit(1))

        def add_salt(rows: DataFrame, salt_expr: Column) -> DataFrame:
            bucketed_df = rows.withColumn("_bucket", _bucket(fact_df, keys)).join(
                salt_counts_df, "_bucket", "left"
            )
            return bucketed_df.select(*rows.columns, salt_expr.alias("_salt"))

        fact_salt = salt(fact_df, salt_count)
        all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
        joined_df = add_salt(fact_df, fact_salt).join(
            add_salt(lookup_df, all_salts).hint("merge"), [*keys, "_salt"], how
        )
        return joined_df.drop("_salt")


def _bucket(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the hash bucket for `keys`, casting them to their types in `rows` before hashing."""
    num_buckets = min(
        BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_BUCKETS
    )
    return F.pmod(
        F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys)),
        num_buckets,
    )


def _find_skewed_buckets(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the number of salts for each hash bucket that exceeds a quarter of the average rows per task.

    Counting by bucket rather than by key reads only the key columns and collects at most MAX_BUCKETS rows.
    """
    bucket_counts = dict(rows.groupBy(_bucket(rows, keys)).count().collect())
    num_tasks = min(
        get_shuffle_partitions(rows.sparkSession), MAX_BUCKETS // BUCKETS_PER_TASK
    )
    target_rows = max(sum(bucket_counts.values()) / num_tasks / 4, MIN_ROWS_PER_PIECE)
    return {
        bucket: math.ceil(count / target_rows)
        for bucket, count in bucket_counts.items()
        if count > target_rows
    }


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the uncompressed size fits the broadcast threshold. Spark's estimate uses compressed bytes."""
    threshold = broadcast_limit(rows.sparkSession)
    if threshold < 0 or any(
        dtype.startswith(("array", "map", "struct")) for _, dtype in rows.dtypes
    ):
        return False
    byte_lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        byte_lengths,
        F.lit(BYTES_PER_ROW + BYTES_PER_FIELD * len(rows.columns)).cast("bigint"),
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold
