"""Sort keys, hashes and checksums over whole rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending(*columns: str) -> list[Column]:
    """Return the project's standard tie-breaking sort order: ascending, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def sort_key_struct(*columns: str) -> Column:
    """Build a struct that sorts like `ascending(*columns)` and keeps each column as a field of the same name.

    This lets `min` and `max` select a whole row, with partial aggregation before the shuffle.
    """
    fields = []
    for column in columns:
        fields += [F.isnull(column).alias(f"{column}_is_null"), F.col(column)]
    return F.struct(*fields)


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns that, unlike a plain `xxhash64`, accounts for which are null."""
    return F.xxhash64(F.lit(seed), *columns, *(F.isnull(column) for column in columns))


def group_checksum(*columns: str, where: Column | None = None) -> Column:
    """Compute an order-independent checksum of a group's rows, including duplicates. Return 0 for no rows."""
    digest = row_hash(*columns).cast("decimal(28, 0)")
    return F.zeroifnull(F.sum(digest if where is None else F.when(where, digest)))
