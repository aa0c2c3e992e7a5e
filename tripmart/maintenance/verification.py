"""Verify that a rewrite preserved every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rows import row_hash


class RowMismatchError(RuntimeError):
    """Raised when the rows in a rewritten lake don't match the input."""


def require_same_rows(expected: DataFrame, actual: DataFrame, location: str) -> None:
    """Raise unless both DataFrames have the same rows, including duplicates, by row count and sum of row hashes."""

    def select_signed_digests(rows: DataFrame, sign: int) -> DataFrame:
        digest = row_hash(*expected.columns).cast("decimal(20, 0)")
        return rows.select(F.lit(sign).alias("rows"), (digest * sign).alias("digest"))

    count_diff, digest_diff = (
        select_signed_digests(actual, 1)
        .union(select_signed_digests(expected, -1))
        .agg(F.sum("rows"), F.sum("digest"))
        .first()
    )
    if count_diff or digest_diff:
        raise RowMismatchError(
            f"the rows at {location} differ from the input ({count_diff:+d} rows)"
        )
