"""Exact quantiles of integer columns, computed from a histogram instead of sorting every row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute `row_count`, `mean` and each named quantile of `value_col` per group, ignoring nulls.

    Uses the nearest-rank method: quantile q of n values has rank ceil(q * n), with no interpolation. Values are
    pre-aggregated before the shuffle, so a group's cost depends on its cardinality rather than its row count.
    """
    histogram_df = df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    window = Window.partitionBy(*keys).orderBy(value_col)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked_df = histogram_df.withColumns(
        {"_upto": F.sum("count").over(running), "_all": F.sum("count").over(unbounded)}
    )
    quantile_exprs = [
        F.min(
            F.when(
                F.col("_upto") * q.denominator >= F.col("_all") * q.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    mean = F.sum(F.col(value_col).cast("double") * F.col("count")) / F.sum("count")
    return ranked_df.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), *quantile_exprs, mean.alias("mean")
    )
