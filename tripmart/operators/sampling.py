"""Stratified random sampling with a fixed sample size per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rows import ascending, row_hash
from tripmart.operators.copies import count_copies
from tripmart.operators.ranking import first_per_group
from tripmart.operators.skew import lookup_join
from tripmart.sources.scratch import materialize


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample exactly `sample_size` rows per group without replacement, keeping all rows of smaller groups.

    Every row, including each duplicate, gets an exponential random draw, and the smallest draws are selected. Draws
    are derived from the seed and a 128-bit row fingerprint, so the sample is independent of input order and
    partitioning. Only fingerprints are shuffled; the full sampled rows are joined back afterwards.
    """
    if sample_size < 1:
        raise ValueError(f"the sample size must be at least 1, not {sample_size!r}")
    fingerprint_cols = {
        "_high": row_hash(*df.columns, seed=0),
        "_low": row_hash(*df.columns, seed=1),
    }
    hashed_df = df.withColumns(fingerprint_cols)
    counts_df = count_copies(hashed_df.select(*keys, *fingerprint_cols))
    draws_df = counts_df.withColumn(
        "_wait", F.explode(_smallest_exponential_draws(sample_size, seed))
    )
    selected_df = first_per_group(
        draws_df, keys, ascending("_wait", *fingerprint_cols), sample_size
    )
    sample_counts_df = materialize(
        selected_df.groupBy(*fingerprint_cols).agg(F.count("*").alias("_drawn"))
    )
    sampled_df = lookup_join(
        hashed_df, sample_counts_df, list(fingerprint_cols)
    ).distinct()
    return sampled_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_drawn"))
    ).select(*df.columns)


def _smallest_exponential_draws(sample_size: int, seed: int) -> Column:
    """Generate the smallest draws among a row's duplicates, up to the `sample_size` that could be selected.

    The minimum of n exponential variables is distributed as one exponential divided by n, the gap to the next as
    another divided by n - 1, and so on (Renyi, 1953). A row with a billion duplicates needs only `sample_size` draws.
    """
    num_copies = F.col("copies")

    def draw_gap(index: Column) -> Column:
        random_bits = F.shiftrightunsigned(
            F.xxhash64("_high", "_low", index, F.lit(seed)), 12
        )
        return -F.log((random_bits + 0.5) / 2**52) / (num_copies - index)

    def append_draw(draws: Column, index: Column) -> Column:
        return F.array_append(draws, F.element_at(draws, -1) + draw_gap(index))

    initial = F.array(draw_gap(F.lit(0).cast("bigint")))
    num_draws = F.least(num_copies, F.lit(sample_size))
    return F.when(num_draws == 1, initial).otherwise(
        F.aggregate(F.sequence(F.lit(1), num_draws - 1), initial, append_draw)
    )
