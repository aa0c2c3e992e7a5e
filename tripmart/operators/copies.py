"""Collapse exact duplicate rows into counts and expand them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in `copies`. Duplicates are partially aggregated before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def expand_copies(row_counts: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, and drop that column.

    Large counts are split into chunks and repartitioned, so no single task writes a huge group.
    """
    columns = row_counts.drop("copies").columns
    copies = F.col("copies").cast("bigint")
    one = F.lit(1).cast("bigint")
    chunks = (
        row_counts.filter(copies > 0)
        .withColumn(
            "_first", F.explode(F.sequence(one, copies, F.lit(COPIES_PER_CHUNK)))
        )
        .repartition(
            get_shuffle_partitions(row_counts.sparkSession), "_first", *columns
        )
    )
    chunk_end = F.least(F.col("_first") + (COPIES_PER_CHUNK - 1), copies)
    return chunks.withColumn(
        "_copy", F.explode(F.sequence("_first", chunk_end))
    ).select(*columns)
