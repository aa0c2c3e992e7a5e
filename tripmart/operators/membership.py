"""Semi and anti joins that shuffle only the rows which may have a match.

When the keys are too large to broadcast, a Bloom filter of bounded size rules out most non-matching rows before the
shuffle, and the rest go through an exact join. Exceeding the filter's capacity only raises its false positive rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.skew import fits_broadcast, lookup_join

# Blocked Bloom filter: each key sets its bits in one 64-bit word of one block. The false positive rate is about 1%.
BITS_PER_KEY = 4
WORDS_PER_BLOCK = 16
KEYS_PER_BLOCK = 80
MAX_BLOCKS = 2**19


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join `rows` to the materialized `keys_df`, using all of its columns as the join key."""
    if fits_broadcast(keys_df):
        return rows.join(F.broadcast(keys_df), keys_df.columns, "semi")
    _, candidates_df = _split_by_bloom_filter(rows, keys_df)
    return lookup_join(candidates_df, keys_df, keys_df.columns, "semi")


def anti_join_parts(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Anti join `rows` to `keys_df`, returning the unshuffled rows and the few shuffled rows separately."""
    if fits_broadcast(keys_df):
        return rows.join(F.broadcast(keys_df), keys_df.columns, "anti"), rows.limit(0)
    unmatched_df, candidates_df = _split_by_bloom_filter(rows, keys_df)
    return unmatched_df, lookup_join(candidates_df, keys_df, keys_df.columns, "anti")


def _split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into definite non-matches and possible matches. Keys are hashed using their types in `rows`."""
    key_hash = F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys_df.columns)
    )
    offsets = [
        F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY + 1)
    ]
    word_index = offsets.pop() % WORDS_PER_BLOCK
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("bigint"), bit) for bit in offsets),
    )
    block_index = F.pmod(
        F.shiftright(key_hash, 32),
        min(keys_df.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS),
    )

    masks_df = keys_df.select(
        block_index.alias("_block"), word_index.alias("word"), mask.alias("bits")
    )
    words = (
        F.bit_or(F.when(F.col("word") == index, F.col("bits")))
        for index in range(WORDS_PER_BLOCK)
    )
    bloom_filter_df = masks_df.groupBy("_block").agg(F.array(*words).alias("_words"))
    probed_df = rows.withColumn("_block", block_index).join(
        F.broadcast(bloom_filter_df), "_block", "left"
    )
    may_match = F.col("_words")[word_index].bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(~may_match).select(rows.columns), probed_df.filter(
        may_match
    ).select(rows.columns)
