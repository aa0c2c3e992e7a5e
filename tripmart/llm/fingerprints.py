"""Document fingerprints based on a multiset hash of paragraphs, using only Spark's built-in functions.

SHA-512 maps each paragraph to a vector of 64 integers (lanes). A fingerprint is the sum of a text's vectors modulo
2**32, encoded as 512 hex digits. The sum is order-independent and invertible, so a stored fingerprint can be updated
incrementally from just the changed paragraphs. The values are small and zero-centred, so the sum is also a
random projection of the multiset: the angle between two fingerprints estimates how much their texts overlap.

A paragraph is a non-empty line, and every occurrence of a repeated paragraph counts. The hash protects against
accidental collisions, not adversarial ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import unique_column_name

LANES = 64
LANE_DIGITS = 8
MODULUS = 16**LANE_DIGITS


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add a `fingerprint` of each full text. Rows are hashed independently, so duplicates get the same value."""
    return documents.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Hash a text's multiset of paragraphs. Return all zeros for a null or empty text."""
    return _to_hex(_sum_paragraph_hashes(text))


def insert_paragraphs(stored: Column, text: Column) -> Column:
    """Add the paragraphs of `text` to a stored fingerprint. Return null if `stored` is null."""
    return _to_hex(
        F.zip_with(
            _to_lanes(stored),
            _sum_paragraph_hashes(text),
            lambda lane, delta: lane + delta,
        )
    )


def delete_paragraphs(stored: Column, text: Column) -> Column:
    """Subtract the paragraphs of `text` from a stored fingerprint. Return null if `stored` is null."""
    return _to_hex(
        F.zip_with(
            _to_lanes(stored),
            _sum_paragraph_hashes(text),
            lambda lane, delta: lane - delta,
        )
    )


def combine_fingerprints(documents: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and return one `fingerprint` per group, covering all the paragraphs of its documents.

    The result is summed from existing fingerprints without reading the texts, and can be aggregated again. Use it to
    verify that a source or shard has the same paragraphs after being copied, reordered or re-split. Partial
    aggregation in each task allows groups of any size. Null keys form their own group, duplicate rows each
    count, and null fingerprints are ignored. Without keys, an empty table returns one all-zero row.
    """
    lanes_col = unique_column_name(documents, "lanes")
    # Sum as decimals to avoid overflow.
    lane_sums = [
        F.zeroifnull(F.sum(F.col(lanes_col)[i].cast("decimal(20, 0)")) % MODULUS)
        for i in range(LANES)
    ]
    grouped = documents.select(
        *keys, _to_lanes(F.col("fingerprint")).alias(lanes_col)
    ).groupBy(*keys)
    sums_df = grouped.agg(F.array(*lane_sums).cast("array<bigint>").alias(lanes_col))
    return sums_df.select(*keys, _to_hex(F.col(lanes_col)).alias("fingerprint"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints, clamped to [0, 1].

    The result is exactly 1 for equal fingerprints and 0 if only one text is empty. Otherwise its standard error is
    at most 1/8. Return null if either fingerprint is null.
    """

    def dot(u: Column, v: Column) -> Column:
        return F.aggregate(
            F.zip_with(u, v, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
        )

    def cosine(pair: Column) -> Column:
        return F.try_divide(
            dot(pair.a, pair.b), F.sqrt(dot(pair.a, pair.a) * dot(pair.b, pair.b))
        )

    estimate = _evaluate_once(
        F.struct(_to_lanes(left).alias("a"), _to_lanes(right).alias("b")), cosine
    )
    return F.when(left == right, 1.0).when(
        left != right, F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
    )


def _sum_paragraph_hashes(text: Column) -> Column:
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    return F.aggregate(
        F.transform(
            paragraphs, lambda paragraph: F.sha2(paragraph, 512).cast("binary")
        ),
        F.array_repeat(F.lit(0).cast("bigint"), LANES),
        lambda acc, digest: F.zip_with(
            acc, _digest_bytes(digest), lambda lane, byte: lane + 2 * byte - 255
        ),
    )


def _digest_bytes(hex_digest: Column) -> Column:
    """Decode a hex digest into byte values, four bytes at a time because parsing dominates the cost."""
    words = [
        F.conv(F.substring(hex_digest, i + 1, 8).cast("string"), 16, 10)
        for i in range(0, 2 * LANES, 8)
    ]
    return F.flatten(
        F.transform(
            F.array(*words).cast("array<bigint>"),
            lambda word: F.array(
                *(F.shiftright(word, shift).bitwiseAND(255) for shift in (24, 16, 8, 0))
            ),
        )
    )


def _to_hex(lanes: Column) -> Column:
    hex_lanes = F.transform(
        lanes, lambda lane: F.lpad(F.hex(F.pmod(lane, MODULUS)), LANE_DIGITS, "0")
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _to_lanes(hex_fingerprint: Column) -> Column:
    """Decode a hex fingerprint into signed 32-bit lane values."""
    return F.transform(
        F.regexp_extract_all(hex_fingerprint, F.lit(f".{{{LANE_DIGITS}}}"), 0),
        lambda hex_lane: F.pmod(
            F.conv(hex_lane, 16, 10).cast("bigint") + MODULUS // 2, MODULUS
        )
        - MODULUS // 2,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]
