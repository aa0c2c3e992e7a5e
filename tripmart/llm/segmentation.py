"""Word segmentation of names such as "cheapcasinobonus" using a unigram language model."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.skew import lookup_join

MAX_WORD_LETTERS = 32
# An out-of-vocabulary word gets the probability of a word seen once, multiplied by this factor per letter.
UNKNOWN_LETTER_PROBABILITY = 1 / 26


def extract_letter_runs(text: Column) -> Column:
    """Extract all runs of Unicode letters from a text, lowercased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def count_words(texts: DataFrame) -> DataFrame:
    """Build a unigram model from the full contents of the `text` column: each `word` with its `count`."""
    return (
        texts.select(F.explode(extract_letter_runs(F.col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )


def segment_names(
    names: DataFrame, word_counts: DataFrame, max_word_letters: int = MAX_WORD_LETTERS
) -> DataFrame:
    """Segment each distinct non-null, non-empty `name` into its most likely `words`.

    The vocabulary can be of any size: it is joined to the names' substrings, so each name receives only the words
    it contains. Consecutive letters not covered by a known word form a single out-of-vocabulary word.
    """
    names = names.select("name").filter(F.length("name") > 0).distinct()
    total_count = word_counts.agg(F.sum("count")).first()[0] or 1
    # Use a digest as the join key to avoid copying a very long name for each of its substrings.
    digest = F.unhex(F.md5("name")).alias("digest")
    truncated_suffixes = F.regexp_extract_all(
        "name", F.lit(f"(?s)(?=(.{{1,{max_word_letters}}}))."), 1
    )
    suffixes = names.select(digest, truncated_suffixes.alias("tails")).select(
        "digest", F.posexplode("tails").alias("start", "tail")
    )
    spans = suffixes.withColumn(
        "size", F.explode(F.sequence(F.lit(1), F.length("tail")))
    )
    known_words = lookup_join(
        spans.withColumn("word", F.left("tail", "size")).drop("tail"),
        word_counts,
        ["word"],
    )
    lattices = known_words.groupBy("digest").agg(
        F.collect_list(F.array("start", "size", "count")).alias("lattice")
    )

    @F.arrow_udf("array<string>")
    def segment_udf(texts: pa.Array, word_lattices: pa.Array) -> pa.Array:
        paths = [
            viterbi(text.as_py(), lattice.as_py() or [], total_count)
            for text, lattice in zip(texts, word_lattices)
        ]
        return pa.array(paths, pa.list_(pa.string()))

    with_lattice = names.select("name", digest).join(lattices, "digest", "left")
    return with_lattice.select("name", segment_udf("name", "lattice").alias("words"))


def viterbi(
    name: str, lattice: Iterable[tuple[int, int, int]], total_count: int
) -> list[str]:
    """Return the most likely segmentation of `name`, given the (start, size, count) of each known word in it.

    Ties are broken by the longest last word.
    """
    edges_by_end = defaultdict(list)
    for start, size, count in lattice:
        edges_by_end[start + size].append((math.log(total_count / count), start))
    # For each prefix: the cost of its best segmentation and a backpointer to the start of its last word.
    best = [(0.0, 0)]
    best_unknown = (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + math.log(total_count), end - 1))
        best_unknown = (cost - math.log(UNKNOWN_LETTER_PROBABILITY), start)
        best.append(
            min(
                [
                    best_unknown,
                    *(
                        (best[start][0] + cost, start)
                        for cost, start in edges_by_end[end]
                    ),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
