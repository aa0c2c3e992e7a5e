"""Small test corpora and brute-force reference implementations of the operators. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.fixtures import sample_dir
from tests.support.plans import get_physical_plan
from tests.support.rows import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "a",
    "It's 12,345.67 - isn't it?  Yes.\n\n\tNo,no.no \n ",
    "trailing  ",
    "<|endoftext|>",
    "a\n\n<|endoftext|>  b <|startoftext|><|endoftext|>c <|endof text|>",
    "nbsp \u00a0 x\u00a0\u00a0 y \u3000\u3000z \x85 \x1c \x1f\x00 end",
    "ΣΊΣΥΦΟΣ İstanbul e\u0301 \u0301 ß 日本語のテキスト \U0001f6b2\U0001f6b2 \u0661\u0662\u0663",
    "letters of a recent Unicode: a\u0558's the\u088f.. 1\U00011de02",
    "x" * 5000,
]


def make_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return make_df(
        spark, "doc_id bigint, text string", *zip(ids or range(len(texts)), texts)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in names})


def read_sample_rows(
    table_name: str = "documents", scale: str = "sf0.001"
) -> list[dict]:
    return pq.read_table(Path(sample_dir(scale), f"{table_name}.parquet")).to_pylist()


def uses_python(df: DataFrame) -> bool:
    return any(
        node in get_physical_plan(df)
        for node in ("EvalPython", "InPandas", "InArrow", "ExistingRDD")
    )


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(rng, count, alphabet))


def random_mixed_texts(rng: random.Random, count: int) -> list[str]:
    """Generate short texts that randomly mix letters, punctuation, combining marks and whitespace."""
    parts = [
        *"    \n\n\t\r.,'!<|-\u00a0\u2003\u3000\u0301\u0338aAs7é×÷ßİǅ日",
        "the",
        "'ll",
        "\r\n",
        "<|endoftext|>",
    ]
    extra_chars = (chr(rng.randrange(0x300)) for _ in range(count))
    return [
        "".join(rng.choices([*parts, char], k=rng.randrange(25)))
        for char in extra_chars
    ]


def repeats_by_brute_force(
    texts: list[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's repeated spans and remaining bytes, found by counting every byte window."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + window_size]
        for content in contents
        for i in range(len(content) - window_size + 1)
    )
    results = []
    for content in contents:
        removed = bytearray(len(content))
        for i in range(len(content) - window_size + 1):
            if counts[content[i : i + window_size]] > 1:
                removed[i : i + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(content)), removed.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(content, removed) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def passages_by_brute_force(
    texts: list[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's repeated passages as byte spans, and its remaining bytes, by counting every word n-gram."""
    contents = [(text or "").encode() for text in texts]
    tokenized = [tuple(content.split()) for content in contents]
    counts = Counter(
        tokens[i : i + window_size]
        for tokens in tokenized
        for i in range(len(tokens) - window_size + 1)
    )
    results = []
    for content, tokens in zip(contents, tokenized):
        removed = bytearray(len(tokens))
        for i in range(len(tokens) - window_size + 1):
            if counts[tokens[i : i + window_size]] > 1:
                removed[i : i + window_size] = b"\1" * window_size
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", content))
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        spans = [(matches[run[0]].start(), matches[run[-1]].end()) for run in runs]
        remaining = bytearray(content)
        for start, end in reversed(spans):
            del remaining[start:end]
        results.append((spans, bytes(remaining)))
    return results


def groups_by_brute_force(
    texts: list[str | None], shingle_size: int, threshold: str
) -> list[tuple[int, int, int]]:
    """Return (shingle count, lowest index in connected component, degree) per text in the Jaccard similarity graph."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {
                tuple(w[i : i + shingle_size])
                for i in range(max(1, len(w) - shingle_size + 1))
            }
            if w
            else set()
        )
        for w in tokenized
    ]
    labels, degrees = list(range(len(texts))), Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= Fraction(threshold) * (
            len(left) + len(right) - overlap
        ):
            degrees.update([i, j])
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (len(shingles), labels[index], degrees[index])
        for index, shingles in enumerate(shingle_sets)
    ]
