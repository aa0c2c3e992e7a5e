import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tests.support.rows import make_df
from tripmart.llm.fingerprints import (
    combine_fingerprints,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    fingerprint_similarity,
    with_fingerprints,
)


def plain_fingerprint(text):
    digests = [
        hashlib.sha512(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    return "".join(
        f"{sum(2 * digest[lane] - 255 for digest in digests) % 2**32:08x}"
        for lane in range(64)
    )


def test_fingerprint_is_sum_of_paragraph_vectors(spark):
    texts = [*EDGE_CASE_TEXTS, "a\na", "\n".join(map(str, range(20_000)))]
    duplicated = make_documents_df(spark, texts * 2, [*range(len(texts))] * 2)
    result = with_fingerprints(with_conflicting_columns(duplicated, "fingerprint"))
    assert collect_rows(result, "doc_id", "fingerprint") == sorted(
        [*enumerate(map(plain_fingerprint, texts))] * 2
    )
    assert (
        not uses_python(result)
        and with_fingerprints(make_documents_df(spark, [])).isEmpty()
    )


def test_edits_update_fingerprint_incrementally(spark):
    stored = F.lit(plain_fingerprint("one\ntwo\nthree\ntwo"))
    edited = insert_paragraphs(
        delete_paragraphs(stored, F.lit("two\none")), F.lit("four")
    )
    edited_null = insert_paragraphs(F.lit(None).cast("string"), F.lit("four"))
    assert tuple(spark.range(1).select(edited, edited_null).first()) == (
        plain_fingerprint("four\nthree\n\ntwo"),
        None,
    )


def compute_similarities(spark, pairs):
    rows = [(i, *map(plain_fingerprint, pair)) for i, pair in enumerate(pairs)]
    pairs_df = make_df(spark, "pair int, first string, second string", *rows)
    return np.array(
        [
            value
            for _, value in collect_rows(
                pairs_df.select(
                    "pair", fingerprint_similarity(F.col("first"), F.col("second"))
                )
            )
        ]
    )


def test_similarity_is_exact_for_equal_and_empty_texts(spark):
    assert list(
        compute_similarities(spark, [("a\nb", "b\na"), ("", None), ("", "a")])
    ) == [1.0, 1.0, 0.0]


@pytest.mark.parametrize("shared", [0, 10, 18])
def test_similarity_estimates_paragraph_overlap_within_error_bound(spark, shared):
    def make_text(start):
        return "\n".join(map(str, range(start, start + 20)))

    errors = (
        compute_similarities(
            spark,
            [(make_text(i), make_text(i + 20 - shared)) for i in range(0, 8000, 40)],
        )
        - shared / 20
    )
    assert abs(np.median(errors)) < 0.03 and np.sqrt(np.mean(errors**2)) <= 1 / 8


def test_group_fingerprint_is_independent_of_document_boundaries(spark):
    texts = ["a\nb", "c", "c", None, "c\nb\nc", "a", "a\nb\nc", ""]
    documents = with_fingerprints(
        make_documents_df(spark, texts, [1, 1, 1, 1, 2, 2, 3, None])
    )
    combined_texts = ["a\nb\nc\nc", "a\nb\nc", "", "\n".join(filter(None, texts))]
    repeated_fp, distinct_fp, empty_fp, corpus_fp = (
        spark.range(1)
        .select(*(fingerprint(F.lit(text)) for text in combined_texts))
        .first()
    )

    groups = combine_fingerprints(
        documents.withColumnRenamed("doc_id", "lanes"), "lanes"
    )
    assert collect_rows(groups) == [
        (1, repeated_fp),
        (2, repeated_fp),
        (3, distinct_fp),
        (None, empty_fp),
    ] and not uses_python(groups)
    assert collect_rows(combine_fingerprints(groups)) == [(corpus_fp,)]
    assert collect_rows(combine_fingerprints(documents.limit(0))) == [(empty_fp,)]


def test_combine_fingerprints_wraps_on_overflow_and_skips_nulls(spark):
    fingerprints = make_documents_df(
        spark, ["7fffffff" * 64] * 3 + [None]
    ).withColumnRenamed("text", "fingerprint")
    assert collect_rows(combine_fingerprints(fingerprints)) == [("7ffffffd" * 64,)]
