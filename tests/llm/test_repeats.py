import os
import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    passages_by_brute_force,
    random_text,
    repeats_by_brute_force,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows, collect_values
from tests.support.fixtures import sample_dir
from tripmart.llm import repeats
from tripmart.llm.corpus import document_key
from tripmart.llm.queries import repeated_bytes
from tripmart.llm.repeats import remove_repeated_passages, remove_repeats
from tripmart.llm.suffix_sort import suffix_array
from tripmart.session import session_settings


def assert_repeats_match_reference(spark, texts, length, ids=None, **options):
    result_rows = remove_repeats(
        make_documents_df(spark, texts, ids), length, **options
    ).collect()
    actual = [
        (row.text or "", [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result_rows
    ]
    expected = [
        (text or "", *result)
        for text, result in zip(texts, repeats_by_brute_force(texts, length))
    ]
    assert sorted(actual) == sorted(expected)


def assert_passages_match_reference(spark, texts, length, ids=None, **options):
    result_rows = remove_repeated_passages(
        make_documents_df(spark, texts, ids), length, **options
    ).collect()
    actual = [
        (row.text or "", [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result_rows
    ]
    expected = [
        (text or "", *result)
        for text, result in zip(texts, passages_by_brute_force(texts, length))
    ]
    assert sorted(actual) == sorted(expected)


def digest(size, spans, retained_bytes):
    return size - len(retained_bytes), len(spans), sha256(retained_bytes).hexdigest()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"ab" * 9, b"a" * 17]), max_size=25
    ).map(b"".join)
)
def test_suffix_array_returns_sorted_order_and_lcp_array(text):
    suffixes = [text[offset:] for offset in range(len(text))] * 2
    order, lcp = suffix_array(suffixes)
    sorted_suffixes = [suffixes[index] for index in order]
    assert sorted(order) == list(range(len(suffixes))) and sorted_suffixes == sorted(
        suffixes
    )
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]


def test_remove_repeats_matches_hand_computed_result(spark):
    texts = ["xxABCDEyy", "zABCDE", "ABCD", "aaaaaa", "bbbbb", "123", "45", "12345"]
    actual = [
        retained_bytes
        for _, retained_bytes in collect_rows(
            remove_repeats(make_documents_df(spark, texts), 5), "doc_id", "kept"
        )
    ]
    assert actual == [b"xxyy", b"z", b"ABCD", b"", b"bbbbb", b"123", b"45", b"12345"]


@pytest.mark.parametrize(
    ("length", "letters"), [(1, "abcdefghé"), (13, "ab"), (40, "aaaaaaaaé")]
)
def test_repeats_match_brute_force_on_repetitive_random_text(
    spark, monkeypatch, length, letters
):
    monkeypatch.setattr(repeats, "WINDOWS_PER_STEP", 50)
    rng = random.Random(length)
    texts = ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(40)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_repeats_match_reference(spark, [*texts, "z"], length)


def test_repeats_match_brute_force_when_skewed_groups_are_split(spark, no_broadcast):
    rng = random.Random(2)
    passage = random_text(rng, 30)
    duplicate_text = random_text(rng, 40)
    texts = [
        f"{random_text(rng, 12, 'ab')}{passage[rng.randrange(90) :]}{random_text(rng, 12, 'ab')}"
        for _ in range(60)
    ]
    assert_repeats_match_reference(
        spark, texts + [duplicate_text] * 40, 64, group_rows=8
    )


def test_remove_repeats_handles_edge_case_rows(spark):
    rng = random.Random(3)
    duplicate_text, unique_text, passage = (random_text(rng, 100) for _ in range(3))
    long_text = (
        f"{random_text(rng, 30_000)}{passage[:400]}#{passage[100:499]}#{'ab' * 40_000}"
    )
    texts = [
        None,
        "",
        duplicate_text,
        duplicate_text,
        unique_text,
        passage,
        long_text,
        "a" * 400,
        "b" * 401,
    ]
    assert_repeats_match_reference(
        spark, texts, 400, ids=[1, None, 2, 2, 2, None, None, 3, 4]
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    documents = make_documents_df(spark, ["1éshared partä2", "3ũshared partö4"])
    assert collect_values(
        remove_repeats(documents, 8, whole_characters=True), "kept"
    ) == [b"12", b"34"]


def test_remove_repeats_preserves_extra_columns_and_handles_empty_input(spark):
    documents = with_conflicting_columns(
        make_documents_df(spark, ["abcabc"]),
        "document",
        "found",
        "content",
        "kept",
        "key",
    )
    result_df = remove_repeats(documents, 3)
    assert collect_rows(result_df, "document", "found", "content", "key", "kept") == [
        (*["theirs"] * 4, b"")
    ]
    assert remove_repeats(documents.limit(0)).isEmpty()


def test_report_matches_brute_force_on_sample_corpus(spark):
    rows = read_sample_rows()
    texts = [row["text"] for row in rows]
    expected = [
        (
            row["doc_id"],
            size := len(row["text"].encode()),
            *digest(size, *byte_result),
            *digest(size, *passage_result),
        )
        for row, byte_result, passage_result in zip(
            rows, repeats_by_brute_force(texts, 400), passages_by_brute_force(texts, 51)
        )
    ]
    assert collect_rows(repeated_bytes(spark, sample_dir("sf0.001"))) == sorted(
        expected
    )


def test_report_includes_51_word_passage_under_400_bytes(spark, tmp_path):
    rng = random.Random(4)
    at_threshold = random_text(rng, 51)
    below_threshold = random_text(rng, 50)
    texts = [
        f"1 {at_threshold} 2",
        f"3 {at_threshold} 4",
        f"5 {below_threshold} 6",
        f"7 {below_threshold} 8",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_rows(
        repeated_bytes(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_passage_bytes",
        "n_passages",
    )
    assert report == [
        (0, 0, len(at_threshold), 1),
        (1, 0, len(at_threshold), 1),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]


def test_shuffled_segments_are_independent_of_input_row_order(spark):
    def collect_shuffled_rows(ids):
        # The optimizer estimates the range as large, so the join streams the texts in the order of `ids`.
        range_df = spark.range(0, 100_000, 1, 1).filter(F.col("id") < len(ids))
        documents = range_df.select(
            F.lit(ids)[F.col("id")].alias("doc_id"),
            F.lit("the same text").alias("text"),
        )
        texts = documents.select(
            document_key().alias("document"),
            F.col("text").cast("binary").alias("content"),
        )
        segments = texts.selectExpr(
            "document",
            "1L AS key",
            "0 AS start",
            "2 AS anchor",
            "8 AS end",
            "3L AS sharers",
        )
        return set(repeats._attach_segment_contents(segments, texts).collect())

    assert (
        collect_shuffled_rows([1, 2, 3])
        == collect_shuffled_rows([3, 1, 2])
        == collect_shuffled_rows([2, 3, 1])
    )


def test_passages_match_whole_words_regardless_of_whitespace(spark):
    texts = [
        "1 one twö three 2",
        "3\tone  twö\r\nthree\n",
        "done twö threes",
        "One twö three",
        "one twö",
        "a a a a",
    ]
    actual = [
        retained_bytes
        for _, retained_bytes in collect_rows(
            remove_repeated_passages(make_documents_df(spark, texts), 3),
            "doc_id",
            "kept",
        )
    ]
    assert actual == [b"1  2", b"3\t\n", *(text.encode() for text in texts[2:5]), b""]


@pytest.mark.parametrize(("length", "vocabulary"), [(1, 3000), (5, 6), (14, 2)])
def test_passages_match_brute_force_on_repetitive_random_text(
    spark, monkeypatch, length, vocabulary
):
    monkeypatch.setattr(repeats, "WINDOWS_PER_STEP", 250)
    rng = random.Random(length)
    texts = [
        " ".join(f"é{rng.randrange(vocabulary)}" for _ in range(rng.randrange(90)))
        for _ in range(40)
    ]
    assert_passages_match_reference(spark, texts + EDGE_CASE_TEXTS, length)


@pytest.mark.parametrize("length", [1, 2, 8, 51])
def test_passage_windows_are_word_aligned_and_searched_exactly_once(
    monkeypatch, spark, length
):
    monkeypatch.setattr(repeats, "WINDOWS_PER_STEP", 30)
    captured_segments = []
    monkeypatch.setattr(
        repeats,
        "_with_shared_key",
        lambda segments: captured_segments.extend(segments.collect()),
    )
    remove_repeated_passages(
        make_documents_df(spark, [" ".join(map(str, range(200)))]), length
    )
    starts = [
        offset
        for row in captured_segments
        for offset in range(row.start, row.end - 8 * length + 1, 8)
    ]
    assert sorted(starts) == [8 * word_index for word_index in range(200 - length + 1)]
    assert all(row.anchor % 8 == 0 for row in captured_segments)


def test_passages_match_brute_force_with_skew_and_edge_case_rows(spark, no_broadcast):
    rng = random.Random(5)
    passage = random_text(rng, 70)
    duplicate_text = random_text(rng, 60)
    texts = [
        f"{random_text(rng, 3, 'ab')}{passage[rng.randrange(180) :]}{random_text(rng, 3, 'ab')}"
        for _ in range(60)
    ]
    texts += [duplicate_text] * 20 + [
        None,
        "",
        " " * 500,
        " " * 500,
        *[" ".join("x" * 51)] * 2,
        "y " * 51,
        "z " * 20_000,
    ]
    assert_passages_match_reference(spark, texts, 51, ids=[None, 1] * 44, group_rows=8)


def test_report_has_one_row_per_document_with_null_or_duplicate_ids(spark, tmp_path):
    passage = " ".join("x" * 51)
    documents = make_documents_df(
        spark, [passage, passage, "other", None, None], [1, 1, 1, None, None]
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_rows(
        repeated_bytes(spark, str(tmp_path)), "doc_id", "n_bytes", "n_passage_bytes"
    )
    assert report == [
        (1, 5, 0),
        (1, 101, 101),
        (1, 101, 101),
        (None, 0, 0),
        (None, 0, 0),
    ]
