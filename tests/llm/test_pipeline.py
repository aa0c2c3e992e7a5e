"""Corpus pipeline tests using a synthetic corpus with one injected case per stage."""

import random
import sys

import pytest

import corpus_pipeline
from tests.llm.support import random_text, read_sample_rows, with_conflicting_columns
from tests.support.compare import collect_rows, collect_values
from tests.support.fixtures import sample_dir
from tests.support.rows import make_df
from tripmart.sources.scratch import materialize

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "ambiguous",
    "document",
    "copy",
    "spans",
    "kept",
    "topic",
    "n_tokens",
    "rate",
    "length",
)


def outputs(spark, docs):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, "")))
    return results


def test_each_stage_affects_only_its_injected_case(spark):
    rng = random.Random(1)
    alphabets = {"one": "abcdéfgh", "two": "mnopqrst"}
    clean_texts = {
        doc_id: random_text(rng, 150, alphabets["one" if doc_id % 2 else "two"])
        for doc_id in range(80)
    }
    passage, prefix, suffix = (random_text(rng, 51, alphabets["one"]) for _ in range(3))
    injected_texts = {
        100: None,
        101: "",
        102: "12 34",
        103: f"{random_text(rng, 900, alphabets['one'])} {random_text(rng, 1000, alphabets['two'])}",
        104: clean_texts[0],
        105: f"{clean_texts[1]} end",
        106: f"{prefix}<{passage}",
        107: f"{passage}>{suffix}",
        108: passage,
        None: random_text(rng, 30_000, alphabets["two"]),
    }
    rows = [
        (doc_id, text, "one" if doc_id % 2 else "two", f"s{doc_id % 3}", len(text))
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[5],
        *((doc_id, text, None, None, None) for doc_id, text in injected_texts.items()),
    ]
    docs = with_conflicting_columns(
        make_df(spark, COLUMNS, *rows), *CONFLICTING_COLUMNS
    )
    identified_df, deduplicated_df, trimmed_df, mixed_df, packed_df = outputs(
        spark, docs
    )

    assert collect_values(identified_df, "doc_id") == [
        *sorted([5, *clean_texts]),
        *range(104, 109),
        None,
    ]
    assert collect_values(deduplicated_df, "doc_id") == [
        *clean_texts,
        106,
        107,
        108,
        None,
    ]
    remaining_texts = {**clean_texts, 106: f"{prefix}<", 107: f">{suffix}"}
    expected = [
        *((doc_id, text, len(text)) for doc_id, text in remaining_texts.items()),
        (None, injected_texts[None], None),
    ]
    assert collect_rows(trimmed_df, "doc_id", "text", "n_chars") == expected
    assert set() < set(collect_rows(mixed_df)) < set(collect_rows(trimmed_df))
    assert collect_values(packed_df.filter("piece = 0"), "doc_id") == collect_values(
        mixed_df, "doc_id"
    )
    assert mixed_df.dtypes == docs.dtypes and set(
        collect_rows(mixed_df, *CONFLICTING_COLUMNS)
    ) == {("theirs",) * len(CONFLICTING_COLUMNS)}


def test_all_stages_handle_empty_corpus(spark):
    assert all(result.isEmpty() for result in outputs(spark, make_df(spark, COLUMNS)))


def test_cli_writes_sequences_matching_packing_plan(spark, tmp_path, monkeypatch):
    plan_df = corpus_pipeline.run(spark, sample_dir("sf0.001"))
    assert plan_df.filter("piece = 0").count() / len(
        read_sample_rows()
    ) == pytest.approx(0.45, abs=0.15)

    monkeypatch.setattr(
        sys,
        "argv",
        ["corpus_pipeline.py", sample_dir("sf0.001"), str(tmp_path / "sequences")],
    )
    monkeypatch.setattr(type(spark), "stop", lambda _: None)
    corpus_pipeline.main()
    written_df = spark.read.parquet(str(tmp_path / "sequences")).selectExpr(
        "sequence_id", "length(ids) DIV 4"
    )
    assert collect_rows(written_df) == collect_rows(
        plan_df.groupBy("sequence_id").sum("length")
    )
