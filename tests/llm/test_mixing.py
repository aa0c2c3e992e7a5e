import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, uses_python, with_conflicting_columns
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import make_df
from tripmart.llm import mixing
from tripmart.llm.mixing import (
    Tempered,
    calibrate_rates,
    explode_copies,
    keyword_topic,
    mix_documents,
    mixture_report,
    word_count,
)

TARGETS = {
    "source": {"a": 2, "b": 1, None: 1, "absent": 9},
    "lang": Tempered(0),
    "topic": {"x": 0.6, "y": 0.4},
}


def labelled(spark, *rows):
    return make_df(
        spark,
        "doc_id bigint, n_tokens bigint, source string, lang string, topic string",
        *rows,
    )


@pytest.fixture(scope="module")
def rows():
    rng, records = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choice(["a", "b", "b", "b", None])
        lang = rng.choice(["en", "en", "fr"] if source == "b" else ["en", "fr"])
        records.append(
            (
                doc_id,
                rng.randint(1, 99),
                source,
                lang,
                rng.choice("xy" if lang == "en" else "xyy"),
            )
        )
    return records


def test_rates_match_reference_raking(spark, rows):
    tokens = np.zeros((3, 2, 2))
    for _, count, source, lang, topic in rows:
        tokens[
            ["a", "b", None].index(source), int(lang == "fr"), int(topic == "y")
        ] += count
    fitted = tokens.copy()
    for axis, shares in [(0, [0.5, 0.25, 0.25]), (1, [0.5, 0.5]), (2, [0.6, 0.4])] * 50:
        marginals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= 0.2 * tokens.sum() * np.reshape(shares, marginals.shape) / marginals
    result = collect_rows(
        calibrate_rates(labelled(spark, *rows), TARGETS, token_share=0.2)
    )
    assert [row[-1] for row in result] == pytest.approx(
        (fitted / tokens).ravel().tolist(), rel=1e-3
    )


def test_sampled_tokens_match_target_marginals_with_upsampling(spark, rows):
    sampled_df = explode_copies(
        mix_documents(labelled(spark, *rows), TARGETS, token_share=1.0, max_copies=3)
    )
    sampled_pdf = sampled_df.toPandas().fillna("~")
    total_tokens = sum(row[1] for row in rows)
    for column, shares in [
        ("source", [0.5, 0.25, 0.25]),
        ("lang", [0.5, 0.5]),
        ("topic", [0.6, 0.4]),
    ]:
        assert list(
            sampled_pdf.groupby(column).n_tokens.sum() / total_tokens
        ) == pytest.approx(shares, abs=0.015)
    assert sampled_pdf.rate.max() == sampled_pdf["copy"].max() == 3 and not uses_python(
        sampled_df
    )


def test_infeasible_target_caps_sampling_rate_and_warns(
    spark, no_broadcast, monkeypatch, caplog
):
    monkeypatch.setattr(mixing, "MAX_CELLS_IN_ONE_TASK", 0)
    documents = labelled(
        spark, (1, 10, "scarce"), (2, 80, "ample"), (3, 10, "unwanted")
    )
    mixed = mix_documents(
        documents, {"source": {"scarce": 1, "ample": 1}}, token_share=0.8
    )
    assert (
        collect_values(mixed, "rate") == pytest.approx([0.0, 0.5, 1.0])
        and "by 75.0%" in caplog.text
    )


def test_report_compares_corpus_target_and_sampled_shares(spark):
    schema = "n_tokens bigint, copies int, source string, lang string"
    rows = [
        (10, 2, "a", "en"),
        (60, 1, "b", "fr"),
        (30, 0, None, "fr"),
        (None, 1, "c", "en"),
        (-4, 1, "c", "en"),
    ]
    targets = {"source": {"a": 1, "b": 3, "c": 5, "absent": 9}, "lang": Tempered(0.5)}
    report = mixture_report(make_df(spark, schema, *rows), targets)
    assert collect_rows(report) == [
        ("lang", "en", 10, 20, 0.1, pytest.approx(0.25), 0.25),
        ("lang", "fr", 90, 60, 0.9, pytest.approx(0.75), 0.75),
        ("source", "a", 10, 20, 0.1, 0.25, 0.25),
        ("source", "b", 60, 60, 0.6, 0.75, 0.75),
        ("source", "c", 0, 0, 0.0, 0.0, 0.0),
        ("source", None, 30, 0, 0.3, 0.0, 0.0),
    ]
    assert (
        not uses_python(report)
        and mixture_report(make_df(spark, schema), targets).isEmpty()
    )


def test_handles_edge_case_rows(spark):
    documents = labelled(spark, *[(7, 10, "a")] * 20, (None, None, None), (8, -5, "a"))
    mixed = mix_documents(
        with_conflicting_columns(documents, "cell", "rate", "copies"),
        {"source": Tempered(1)},
        0.5,
    )
    assert collect_rows(mixed, "cell", "rate") == [("theirs", 0.5)] * 22
    assert mixed.where("doc_id = 7").distinct().count() == 1
    assert mix_documents(labelled(spark), TARGETS, 0.5).isEmpty()


def test_word_count_and_topic_use_full_text(spark):
    texts = [
        None,
        " \n",
        "A THEOREM, an experiment, a license",
        "www.example.test licence",
        "x " * 100_000 + "a@b",
    ]
    result = make_documents_df(spark, texts).select(
        F.col("doc_id"), word_count(), keyword_topic()
    )
    expected = [
        (0, "general"),
        (0, "general"),
        (6, "science"),
        (2, "legal"),
        (100_001, "web"),
    ]
    assert [row[1:] for row in collect_rows(result)] == expected
