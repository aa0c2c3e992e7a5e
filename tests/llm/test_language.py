"""Language identification tests using synthetic languages, each generated from its own small alphabet."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tests.support.fixtures import sample_dir
from tests.support.rows import make_df
from tripmart.llm.language import (
    decode,
    design_codewords,
    fit_language_model,
    identify_languages,
    least_distance,
)
from tripmart.llm.queries import document_languages

ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzäöüβγδ"[3 * i : 3 * i + 8] for i in range(9)
}


def labelled(spark, *rows):
    return make_df(spark, "lang string, text string", *rows)


def examples(seed, count, languages=ALPHABETS):
    rng = random.Random(seed)
    return [
        (lang, random_text(rng, 25, ALPHABETS[lang]))
        for lang in languages
        for _ in range(count)
    ]


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decode_corrects_bit_errors(languages):
    codewords = design_codewords(languages)
    correctable = (least_distance(codewords) - 1) // 2
    flips = (
        np.random.default_rng(1).random(codewords.shape).argsort(axis=1) < correctable
    )
    scores = decode(
        np.where(flips, -codewords, codewords),
        codewords,
        np.full(codewords.shape, 1 / codewords.shape[1]),
    )
    assert correctable >= 1 and list(scores.argmax(axis=1)) == list(range(languages))


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[2.0, -2.0, -2.0]])
    uniform = np.full((2, 3), 1 / 3)
    skewed = np.array([[0.8, 0.1, 0.1]] * 2)
    predictions = [
        decode(margins, codewords, reliability).argmax()
        for reliability in (uniform, skewed)
    ]
    assert predictions == [1, 0]


def test_classifies_held_out_documents_using_full_text(spark):
    model = fit_language_model(
        labelled(
            spark, *examples(1, 30), (None, "aaa"), ("l0", None), ("digits", "123")
        )
    )
    rng = random.Random(2)
    mixed_text = f"{random_text(rng, 20_000, ALPHABETS['l0'])} {random_text(rng, 90_000, ALPHABETS['l5']).upper()}"
    predictions = identify_languages(
        labelled(spark, *examples(3, 20), ("l5", mixed_text)), model
    )
    assert (
        model.languages == tuple(ALPHABETS)
        and predictions.filter("lang <> lang_pred OR ambiguous").isEmpty()
    )


def test_handles_mixed_unknown_and_edge_case_texts(spark):
    rows = examples(4, 30, ["l0", "l4"])
    model = fit_language_model(labelled(spark, *rows))
    texts = [
        " ".join(text for _, text in rows),
        "日本語",
        None,
        "",
        "12 + ½ = ?",
        rows[0][1],
        rows[0][1],
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, texts, [0, 1, 2, 3, 4, None, None]), "score", "lang"
    )
    result = collect_rows(
        identify_languages(documents, model),
        "doc_id",
        "ambiguous",
        "lang_pred",
        "score",
    )
    assert [row[1] for row in result] == [True, True, *[False] * 5]
    assert [row[2:] for row in result[2:]] == [("und", 0.0)] * 3 + [
        ("l0", pytest.approx(1, abs=0.1))
    ] * 2


def test_bounded_sample_ignores_row_order_and_duplicates(spark):
    rows = examples(5, 12, ["l0", "l1"])
    models = [
        fit_language_model(labelled(spark, *train_rows), 8)
        for train_rows in (rows, rows[::-1] + rows[:2])
    ]
    assert np.array_equal(models[0].weights, models[1].weights)


@pytest.mark.parametrize("flood", ["mno pqr", "12345", None])
def test_heavily_duplicated_text_does_not_affect_training(spark, flood):
    rows = [*examples(6, 5, ["l0", "l4"]), ("l4", flood)]
    baseline, with_duplicates = (
        fit_language_model(labelled(spark, *rows, *rows[-1:] * copies), 8)
        for copies in (0, 20_000)
    )
    assert with_duplicates.languages == ("l0", "l4") and np.array_equal(
        with_duplicates.weights, baseline.weights
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("l0", "abc")], ("l0", 1.0))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(labelled(spark, *rows))
    result = identify_languages(make_documents_df(spark, ["xyz"]), model)
    assert collect_rows(result, "lang_pred", "score", "runner_up", "ambiguous") == [
        (*expected, None, False)
    ]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(scale="sf0.01")}
    held_out = collect_rows(
        document_languages(spark, sample_dir("sf0.01")).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert [doc_id for doc_id, _ in held_out] == sorted(
        key for key in labels if zlib.crc32(b"%d" % key) % 4 == 2
    )
    assert np.mean([labels[doc_id] == lang for doc_id, lang in held_out]) >= 0.98
