"""Tests for language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import assert_rows
from tillhouse.llm.language import (
    LanguageModel,
    build_codebook,
    filter_by_language_confidence,
)


def generate_labelled_docs(rng, count):
    languages = rng.choices(list(SYLLABLES), [30, 5, 5, 1], k=count)
    return [
        (doc_id, generate_text(rng, rng.randint(5, 80), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


def collect_predictions(spark, model, rows):
    scored_rows = (
        documents(spark, rows)
        .select("doc_id", model.prediction(spark).alias("prediction"))
        .collect()
    )
    return [row.prediction for row in sorted(scored_rows, key=lambda row: row.doc_id)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "aa"), (1, "123", "digits"), (2, "unlabelled", None)]
    return LanguageModel.fit(
        documents(
            spark, [*generate_labelled_docs(random.Random(1), 900), *invalid_rows]
        ),
        max_rows=200,
    )


def test_classifies_held_out_texts_in_common_and_rare_languages(spark, model):
    rows = generate_labelled_docs(random.Random(2), 400)
    predictions = collect_predictions(
        spark, model, [(doc_id, text, "misleading") for doc_id, text, _ in rows]
    )
    assert model.languages == tuple(SYLLABLES)
    assert [prediction.lang_pred for prediction in predictions] == [
        lang for _, _, lang in rows
    ]
    assert all(
        0.75 < prediction.score <= 1 and not prediction.ambiguous
        for prediction in predictions
    )


def test_prediction_uses_full_text_and_is_independent_of_adjacent_rows(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_text(rng, 3000, 'aa')} {generate_text(rng, 150_000, 'bb')}"
    predictions = collect_predictions(
        spark, model, enumerate(["ka", long_text, "ka", "же", "KA"])
    )
    assert predictions[1].lang_pred == "bb"
    assert (
        predictions[0].score
        == pytest.approx(predictions[2].score)
        == pytest.approx(predictions[4].score)
    )


def test_letterless_texts_are_undetermined_and_unknown_scripts_ambiguous(spark, model):
    predictions = collect_predictions(
        spark, model, enumerate([None, "", " 12 + 3 ", "😀", "漢字漢字"])
    )
    assert predictions[:4] == [("und", 0.0, False)] * 4
    assert predictions[4].lang_pred in SYLLABLES and predictions[4].ambiguous


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_codebook_meets_min_hamming_distance_and_has_no_constant_bits(languages):
    codebook = build_codebook(languages)
    distances = (codebook[:, None] != codebook).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= codebook.shape[1] / 4 and np.all(
        np.abs(codebook.sum(axis=0)) < languages
    )


def test_decode_corrects_single_bit_errors_and_ignores_zero_weight_bits(model):
    num_bits = model.codewords.shape[1]
    for language, codeword in enumerate(model.codewords):
        assert set(
            model.decode(3 * codeword * (1 - 2 * np.eye(num_bits))).argmax(axis=1)
        ) == {language}

    scores = model.codewords[:1] * np.array([[-40, *[2] * (num_bits - 1)]])
    reweighted_model = replace(
        model, trust=np.tile([0, *[1 / (num_bits - 1)] * (num_bits - 1)], (4, 1))
    )
    assert (
        model.decode(scores).argmax() != 0
        and reweighted_model.decode(scores).argmax() == 0
    )


def test_filter_drops_rejected_rows_and_fills_missing_languages(spark, model):
    text = generate_text(random.Random(4), 30, "cc")
    docs = documents(
        spark,
        [
            (1, text),
            (1, text),
            (None, text, "aa"),
            (2, None, "aa"),
            (3, "42"),
            (4, "漢字漢字"),
        ],
    )
    filtered = filter_by_language_confidence(docs, model)
    assert filtered.columns == docs.columns
    assert_rows(
        filtered.select("doc_id", "lang", "score"),
        [(1, "cc", "mine"), (1, "cc", "mine"), (None, "aa", "mine")],
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0.0, False)), ([(1, "kalo", "aa")], ("aa", 1.0, False))],
)
def test_model_handles_zero_or_one_language(spark, rows, expected):
    model = LanguageModel.fit(documents(spark, rows))
    assert collect_predictions(spark, model, [(1, "schung")]) == [expected]
    assert filter_by_language_confidence(documents(spark, []), model).isEmpty()
