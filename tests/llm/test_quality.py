"""Test ordinal regression against a known model and on held-out texts. Toxic words and junk texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows
from tillhouse.llm import recipe
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.linear import SparseFeatures
from tillhouse.llm.quality import QualityModel, grade

TOXIC_WORDS = ("Blorfhead!", "snargle,", "GRUMPLE")


def generate_rated_text(rng, rating):
    words = generate_text(rng, rng.randint(20, 300)).split()
    if rating == 0:
        return rng.choice(
            [" | ".join(words), " ".join(words[:3] * 40), "!! ".join(words).upper()]
        )
    if rating == 1:
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def generate_rated_docs(seed, count):
    rng = random.Random(seed)
    ratings = rng.choices([0, 1, 2], [1, 1, 4], k=count)
    return (
        list(enumerate(generate_rated_text(rng, rating) for rating in ratings)),
        ratings,
    )


def fit(spark, rows, ratings, **fit_options):
    ratings = spark.createDataFrame(ratings, "doc_id long, grade int")
    return QualityModel.fit(documents(spark, rows), ratings, **fit_options)


@pytest.fixture(scope="module")
def model(spark):
    rows, ratings = generate_rated_docs(1, 700)
    dirty_ratings = [(None, 2), (3, None), (9000, 0), (0, 2), (800, 0)]
    return fit(
        spark,
        [*rows, rows[0], (800, None), (None, "x")],
        [*enumerate(ratings), *dirty_ratings],
        max_rows=600,
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    present = rng.random((30_000, 12)) < 0.3
    weights = np.array([2, -1.5, 1, *[0] * 9])
    thresholds = np.array([-1, 0.5, 2])
    labels = np.searchsorted(
        thresholds, present @ weights + rng.logistic(size=len(present))
    )
    features = SparseFeatures(
        Ragged.of_lengths(np.nonzero(present)[1], present.sum(axis=1)),
        np.ones(present.sum()),
    )
    fitted = QualityModel.from_features(features, np.array([1, 2, 3, 5])[labels])
    assert fitted.grades.tolist() == [1, 2, 3, 5]
    assert np.bincount(fitted.columns, fitted.weights, 12) == pytest.approx(
        weights, abs=0.08
    )
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.08)


def test_predicts_grades_for_held_out_texts(spark, model):
    rows, ratings = generate_rated_docs(2, 400)
    strict = (
        grade(documents(spark, rows), model, min_grade=2).toArrow().sort_by("doc_id")
    )
    assert np.mean(np.round(strict["expected_grade"].to_numpy()) == ratings) > 0.97
    assert np.mean(strict["kept"].to_numpy() == (np.array(ratings) == 2)) > 0.99

    lenient = (
        grade(documents(spark, rows), model, min_grade=1).toArrow().sort_by("doc_id")
    )
    probs = (
        lenient["tail_probability"].to_numpy(),
        strict["tail_probability"].to_numpy(),
    )
    assert np.all(probs[0] >= probs[1]) and sum(probs) == pytest.approx(
        strict["expected_grade"].to_numpy()
    )


def test_recipe_drops_toxic_and_junk_and_keeps_clean_held_out_texts(spark, data_root):
    docs, labels = (
        recipe.table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    ratings = recipe.ratings(labels)
    fitted = QualityModel.fit(docs, ratings.where("doc_id % 4 > 0"))
    predictions = (
        grade(docs.where("doc_id % 4 = 0"), fitted, recipe.CLEAN)
        .join(ratings, "doc_id")
        .toPandas()
    )
    keep_rates = predictions.groupby("grade").kept.mean()
    assert (
        keep_rates[recipe.TOXIC] < 0.05
        and keep_rates[recipe.JUNK] < 0.05
        and keep_rates[recipe.CLEAN] > 0.99
    )


def test_probabilities_reflect_class_distribution_before_sampling(spark):
    rows = [(doc_id, "all alike") for doc_id in range(1000)]
    model = fit(
        spark,
        rows,
        [(doc_id, int(doc_id < 900)) for doc_id in range(1000)],
        max_rows=100,
    )
    assert grade(
        documents(spark, rows[:1]), model, min_grade=1
    ).first().tail_probability == pytest.approx(0.9)


def test_scores_edge_case_rows_independently_and_long_texts_without_truncation(
    spark, model
):
    rng = random.Random(3)
    clean = generate_text(rng, 100)
    long = generate_text(rng, 100_000)
    rows = [
        (1, clean),
        (1, clean),
        (None, clean),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, long),
        (6, f"{long} snargle"),
    ]
    predictions = grade(documents(spark, rows), model, min_grade=2).collect()
    assert [row.kept for row in predictions[:6]] == [True] * 3 + [False] * 3
    assert (
        predictions[0][1:] == predictions[1][1:] == predictions[2][1:]
        and predictions[3][1:] == predictions[4][1:]
    )
    assert predictions[7].score < predictions[6].score - 2


@pytest.mark.parametrize(
    "ratings, prediction", [([], (None, None, True)), ([(1, 0)], (0.0, 0.0, False))]
)
def test_model_handles_zero_or_one_class(spark, ratings, prediction):
    model = fit(spark, [(1, "text")], ratings)
    assert_rows(
        grade(documents(spark, [(2, "other")]), model, min_grade=2),
        [(2, 0.0, *prediction)],
    )
    assert grade(documents(spark, []), model, min_grade=2).isEmpty()
