"""Text quality grading using ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one weight per hashed feature, so each text gets a single score. Ordered thresholds
map the score to grades: P(grade >= k) = sigmoid(score - threshold of k).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline_outer,
    lit,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, ragged_ranges
from tillhouse.llm.frames import sample_per_label, select_docs_with_id, map_texts, text
from tillhouse.llm.hashing import (
    GOLDEN,
    in_range,
    is_space,
    lower_case,
    mix,
    word_hashes,
)
from tillhouse.llm.linear import SparseFeatures, minimize, sigmoid, collect_training_set

PREDICTION_SCHEMA = (
    "struct<score: double, expected_grade: double, tail_probability: double>"
)

HASH_BITS = 22

# Number of bins for ratios in [0, 1]. Each bin a text reaches is a feature (thermometer encoding).
STEPS = 16

# With n features, a log-likelihood ratio of up to NOISE_THRESHOLD * log(n) is treated as noise.
NOISE_THRESHOLD = 0.6

MIN_DOC_FREQUENCY = 2
L2_PENALTY = 0.1
REFITS = 2
PRUNING_THRESHOLD = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with `weights` for the hashed features in `columns` and `thresholds` between adjacent `grades`.

    `priors` holds each grade's inverse sampling rate, used to correct the predicted probabilities.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    priors: np.ndarray | float = 1.0

    @classmethod
    def fit(
        cls, docs: DataFrame, ratings: DataFrame, max_rows: int = 16_000
    ) -> QualityModel:
        """Train on the full text of at most `max_rows` rated documents, with an equal quota per grade.

        `ratings` has `doc_id` and a numeric `grade` (higher is better). Null grades and ratings of
        unknown documents are ignored. A document with multiple ratings gets the lowest grade, and
        documents with the same id are deduplicated by taking the maximum text.
        """
        grades = (
            ratings.dropna(subset=["doc_id", "grade"])
            .groupBy("doc_id")
            .agg(F.min("grade").alias("label"))
        )
        rated = grades.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample_key = xxhash64(col("doc_id").cast("long"))
        sampled_labels = sample_per_label(rated.withColumn("lot", sample_key), max_rows)
        sample = (
            select_docs_with_id(docs)
            .withColumn("lot", sample_key)
            .join(broadcast(sampled_labels), "lot")
            .groupBy("lot", "label")
        )
        model = cls.from_features(
            *collect_training_set(
                sample.agg(F.max("text").alias("text")), text_features
            )
        )
        sampling_factors = (
            sampled_labels.groupBy("label").agg(F.max("count") / count("*")).collect()
        )
        return replace(
            model, priors=np.array([factor for _, factor in sorted(sampling_factors)])
        )

    @classmethod
    def from_features(
        cls, features: SparseFeatures, labels: np.ndarray
    ) -> QualityModel:
        """Fit the model by penalised maximum likelihood.

        Only a few of the thousands of words are predictive, so the penalty is adaptive: it is lower for
        relevant features and, on each refit, for those with larger previous weights. Most weights shrink to zero.
        """
        grades, classes = np.unique(labels.astype(float), return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(0))
        doc_freqs = np.bincount(features.columns.values)
        features = features.only(doc_freqs >= MIN_DOC_FREQUENCY)
        columns = np.flatnonzero(doc_freqs >= MIN_DOC_FREQUENCY)
        weights = _score_feature_relevance(features, doc_freqs[columns], classes)
        for _ in range(REFITS):
            is_active = np.abs(weights) > PRUNING_THRESHOLD
            features = features.only(is_active)
            columns = columns[is_active]
            weights, thresholds = _fit_ordinal(
                features, np.sqrt(np.abs(weights[is_active])), classes
            )
        return cls(grades, thresholds, columns, weights)

    def prediction(self, spark: SparkSession, min_grade: float) -> Column:
        """Return a struct of `score`, `expected_grade` and `tail_probability`, computed from the full `text` only.

        `tail_probability` is P(grade >= `min_grade`). Null text is treated as empty. A model trained on a
        single grade always predicts that grade. A model with no grades returns a score of 0 and nulls.
        """
        if not len(self.grades):
            return struct(lit(0.0), lit(None), lit(None)).cast(PREDICTION_SCHEMA)
        dense_weights = np.zeros(1 << HASH_BITS, np.float32)
        dense_weights[self.columns] = self.weights
        broadcast_weights = spark.sparkContext.broadcast(dense_weights)

        def classify(texts: Ragged) -> pa.Array:
            scores = text_features(texts).dot(broadcast_weights.value).astype(float)
            probs = (
                -np.diff(sigmoid(scores[:, None] - [-np.inf, *self.thresholds, np.inf]))
                * self.priors
            )
            probs /= probs.sum(axis=1, keepdims=True)
            fields = [
                scores,
                probs @ self.grades,
                np.minimum(probs @ (self.grades >= min_grade), 1),
            ]
            return pa.StructArray.from_arrays(
                fields, ["score", "expected_grade", "tail_probability"]
            )

        return map_texts(classify, PREDICTION_SCHEMA)


def grade(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, prediction and `kept` flag: P(grade >= `min_grade`) >= `min_probability`.

    Rows are scored independently, so null or duplicate ids have no effect and identical texts score the same.
    Null or blank text is never kept. A model trained without ratings keeps all other rows. Other
    columns are ignored, and empty input returns an empty result.
    """
    scored = _add_quality_decision(
        docs.select("doc_id", "text"), model, min_grade, min_probability
    )
    return scored.select("row.doc_id", "*").drop("row")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `grade` would keep, with all their columns. Requires no shuffle."""
    return (
        _add_quality_decision(docs, model, min_grade, min_probability)
        .where("kept")
        .select("row.*")
    )


def text_features(texts: Ragged) -> SparseFeatures:
    """Extract binary hashed features for words, symbol runs, and binned length, repetition and byte class statistics."""
    lower = lower_case(texts)
    is_letter = in_range(lower.values, "a", "z") | (lower.values >= 0x80)
    is_digit = in_range(lower.values, "0", "9")
    is_symbol = ~(is_letter | is_digit | is_space(lower.values))
    words, symbol_runs = (
        word_hashes(lower, *texts.holding(mask).runs())
        for mask in (is_letter, is_symbol)
    )
    bigram_starts = ragged_ranges(words.starts, np.maximum(words.lengths - 1, 0))
    bigrams = bigram_starts.holding(
        words.values[bigram_starts.values] * GOLDEN
        + words.values[bigram_starts.values + 1]
    )

    def compute_byte_ratio(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), texts.offsets)
        ) / np.maximum(texts.lengths, 1)

    def compute_duplicate_ratio(hashes: Ragged) -> np.ndarray:
        n_distinct = SparseFeatures.counted(
            HASH_BITS, _truncate_hashes(hashes)
        ).columns.lengths
        return (hashes.lengths - n_distinct) / np.maximum(hashes.lengths, 1)

    rare_byte_masks = (
        in_range(texts.values, "A", "Z"),
        is_digit,
        is_symbol,
        texts.values == ord("\n"),
    )
    ratios = [
        *(np.sqrt(compute_byte_ratio(mask)) for mask in rare_byte_masks),
        compute_duplicate_ratio(words),
        compute_duplicate_ratio(bigrams),
        np.log2(1 + words.lengths) / STEPS,
        texts.lengths / (1 + words.lengths) / STEPS,
    ]
    bin_ranges = (
        ragged_ranges(i * STEPS, (np.minimum(ratio, 1) * STEPS).astype(int))
        for i, ratio in enumerate(ratios)
    )
    bin_hashes = (bins.holding(mix(bins.values)) for bins in bin_ranges)
    feature_counts = SparseFeatures.counted(
        HASH_BITS, *map(_truncate_hashes, (words, symbol_runs, *bin_hashes))
    )
    return SparseFeatures(feature_counts.columns, np.ones_like(feature_counts.values))


def _add_quality_decision(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float
) -> DataFrame:
    # Wrap the prediction in a generator so Spark doesn't evaluate it again for a downstream filter.
    prediction = inline_outer(array(model.prediction(docs.sparkSession, min_grade)))
    has_text = coalesce(text().rlike(r"\S"), lit(False))
    meets_threshold = coalesce(col("tail_probability") >= min_probability, lit(True))
    scored = docs.select(
        struct("*").alias("row"), has_text.alias("written"), prediction
    )
    return scored.withColumn("kept", col("written") & meets_threshold).drop("written")


def _truncate_hashes(hashes: Ragged) -> Ragged:
    return hashes.holding(hashes.values >> np.uint64(64 - HASH_BITS))


def _score_feature_relevance(
    features: SparseFeatures, texts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Score each feature's association with the grade, net of noise. `texts` holds the document frequencies."""
    log_likelihood_ratio = -NOISE_THRESHOLD * np.log(len(texts) + 1)
    for class_id, class_prior in enumerate(np.bincount(classes) / len(classes)):
        observed = features.pull_back(classes == class_id, len(texts))
        log_likelihood_ratio += observed * np.log(
            np.maximum(observed, 1) / (texts * class_prior)
        )
    return np.sqrt(np.maximum(log_likelihood_ratio, 0) / texts)


def _fit_ordinal(
    features: SparseFeatures, scales: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights, penalised relative to `scales`, and thresholds, parameterised by log gaps to keep them ordered."""
    n_features = len(scales)
    n_thresholds = classes.max()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.append(
            params[n_features], np.exp(np.clip(params[n_features + 1 :], -20, 20))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights, gaps = unpack(params)
        bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = features.dot(raw_weights * scales)
        above_upper = scores - bounds[classes + 1]
        below_lower = bounds[classes] - scores
        widths = np.diff(bounds)[classes]
        # The probability of falling between two thresholds factors into three terms whose logs don't underflow.
        loss = np.sum(
            np.logaddexp(0, above_upper)
            + np.logaddexp(0, below_lower)
            - np.log(-np.expm1(-widths))
        )
        width_term = np.exp(-widths) / -np.expm1(-widths)
        bound_grad = np.bincount(
            classes, sigmoid(below_lower) + width_term, n_thresholds + 2
        )
        bound_grad -= np.bincount(
            classes + 1, sigmoid(above_upper) + width_term, n_thresholds + 2
        )
        gap_grad = np.cumsum(bound_grad[-2:0:-1])[::-1] * np.append(1, gaps[1:])
        weight_grad = (
            features.pull_back(sigmoid(above_upper) - sigmoid(below_lower), n_features)
            * scales
            + L2_PENALTY * raw_weights
        )
        return loss + L2_PENALTY / 2 * (raw_weights @ raw_weights), np.concatenate(
            [weight_grad, gap_grad]
        )

    raw_weights, gaps = unpack(
        minimize(
            objective, np.zeros(n_features + n_thresholds), steps=150, tolerance=1e-5
        )
    )
    return raw_weights * scales, np.cumsum(gaps)
