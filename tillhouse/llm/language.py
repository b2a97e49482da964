"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a binary codeword, and each bit is predicted by a logistic classifier over
hashed byte n-grams. Loss-weighted decoding selects the language whose codeword has the lowest loss,
weighting each bit by its training accuracy on that language (Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline_outer,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, overlapping
from tillhouse.llm.frames import sample_per_label, map_texts, text
from tillhouse.llm.linear import SparseFeatures, minimize, sigmoid, collect_training_set

UNDETERMINED = "und"
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, ambiguous: boolean>"

NGRAM_ORDERS = (1, 2, 3)
HASH_BITS = 17
# Knuth's multiplier for 32-bit multiplicative hashing.
HASH_MULTIPLIER = np.uint32(2654435761)

# Lowercase ASCII letters and replace all other ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    ord(chr(byte).lower() if chr(byte).isalpha() else " ") for byte in range(128)
) + bytes(range(128, 256))

L2_PENALTY = 1e-4
MIN_MARGIN = 0.3
MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """Holds a +1/-1 codeword and decoding weights (`trust`) per language, and classifier `weights` and a bias per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_rows: int = 4000) -> LanguageModel:
        """Train on the `text` and `lang` columns, skipping rows with a null language or no letters.

        Training uses at most `max_rows` distinct, untruncated texts. The sample is stratified with an
        equal share per language so that rare languages are represented.
        """
        return cls.from_features(
            *collect_training_set(_sample_per_language(docs, max_rows), ngram_features)
        )

    @classmethod
    def from_features(
        cls, features: SparseFeatures, labels: np.ndarray
    ) -> LanguageModel:
        """Fit one classifier per bit, using balanced class weights so that every language contributes equally."""
        languages, classes = np.unique(labels, return_inverse=True)
        codewords = build_codebook(len(languages))
        feature_mask = (
            np.bincount(features.columns.values, minlength=1 << HASH_BITS) > 0
        )
        features = features.only(feature_mask)
        num_features = feature_mask.sum()
        sample_weights = 1 / (np.bincount(classes)[classes] * len(languages))

        num_bits = codewords.shape[1]
        weights = np.zeros((num_bits, len(feature_mask)), np.float32)
        biases = np.zeros(num_bits)
        accuracy = np.zeros(codewords.shape)
        for bit, targets in enumerate(codewords[classes].T):
            weights[bit, feature_mask], biases[bit] = _fit_binary_classifier(
                features, num_features, targets, sample_weights
            )
            is_correct = (
                targets * (features.dot(weights[bit, feature_mask]) + biases[bit]) > 0
            )
            accuracy[:, bit] = (np.bincount(classes, is_correct) + 1) / (
                np.bincount(classes) + 2
            )
        return cls(
            tuple(languages),
            codewords,
            accuracy / accuracy.sum(axis=1, keepdims=True),
            weights,
            biases,
        )

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Convert per-bit scores to language probabilities with a softmax over the negative weighted logistic loss."""
        losses = sum(
            np.logaddexp(0, -sign * scores) @ (self.trust * (self.codewords == sign)).T
            for sign in (-1, 1)
        )
        likelihoods = np.exp(
            (losses.min(axis=1, keepdims=True) - losses) * self.codewords.shape[1]
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def prediction(self, spark: SparkSession, min_margin: float = MIN_MARGIN) -> Column:
        """Return a struct column of `lang_pred`, `score` (0 to 1) and `ambiguous`, based only on the full `text`.

        A text is ambiguous if the top two probabilities differ by less than `min_margin`. Ties are
        broken by language name. Null texts and texts without letters are labelled `und` with score
        0, as are all texts if the training set was empty.
        """
        undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(False)).cast(
            PREDICTION_SCHEMA
        )
        if not self.languages:
            return undetermined
        broadcast_model = spark.sparkContext.broadcast(self)
        prediction_col = map_texts(
            lambda texts: broadcast_model.value.classify(texts, min_margin),
            PREDICTION_SCHEMA,
        )
        return when(_has_letter(), prediction_col).otherwise(undetermined)

    def classify(self, texts: Ragged, min_margin: float) -> pa.Array:
        """Predict the language of each text in a batch. Runs on the executors."""
        features = ngram_features(texts)
        scores = np.array([features.dot(weights) for weights in self.weights]).reshape(
            -1, len(texts)
        )
        probabilities = self.decode(scores.T + self.biases)
        second_best, best = np.sort(np.pad(probabilities, ((0, 0), (1, 0))))[:, -2:].T
        fields = [
            pa.array(self.languages).take(probabilities.argmax(axis=1)),
            best,
            best - second_best < min_margin,
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "ambiguous"])


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows with no letters or an ambiguous prediction, and fill null `lang` values from the prediction.

    Rows are classified independently, regardless of id. A model trained on no data marks nothing as
    ambiguous. All input columns are preserved, and `lang` is added if it is missing.
    """
    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", lit(None).cast("string"))
    # Wrap the prediction in a generator so that Spark does not evaluate it again for the filter.
    prediction = inline_outer(array(model.prediction(docs.sparkSession, min_margin)))
    confident_df = (
        docs.where(_has_letter())
        .select(struct("*").alias("row"), prediction)
        .where("NOT ambiguous")
    )
    lang = coalesce("row.lang", nullif("lang_pred", lit(UNDETERMINED)))
    return confident_df.select(col("row").withField("lang", lang).alias("row")).select(
        "row.*"
    )


def build_codebook(num_languages: int) -> np.ndarray:
    """Build +1/-1 codewords: an exhaustive code for few languages, otherwise the best-separated of 100 random codes."""
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2**num_languages // 2)
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_signs = np.arange(num_languages) % 2 * 2 - 1
    num_bits = math.ceil(10 * math.log2(num_languages))
    candidates = (
        rng.permuted(np.tile(balanced_signs, (num_bits, 1)), axis=1).T
        for _ in range(100)
    )
    return min(
        candidates,
        key=lambda code: np.max(code @ code.T - 2 * num_bits * np.eye(num_languages)),
    )


def ngram_features(texts: Ragged) -> SparseFeatures:
    """Return the square root of the relative frequency of each hashed byte n-gram in each text."""
    normalized = np.frombuffer(
        texts.values.tobytes().translate(NORMALIZATION_TABLE), np.uint8
    )
    ngrams = overlapping(normalized, "<u4").copy()
    for remaining in range(1, max(NGRAM_ORDERS)):
        # Mask the trailing n-grams of each text so they do not include bytes from the next text.
        ngrams[texts.offsets[1:][texts.lengths >= remaining] - remaining] &= np.uint32(
            256**remaining - 1
        )
    hashes = (
        (ngrams & np.uint32(256**order - 1)) * HASH_MULTIPLIER
        >> np.uint32(32 - HASH_BITS)
        for order in NGRAM_ORDERS
    )
    counts = SparseFeatures.counted(HASH_BITS, *map(texts.holding, hashes))
    totals = counts.columns.spread(
        (len(NGRAM_ORDERS) * texts.lengths).astype(np.float32)
    )
    return SparseFeatures(counts.columns, np.sqrt(counts.values / totals))


def _has_letter() -> Column:
    return text().rlike(r"\p{L}")


def _sample_per_language(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample the lowest text hashes per language, then fetch the matching texts with a semi join."""
    labelled_df = docs.where(isnotnull("lang")).select(
        text(), col("lang").cast("string").alias("label"), xxhash64(text()).alias("lot")
    )
    sample_keys = broadcast(
        sample_per_label(labelled_df.where(_has_letter()), max_rows)
    )
    return labelled_df.join(sample_keys, ["label", "lot"], "left_semi").dropDuplicates(
        ["label", "lot"]
    )


def _fit_binary_classifier(
    features: SparseFeatures,
    num_features: int,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression and return its weights and bias."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        margins = targets * (features.dot(weights) + bias)
        score_gradients = -sample_weights * targets * sigmoid(-margins)
        loss = sample_weights @ np.logaddexp(0, -margins) + L2_PENALTY / 2 * (
            weights @ weights
        )
        return loss, np.append(
            features.pull_back(score_gradients, num_features) + L2_PENALTY * weights,
            score_gradients.sum(),
        )

    params = minimize(objective, np.zeros(num_features + 1), steps=30, tolerance=1e-3)
    return params[:-1], params[-1]
