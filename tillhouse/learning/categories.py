"""Naive Bayes classification of product categories from name and brand tokens."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_union, coalesce, lit, lower, regexp_extract_all

from tillhouse.functions.clock import day_of
from tillhouse.functions.text import normalize_text
from tillhouse.sources.scratch import materialize

# Number of model weights per category, regardless of vocabulary size.
NUM_HASH_FEATURES = 1 << 16
SMOOTHING = 0.1


def _tokenize(column: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(column, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )


def predict_categories(products: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled products created before `cutoff` and predict the category of all other products."""
    tokenized = materialize(
        products.select(
            "product_id",
            normalize_text("category").alias("known_category"),
            array_union(_tokenize("product_name"), _tokenize("brand")).alias("words"),
            (
                normalize_text("category").isNotNull()
                & (day_of("created_timestamp") < cutoff)
            )
            .eqNullSafe(True)
            .alias("teaches"),
        )
    )
    train_df = tokenized.where("teaches")
    scoring_df = tokenized.where("NOT teaches")
    if train_df.isEmpty():
        return scoring_df.select(
            "product_id",
            "known_category",
            lit(None).cast("string").alias("predicted_category"),
        )

    stages = [
        StringIndexer(inputCol="known_category", outputCol="label"),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    indexer, hasher, model = Pipeline(stages=stages).fit(train_df).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    predictions = label_decoder.transform(model.transform(hasher.transform(scoring_df)))
    return predictions.select("product_id", "known_category", "predicted_category")
