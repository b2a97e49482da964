"""Propensity models for order cancellation and repeat purchases."""

from __future__ import annotations

import json
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    floor,
    from_json,
    get,
    greatest,
    hour,
    isnull,
    lit,
    log1p,
    unwrap_udt,
    when,
    zip_with,
)

from tillhouse.functions.clock import day_of
from tillhouse.functions.text import normalize_text, equals_normalized
from tillhouse.functions.totals import total
from tillhouse.reports.customers import filter_attributed_orders
from tillhouse.sources.scratch import materialize, staged

# Feature hashing bounds the model size, and null or unseen categories have little or no effect.
NUM_HASH_FEATURES = 1 << 14

# Precision of the Gaussian prior (L2 penalty) that shrinks coefficients towards 0, which matters for rare categories.
PRIOR_PRECISION = 4.0


def fit_and_score(
    train_df: DataFrame,
    label_col: str,
    features: dict[str, Column],
    scoring_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on the boolean `label_col` and add the predicted probability to `scoring_df`.

    String features are categorical and the rest are numeric. Duplicate training rows are first
    aggregated into one weighted row, so each iteration scans little data when cardinality is low.
    """
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    aggregated = (
        train_df.withColumns(features)
        .groupBy(*features, col(label_col).cast("int").alias("label"))
        .count()
    )
    with staged(aggregated) as weighted_samples:
        num_samples, num_positives = weighted_samples.agg(
            total("count"), total(col("count") * col("label"))
        ).first()
        if num_positives in (0, num_samples):
            return scoring_df.withColumn(
                output_col, lit((num_positives + 1) / (num_samples + 2))
            )
        reg_param = PRIOR_PRECISION / num_samples
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
        )
        model = estimator.fit(hasher.transform(weighted_samples))
    return hasher.transform(scoring_df.withColumns(features)).select(
        *scoring_df.columns, _predict_probability(model).alias(output_col)
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability for the sparse vector `features` as a native column expression.

    `model.transform` would serialize the training summary, and with it the SparkSession, into the
    tasks. That fails in any session that has used an Observation.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = unwrap_udt("features")
    terms = zip_with(
        vector["indices"],
        vector["values"],
        lambda index, value: get(weights, index) * value,
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(model.intercept), lambda acc, term: acc + term))
    )


def _log_scale(column: str) -> Column:
    """Apply log1p and round to one decimal place, treating nulls and negative values as 0."""
    return F.round(log1p(greatest(col(column).cast("double"), lit(0.0))), 1)


def predict_cancellation_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Score orders placed on or after `cutoff` by payment method, store, amount and time of day."""
    features = {
        "method": normalize_text("payment_method"),
        "store": col("store_id").cast("string"),
        "quarter_of_day": floor(hour("order_timestamp") / 6).cast("string"),
        "log_amount": _log_scale("total_amount"),
        "no_amount": isnull("total_amount").cast("double"),
    }
    labelled = orders.withColumn(
        "cancelled", equals_normalized("order_status", "cancelled")
    )
    order_date = day_of("order_timestamp")
    scored = fit_and_score(
        labelled.where(order_date < cutoff),
        "cancelled",
        features,
        labelled.where(order_date >= cutoff),
        "cancel_probability",
    )
    return scored.select("order_id", "cancelled", "cancel_probability")


def predict_repeat_purchase(
    orders: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Predict the probability that each customer who ordered before `cutoff` reorders within `horizon` of it.

    The training set uses a cutoff one horizon earlier, so all of its labels are fully observed
    by `cutoff`.
    """
    purchases = materialize(
        filter_attributed_orders(orders).select(
            "customer_id", day_of("order_timestamp").alias("day")
        )
    )
    feature_cols = ("past_orders", "recency_days", "tenure_days", "recent_orders")
    features = {f"log_{name}": _log_scale(name) for name in feature_cols}
    scored = fit_and_score(
        _build_buyer_features(purchases, cutoff - horizon, horizon),
        "ordered_again",
        features,
        _build_buyer_features(purchases, cutoff, horizon),
        "return_probability",
    )
    return scored.select(
        "customer_id",
        "past_orders",
        "recency_days",
        "ordered_again",
        "return_probability",
    )


def _build_buyer_features(
    purchases: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    days_before_cutoff = datediff(lit(cutoff), "day")
    return (
        purchases.groupBy("customer_id")
        .agg(
            count_if(days_before_cutoff > 0).alias("past_orders"),
            F.min(when(days_before_cutoff > 0, days_before_cutoff)).alias(
                "recency_days"
            ),
            F.max(days_before_cutoff).alias("tenure_days"),
            count_if(days_before_cutoff.between(1, horizon.days)).alias(
                "recent_orders"
            ),
            bool_or(days_before_cutoff.between(1 - horizon.days, 0)).alias(
                "ordered_again"
            ),
        )
        .where("past_orders > 0")
    )
