"""Named queries that train a model on historical data and score the remaining records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import categories, demand, propensity, segments
from tillhouse.plans.dataset import JULY, JUNE, MAY, Dataset
from tillhouse.plans.gold.facts import sold_lines

CATALOGUE_CUTOFF = date(2026, 1, 1)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual unit sales per store and category for the four weeks from the June run."""
    return demand.forecast(Dataset(spark, data_dir).current, JUNE.day)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(Dataset(spark, data_dir).current["orders"])


def order_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation probability and actual outcome for each order since the May run."""
    return propensity.predict_cancellation_risk(
        Dataset(spark, data_dir).current["orders"], MAY.day
    )


def customer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-month repeat purchase probability and actual outcome for each buyer before the May run."""
    return propensity.predict_repeat_purchase(
        Dataset(spark, data_dir).current["orders"], MAY.day, JULY.day - MAY.day
    )


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and known category for each new, undated or unlabelled product."""
    return categories.predict_categories(
        Dataset(spark, data_dir).current["products"], CATALOGUE_CUTOFF
    )
