"""Named queries that build business reports from a dataset's change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dataset import Dataset, create_scratch_warehouse
from tillhouse.plans.retail import GOLD, get_change_feed
from tillhouse.reports import customers, fulfilment, products, revenue


def revenue_by_store_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by store and product category, counting each order line once."""
    return revenue.aggregate_by_store_and_category(Dataset(spark, data_dir).current)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order revenue with subtotals by country, province and store, and a grand total."""
    return revenue.compute_monthly_rollup(Dataset(spark, data_dir).current)


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with its rolling 7-day sum, 7-day lag and month-to-date total."""
    return revenue.compute_daily_trend(Dataset(spark, data_dir).current["orders"])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of order value per store."""
    return revenue.estimate_order_value_quantiles(
        Dataset(spark, data_dir).current["orders"]
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each store and month."""
    return products.best_sellers(Dataset(spark, data_dir).current)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue rank and ABC class: A for the first 80% of revenue, B up to 95%, otherwise C."""
    return products.compute_abc_classes(Dataset(spark, data_dir).current)


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales in the two weeks before and after each list price change."""
    dataset = Dataset(spark, data_dir)
    return products.compute_price_change_effect(
        get_change_feed("products").timeline(dataset.changes["products"]),
        dataset.current,
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return products.find_frequent_product_pairs(
        Dataset(spark, data_dir).current["order_items"]
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sets that appear in at least five orders and have at least 0.1% support."""
    return products.find_frequent_product_sets(
        Dataset(spark, data_dir).current["order_items"]
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores, from 1 to 5."""
    return customers.compute_rfm_scores(Dataset(spark, data_dir).current["orders"])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and spend for buyer cohorts, grouped by month of first order."""
    return customers.compute_cohort_retention(
        Dataset(spark, data_dir).current["orders"]
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by store and month, with totals, from one persisted sketch per store and month."""
    sketches_df = customers.buyer_sketches(Dataset(spark, data_dir).current["orders"])
    return customers.estimate_distinct_buyers(
        create_scratch_warehouse(spark)
        .table(GOLD, "buyer_sketches")
        .replace(sketches_df)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of each order status transition."""
    return fulfilment.summarize_status_transitions(
        get_change_feed("orders").timeline(Dataset(spark, data_dir).changes["orders"])
    )
