"""Customer reports: RFM scores, cohort retention and distinct buyer estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    months_between,
    unix_date,
    when,
)

from tillhouse.functions.clock import day_of, month_of
from tillhouse.functions.totals import MONEY_TYPE, sum_money, total
from tillhouse.operators.quantiles import compute_quantile_bounds
from tillhouse.operators.sketches import distinct_sketch
from tillhouse.sources.scratch import materialize


def filter_attributed_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null customer ID and order timestamp."""
    return orders.dropna(subset=["customer_id", "order_timestamp"])


def buyers(orders: DataFrame) -> DataFrame:
    """Return the last order date, order count and total spend for each customer."""
    return (
        filter_attributed_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max(day_of("order_timestamp")).alias("last_order_date"),
            count("*").alias("order_count"),
            sum_money("total_amount").alias("spend"),
        )
    )


def compute_rfm_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Assign recency, frequency and spend quantile scores, based on the share of buyers with strictly lower values."""
    customers = materialize(buyers(orders))
    measures = {
        "recency_score": unix_date("last_order_date").cast(MONEY_TYPE),
        "frequency_score": col("order_count").cast(MONEY_TYPE),
        "spend_score": col("spend"),
    }
    unpivoted_df = customers.withColumns(measures).unpivot(
        [], list(measures), "score", "value"
    )
    lower_bounds = compute_quantile_bounds(
        unpivoted_df, ["score"], "value", num_buckets
    ).collect()

    def build_score_column(name: str) -> Column:
        candidate_scores = (
            when(measures[name] >= row.floor, row.grade)
            for row in lower_bounds
            if row.score == name
        )
        return array_max(array(lit(1), *candidate_scores))

    return customers.withColumns({name: build_score_column(name) for name in measures})


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-order-month cohort."""
    # The windows run on aggregated data: one row per customer and month, then one per cohort and month.
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    months_since = (
        months_between("order_month", "cohort_month").cast("int").alias("months_since")
    )
    activity_df = (
        filter_attributed_orders(orders)
        .groupBy("customer_id", month_of("order_timestamp").alias("order_month"))
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), sum_money("amount").alias("revenue"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of distinct customers for each store and month."""
    return (
        filter_attributed_orders(orders)
        .where(isnotnull("store_id"))
        .groupBy("store_id", month_of("order_timestamp").alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            distinct_sketch("customer_id").alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per store and month, per store, per month and overall, from `buyer_sketches` alone."""
    return sketches.cube("store_id", "order_month").agg(
        total("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
    )
