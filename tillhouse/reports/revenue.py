"""Revenue reports by store, category, region and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count,
    count_distinct,
    grouping_id,
    isnotnull,
    percentile_approx,
    unix_date,
)

from tillhouse.functions.clock import day_of, month_of
from tillhouse.functions.totals import to_money, sum_money, total
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.retail import Tables

# Accuracy for percentile_approx: the rank error is at most the order count divided by this value.
QUANTILE_ACCURACY = 10_000


def aggregate_by_store_and_category(silver: Tables) -> DataFrame:
    """Aggregate line count, order count, units and revenue by store and product category."""
    order_items_df = silver["order_items"].select(
        "order_id", "product_id", "quantity", "line_amount"
    )
    order_category_df = (
        lookup_join(
            order_items_df,
            silver["products"].select("product_id", "category"),
            "product_id",
        )
        .groupBy("order_id", "category")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("line_amount").alias("revenue"),
        )
    )
    measures = {
        "line_count": total("lines"),
        "order_count": count("*"),
        "units": total("units"),
        "revenue": sum_money("revenue"),
    }
    # Each order or store has at most one row per category in the joins below, so they need no skew handling.
    report_df = (
        order_category_df.join(
            silver["orders"].select("order_id", "store_id"), "order_id"
        )
        .groupBy("store_id", "category")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    enriched_df = report_df.join(
        silver["stores"].select("store_id", "store_name"), "store_id", "left"
    )
    return enriched_df.select("store_id", "category", "store_name", *measures)


def compute_monthly_rollup(silver: Tables) -> DataFrame:
    """Roll up order count, distinct buyers and revenue by month, country, province and store."""
    rollup_columns = ["order_month", "country", "province", "store_id"]
    buyer_totals_df = (
        silver["orders"]
        .groupBy(
            month_of("order_timestamp").alias("order_month"), "store_id", "customer_id"
        )
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("amount"))
    )
    return (
        lookup_join(
            buyer_totals_df,
            silver["stores"].select("store_id", "country", "province"),
            "store_id",
        )
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id())).alias("depth"),
            total("orders").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            sum_money("amount").alias("revenue"),
        )
        .select("depth", *rollup_columns, "order_count", "customer_count", "revenue")
    )


def compute_daily_trend(orders_df: DataFrame) -> DataFrame:
    """Compute daily revenue per store with its rolling 7-day sum, 7-day lag and month-to-date total."""
    daily_df = (
        orders_df.dropna(subset=["store_id", "order_timestamp"])
        .groupBy("store_id", day_of("order_timestamp").alias("order_date"))
        .agg(
            count("*").alias("order_count"), sum_money("total_amount").alias("revenue")
        )
    )
    # The windows run over one pre-aggregated row per store and day, regardless of order volume.
    date_window = Window.partitionBy("store_id").orderBy(unix_date("order_date"))
    windows = {
        "revenue_7d": date_window.rangeBetween(-6, 0),
        "revenue_week_ago": date_window.rangeBetween(-7, -7),
        "revenue_month_to_date": Window.partitionBy(
            "store_id", month_of("order_date")
        ).orderBy("order_date"),
    }
    return daily_df.withColumns(
        {
            name: to_money(F.sum("revenue").over(window))
            for name, window in windows.items()
        }
    )


def estimate_order_value_quantiles(
    orders_df: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of order totals per store. Results are observed values, never interpolated."""
    estimates = percentile_approx(
        "total_amount",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        orders_df.where(isnotnull("total_amount"))
        .groupBy("store_id")
        .agg(
            count("*").alias("order_count"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )
