"""Product reports: sales rankings, market basket analysis and price change impact."""

from __future__ import annotations

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    row_number,
    size,
    try_divide,
    when,
)

from tillhouse.functions.clock import month_of
from tillhouse.functions.totals import to_money, sum_money, total
from tillhouse.operators import baskets
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    add_window_measures,
    count_before,
    find_value_changes,
    sum_before,
)
from tillhouse.plans.gold.facts import sold_lines
from tillhouse.plans.retail import UPDATED_AT, Tables
from tillhouse.sources.scratch import materialize


def best_sellers(silver: Tables, top_n: int = 5) -> DataFrame:
    """Return the top `top_n` products by revenue for each store and month."""
    sales_df = (
        sold_lines(silver)
        .dropna(subset=["product_id", "store_id", "order_timestamp"])
        .groupBy(
            "store_id", month_of("order_timestamp").alias("order_month"), "product_id"
        )
        .agg(
            total("quantity").alias("units"), sum_money("line_amount").alias("revenue")
        )
    )
    # Spark applies the `top_n` limit per group within each task before shuffling for the window.
    rank_window = Window.partitionBy("store_id", "order_month").orderBy(
        desc("revenue"), "product_id"
    )
    top_products_df = sales_df.withColumn(
        "rank_no", row_number().over(rank_window)
    ).where(col("rank_no") <= top_n)
    enriched_df = lookup_join(
        top_products_df,
        silver["products"].select("product_id", "product_name"),
        "product_id",
    )
    return enriched_df.select(
        "store_id",
        "order_month",
        "rank_no",
        "product_id",
        "product_name",
        "units",
        "revenue",
    )


def compute_abc_classes(
    silver: Tables, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    sales_df = (
        sold_lines(silver)
        .groupBy("product_id")
        .agg(F.sum("line_amount").alias("revenue"))
    )
    product_revenue_df = materialize(
        silver["products"]
        .join(sales_df, "product_id", "left")
        .select("product_id", to_money("revenue").alias("revenue"))
    )
    non_negative_revenue = greatest("revenue", lit(0))
    ranked_df = add_window_measures(
        product_revenue_df.withColumn("highest_first", -col("revenue")),
        [],
        ["highest_first", "product_id"],
        better=count_before(),
        revenue_before=sum_before(non_negative_revenue),
    )
    scaled_prior_revenue = col("revenue_before") * 100
    total_revenue = product_revenue_df.agg(F.sum(non_negative_revenue)).scalar()
    abc_class = (
        when(scaled_prior_revenue < total_revenue * a_percent, "A")
        .when(scaled_prior_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        "revenue",
        (col("better") + 1).alias("rank_no"),
        "revenue_before",
        abc_class.alias("abc_class"),
    )


def compute_price_change_effect(
    product_timeline_df: DataFrame,
    silver: Tables,
    period: timedelta = timedelta(days=14),
) -> DataFrame:
    """Return each list price change with the product's sales in the `period` before and after it.

    Sales for a period are the difference between the product's running totals at its boundaries.
    This processes each sale once, whereas a range join would match it to every price change of its product.
    """
    change_columns = ["product_id", "changed_at", "old_price", "new_price"]
    boundaries_df = (
        find_value_changes(
            product_timeline_df.where(isnotnull("price")),
            ["product_id"],
            [UPDATED_AT],
            "price",
        )
        .where(isnotnull("before"))
        .select("product_id", UPDATED_AT, "before.price", "price")
        .toDF(*change_columns)
        .withColumn("step", explode(lit([-1, 0, 1])))
        .withColumn("at", col("changed_at") + lit(period) * col("step"))
    )
    sales_df = (
        sold_lines(silver)
        .dropna(subset=["product_id", "order_timestamp"])
        .select(
            "product_id",
            col("order_timestamp").alias("at"),
            "order_item_id",
            "quantity",
            "line_amount",
        )
    )
    # Boundary rows have a null order_item_id, so they sort before sales with the same timestamp.
    running_totals_df = add_window_measures(
        materialize(boundaries_df.unionByName(sales_df, allowMissingColumns=True)),
        ["product_id"],
        ["at", "order_item_id", "step"],
        units=sum_before("quantity"),
        revenue=sum_before("line_amount"),
    )

    def compute_delta(measure: str, start_step: int, end_step: int) -> Column:
        step = col("step")
        return F.sum(
            when(step == end_step, col(measure)).when(step == start_step, -col(measure))
        )

    return (
        running_totals_df.where(isnotnull("step"))
        .groupBy(*change_columns)
        .agg(
            compute_delta("units", -1, 0).alias("units_before"),
            compute_delta("units", 0, 1).alias("units_after"),
            to_money(compute_delta("revenue", -1, 0)).alias("revenue_before"),
            to_money(compute_delta("revenue", 0, 1)).alias("revenue_after"),
        )
    )


def _get_basket_items(order_items_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct products in each order (basket) and the number of baskets."""
    items_df = materialize(
        order_items_df.selectExpr("order_id AS basket", "product_id AS item")
        .dropna()
        .distinct()
    )
    return items_df, items_df.select("basket").distinct().count()


def find_frequent_product_pairs(
    order_items_df: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders, with their lift.

    A lift above 1 means the pair co-occurs more often than expected by chance.
    """
    items_df, basket_count = _get_basket_items(order_items_df)
    pairs_df = baskets.find_frequent_pairs(items_df, min_baskets).toDF(
        "product_a", "product_b", "pair_count"
    )
    for side in "ab":
        item_counts_df = baskets.count_frequent_items(items_df, min_baskets).toDF(
            f"product_{side}", f"count_{side}"
        )
        pairs_df = lookup_join(pairs_df, item_counts_df, f"product_{side}")
    lift_denominator = col("count_a").cast("double") * col("count_b")
    return pairs_df.withColumn(
        "lift", col("pair_count").cast("double") * basket_count / lift_denominator
    )


def find_frequent_product_sets(
    order_items_df: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return frequent itemsets of any size that meet both `min_baskets` and `min_support`."""
    items_df, basket_count = _get_basket_items(order_items_df)
    return baskets.find_frequent_itemsets(
        items_df, max(min_baskets, math.ceil(basket_count * min_support))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
        try_divide("baskets", lit(basket_count)).alias("support"),
    )
