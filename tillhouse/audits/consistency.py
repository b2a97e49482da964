"""Cross-table audits: referential integrity, rows missing from gold, and reconciliation of totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.functions.clock import month_of
from tillhouse.functions.totals import MONEY_TYPE, to_money, sum_money, total
from tillhouse.operators.columns import union_with_label
from tillhouse.operators.joins import semi_join, lookup_join, anti_join
from tillhouse.plans.retail import SOURCES, UPDATED_AT, ForeignKey, Tables


def find_orphan_keys(silver: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Return non-null foreign key values with no parent row, with the count and minimum key of their child rows."""
    referenced_keys = (
        silver[foreign_key.table]
        .where(isnotnull(foreign_key.column))
        .groupBy(foreign_key.column)
        .agg(
            count("*").alias("row_count"),
            F.min(SOURCES[foreign_key.table].key).alias("first_key"),
        )
    )
    return referenced_keys.join(
        silver[foreign_key.target], foreign_key.column, "left_anti"
    ).select(
        lit(foreign_key.table).alias("source_table"),
        lit(foreign_key.column).alias("column_name"),
        col(foreign_key.column).alias("missing_value"),
        "row_count",
        "first_key",
    )


def find_unreferenced_rows(silver: Tables) -> DataFrame:
    """Return rows that do not join to any order and are therefore missing from the wide table and dimensions."""
    orders = silver["orders"]
    matched_lines = semi_join(
        silver["order_items"], orders.select("order_id"), "order_id"
    )
    references = {
        "customers": (orders, "customer_id"),
        "stores": (orders, "store_id"),
        "employees": (orders, "store_id"),
        "order_items": (orders, "order_id"),
        "products": (matched_lines, "product_id"),
    }

    def find_unmatched(
        name: str, referencing_df: DataFrame, join_key: str
    ) -> DataFrame:
        unmatched_df = anti_join(
            silver[name], referencing_df.select(join_key).distinct(), join_key
        )
        return unmatched_df.select(
            col(SOURCES[name].key).alias("key_value"), "is_active", UPDATED_AT
        )

    return union_with_label(
        "source_table",
        {name: find_unmatched(name, *ref) for name, ref in references.items()},
    )


def _with_line_totals(silver: Tables) -> DataFrame:
    line_totals = (
        silver["order_items"]
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            count("line_amount").alias("priced"),
            F.sum("line_amount").alias("amount"),
        )
    )
    return silver["orders"].join(line_totals, "order_id", "left")


def find_mismatched_totals(silver: Tables) -> DataFrame:
    """Return orders whose total differs from the sum of their lines, or that have no lines or null amounts."""
    difference = (col("total_amount") - to_money("amount")).cast(MONEY_TYPE)
    finding = (
        when(isnull("lines"), "no_lines")
        .when(isnull("total_amount"), "null_total")
        .when(col("priced") < col("lines"), "null_line")
        .when(difference != 0, "mismatch")
    )
    return (
        _with_line_totals(silver)
        .select(
            "order_id",
            "total_amount",
            coalesce("lines", lit(0)).alias("line_count"),
            to_money("amount").alias("lines_amount"),
            difference.alias("difference"),
            finding.alias("finding"),
        )
        .where(isnotnull("finding"))
    )


def reconcile_fact(fact: DataFrame, silver: Tables) -> DataFrame:
    """Compare fact row counts and totals with silver for each store, and check for duplicate order lines."""
    silver_totals = (
        _with_line_totals(silver)
        .groupBy("store_id")
        .agg(
            count("*").alias("order_count"),
            total("lines").alias("line_count"),
            sum_money("total_amount").alias("true_total_amount"),
            sum_money("amount").alias("true_line_amount"),
        )
    )
    fact_totals = fact.groupBy("store_id").agg(
        count("*").alias("fact_rows"),
        F.sum("total_amount").alias("fact_total_amount"),
        F.sum("line_amount").alias("fact_line_amount"),
        (count("order_item_id") == count_distinct("order_item_id")).alias("grain_ok"),
    )
    return lookup_join(silver_totals, fact_totals, "store_id", nulls_match=True).select(
        "store_id",
        "order_count",
        "line_count",
        coalesce("fact_rows", lit(0)).alias("fact_rows"),
        "true_total_amount",
        to_money("fact_total_amount").alias("fact_total_amount"),
        "true_line_amount",
        to_money("fact_line_amount").alias("fact_line_amount"),
        coalesce("grain_ok", lit(True)).alias("grain_ok"),
    )


def compute_revenue_restatements(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Break down the change in monthly revenue between an earlier orders snapshot and the current one.

    `added` is revenue from orders loaded since the earlier snapshot. `corrected` is the net change from
    previously reported orders whose total was updated or that moved into or out of the month.
    """
    month = month_of("order_timestamp").alias("order_month")
    reported_ids = reported.select("order_id", lit("known").alias("state"))
    entries = (
        lookup_join(current, reported_ids, "order_id")
        .select(month, "total_amount", "state")
        .fillna({"state": "added"})
    )
    entries = entries.unionByName(
        reported.select(month, "total_amount", lit("reported").alias("state"))
    )

    def sum_revenue(*states: str) -> Column:
        return sum_money(when(col("state").isin(*states), col("total_amount")))

    return entries.groupBy("order_month").agg(
        sum_revenue("reported").alias("reported_revenue"),
        sum_revenue("added").alias("added"),
        (sum_revenue("known") - sum_revenue("reported")).alias("corrected"),
        sum_revenue("known", "added").alias("current_revenue"),
    )
