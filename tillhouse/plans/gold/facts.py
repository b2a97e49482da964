"""Fact tables: the order fact at the wide table's grain, the order line fact and the point-in-time fact."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.clock import BEGINNING_OF_TIME, day_of, timestamp_or_now
from tillhouse.operators.columns import union_all
from tillhouse.operators.incremental import PROCESSED_AT
from tillhouse.operators.joins import semi_join, join_one_to_many, matched
from tillhouse.operators.merge import fetch_by_keys, replace_groups
from tillhouse.operators.ordered import as_of_join
from tillhouse.operators.quality import unique
from tillhouse.operators.wide import build_nested_table, build_wide_table
from tillhouse.plans.gold import wide
from tillhouse.plans.retail import GOLD, UPDATED_AT, Tables, get_change_feed
from tillhouse.sources.key_ranges import partition_by_key_range
from tillhouse.sources.nested import NestedTable
from tillhouse.sources.scratch import materialize, staged
from tillhouse.sources.warehouse import Table, Warehouse

NAME = "fact_orders"
LINE_FACT_TABLE = "fact_order_lines"
LINE_MEASURES = ("quantity", "unit_price", "line_amount")
COLUMNS = (*wide.KEY_COLUMNS, "total_amount", *LINE_MEASURES)
LINE_KEYS = ("order_id", "order_item_id", "product_id", "store_id", "customer_id")

_LINE_PARTS = (wide.ORDER, wide.CUSTOMER, wide.LINE, wide.PRODUCT)
_HEADER_COLUMNS = ("order_id", "store_id", "customer_id", "order_timestamp")
_LINE_COLUMNS = ("order_id", "order_item_id", "product_id", *LINE_MEASURES)


def build_order_fact_from_wide(
    wide_table: DataFrame | NestedTable,
) -> DataFrame | NestedTable:
    """Build the order fact from a stored wide table: six keys and four measures, repeated per employee."""
    return wide_table.select(*COLUMNS)


def build_order_fact_from_silver(silver: Tables) -> NestedTable:
    """Build the order fact directly from silver, for use when no wide table is stored."""
    specs = [spec.only(COLUMNS) for spec in wide.JOIN_ORDER if spec != wide.STORE]
    return build_order_fact_from_wide(
        build_nested_table(specs, build_wide_table(specs, silver), COLUMNS)
    )


def build_line_fact(silver: Tables) -> DataFrame:
    """Return one row per order line, or per order if it has no lines. Unmatched customer and product IDs are null."""
    columns = (*LINE_KEYS, "order_timestamp", *LINE_MEASURES)
    return _select_line_fact_columns(
        build_wide_table([spec.only(columns) for spec in _LINE_PARTS], silver)
    )


def store_line_fact(warehouse: Warehouse, silver: Tables) -> DataFrame:
    """Overwrite the stored fact with the result of `build_line_fact`, rejecting the write if a line is duplicated."""
    return warehouse.table(GOLD, LINE_FACT_TABLE).replace(
        build_line_fact(silver), check=unique("order_item_id").require
    )


def sold_lines(silver: Tables) -> DataFrame:
    """Inner join lines to orders, adding the store, customer and order time. Other foreign keys are not validated."""
    return matched(
        silver["order_items"].select(*_LINE_COLUMNS),
        silver["orders"].select(*_HEADER_COLUMNS),
        "order_id",
    )


def _select_line_fact_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *LINE_KEYS, day_of("order_timestamp").alias("order_date"), *LINE_MEASURES
    )


def _join_order_lines(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    headers_df = orders_df.select(*_HEADER_COLUMNS)
    lines_df = lines_df.select(*_LINE_COLUMNS)
    return _select_line_fact_columns(
        join_one_to_many(headers_df, lines_df, "order_id", "order_item_id")
    )


def refresh_line_fact(
    fact_table: Table, order_table: Table, line_table: Table, run_date: date
) -> None:
    """Incrementally refresh the order line fact to match a full rebuild, replacing only changed orders.

    Changes are detected from the processing timestamps of the two silver tables, so hard deletes
    are not detected. Foreign keys are not validated, which keeps the fact independent of other
    tables. `refreshed_on` is the `run_date` on which an order's rows last changed.

    Only files written since the last refresh are scanned for changes. Other reads are limited to
    the key ranges of the affected orders.
    """
    watermark, order_version, line_version = json.loads(
        fact_table.position() or json.dumps([BEGINNING_OF_TIME, "", ""])
    )
    orders_df = order_table.read()
    lines_df = line_table.read()
    order_changes_df = _read_changed_rows(order_table, order_version, watermark)
    line_changes_df = _read_changed_rows(line_table, line_version, watermark)
    (new_watermark,) = (
        order_changes_df.select(PROCESSED_AT)
        .union(line_changes_df.select(PROCESSED_AT))
        .agg(F.max(PROCESSED_AT).cast("string"))
        .first()
    )
    checkpoint = json.dumps(
        [
            new_watermark or watermark,
            order_table.edition().folder,
            line_table.edition().folder,
        ]
    )
    if not fact_table.exists():
        fact_df = _join_order_lines(orders_df, lines_df).withColumn(
            "refreshed_on", lit(run_date)
        )
        fact_table.replace(partition_by_key_range(fact_df, ["order_id"]), checkpoint)
        return

    existing_df = fact_table.read().drop("refreshed_on")
    previous_lines_df = fetch_by_keys(
        existing_df, line_changes_df.select("order_item_id")
    )
    affected_keys_df = union_all(
        df.select("order_id")
        for df in (order_changes_df, line_changes_df, previous_lines_df)
    )
    with (
        staged(affected_keys_df.dropna().distinct()) as candidate_keys_df,
        staged(
            fetch_by_keys(lines_df.select(*_LINE_COLUMNS), candidate_keys_df)
        ) as candidate_lines_df,
        staged(
            _join_order_lines(
                fetch_by_keys(orders_df, candidate_keys_df), candidate_lines_df
            )
        ) as rebuilt_df,
        staged(
            _find_changed_orders(
                fetch_by_keys(existing_df, candidate_keys_df), rebuilt_df
            )
        ) as changed_keys_df,
    ):
        if not changed_keys_df.isEmpty():
            fact_df = semi_join(rebuilt_df, changed_keys_df, "order_id").withColumn(
                "refreshed_on", lit(run_date)
            )
            replace_groups(fact_table, changed_keys_df, fact_df, checkpoint)


def _read_changed_rows(
    silver_table: Table, last_version: str, watermark: str
) -> DataFrame:
    """Return a superset of the rows changed since `last_version`, whose latest processing timestamp was `watermark`.

    Runs on the same day share a timestamp, so rows at the watermark count as new. However, a merge gives all its changes
    one timestamp: if the only write since then has a later one, rows at the watermark were only copied and are skipped.
    """
    written_df = silver_table.written_after(last_version)
    newer_df = written_df.where(col(PROCESSED_AT) > timestamp_or_now(watermark))
    if (
        last_version
        and int(silver_table.edition().folder) == int(last_version) + 1
        and not newer_df.isEmpty()
    ):
        return newer_df
    return written_df.where(col(PROCESSED_AT) >= timestamp_or_now(watermark))


def _find_changed_orders(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    diff_df = (
        old_df.unionByName(new_df).groupBy(*old_df.columns).count().where("count = 1")
    )
    return diff_df.select("order_id").distinct()


def build_point_in_time_fact(current_tables: Tables, changes: Tables) -> DataFrame:
    """Join each sold line to the product and customer attributes that were valid at order time."""

    def get_versions(name: str, valid_from_column: str, *attributes: str) -> DataFrame:
        return (
            get_change_feed(name)
            .timeline(changes[name])
            .selectExpr(
                *get_change_feed(name).keys,
                f"{UPDATED_AT} AS {valid_from_column}",
                *attributes,
            )
        )

    customers_df = get_versions(
        "customers",
        "customer_valid_from",
        "city AS customer_city",
        "country AS customer_country",
    )
    products_df = get_versions(
        "products", "product_valid_from", "category", "price AS list_price"
    )
    orders_df = current_tables["orders"].select(
        "order_id", "order_timestamp", "customer_id"
    )
    orders_df = as_of_join(
        orders_df,
        "order_id",
        "order_timestamp",
        customers_df,
        "customer_id",
        "customer_valid_from",
    )
    lines_df = current_tables["order_items"].select(
        "order_item_id", "order_id", "line_amount", "product_id"
    )
    sold_lines_df = materialize(matched(lines_df, orders_df, "order_id"))
    return as_of_join(
        sold_lines_df,
        "order_item_id",
        "order_timestamp",
        products_df,
        "product_id",
        "product_valid_from",
    ).select(
        "order_item_id",
        "order_id",
        "order_timestamp",
        "line_amount",
        *products_df.columns,
        *customers_df.columns,
    )
