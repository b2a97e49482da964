"""Named queries for the wide table, the SCD2 dimensions and the fact tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillhouse.functions.clock import END_OF_TIME, format_timestamp, day_of
from tillhouse.operators import wide as wide_tables
from tillhouse.operators.columns import union_with_label
from tillhouse.operators.history import Scd2History
from tillhouse.plans.dataset import (
    JULY,
    JUNE,
    RUNS,
    Dataset,
    LazySourceTables,
    Run,
    create_scratch_warehouse,
)
from tillhouse.plans.gold import dimensions, facts, wide
from tillhouse.plans.retail import (
    BUSINESS,
    GOLD,
    SOURCES,
    UPDATED_AT,
    Tables,
    get_change_feed,
)
from tillhouse.plans.silver import layer
from tillhouse.plans.silver.deletes import is_live
from tillhouse.session import run_concurrently
from tillhouse.sources.models import ModelRegistry
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Table

log = logging.getLogger(__name__)


def _load_silver(spark: SparkSession, data_dir: str, run: Run = JULY) -> Tables:
    return Dataset(spark, data_dir).silver_at(run)


def _create_gold_table(spark: SparkSession, name: str) -> Table:
    return create_scratch_warehouse(spark).table(GOLD, name)


def obt_biz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 58-column business table: one row per order, line and employee of the order's store."""
    table = create_scratch_warehouse(spark).table(BUSINESS, wide.NAME)
    return table.replace(
        wide.build_business_table(_load_silver(spark, data_dir), JULY.at)
    )


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order line to its order, product, customer and store."""
    return wide_tables.build_wide_table(
        wide.LINE_DETAIL_PARTS, Dataset(spark, data_dir).current
    )


def wide_table_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order to its store's active employees hired by order time. Unmatched orders appear once."""
    return wide_tables.build_wide_table(
        wide.ACTIVE_EMPLOYEE_PARTS, Dataset(spark, data_dir).current
    )


def check_obt_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide-table rows where any of the six keys is null, and log their count as a warning."""
    null_keys_df = materialize(
        wide.find_rows_with_null_keys(
            facts.build_order_fact_from_silver(Dataset(spark, data_dir).current).flat()
        )
    )
    if count := null_keys_df.count():
        log.warning("%d rows of %s lack a key", count, wide.NAME)
    return null_keys_df


def prefixed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with their wide-table column names."""
    return wide.CUSTOMER.project(_load_silver(spark, data_dir)["customers"])


def join_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to customers. Without a match, all customer columns are null, including the ID."""
    return wide.build_partial_table(
        _load_silver(spark, data_dir), (wide.ORDER, wide.CUSTOMER), JULY.at
    )


def join_orders_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their lines, keeping orders without lines and dropping orphaned lines."""
    return wide.build_partial_table(
        _load_silver(spark, data_dir), (wide.ORDER, wide.LINE), JULY.at
    )


def join_items_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order's lines to products. Without a match, all product columns are null, including the ID."""
    return wide.build_partial_table(
        _load_silver(spark, data_dir),
        (wide.ORDER.only(["order_id"]), wide.LINE, wide.PRODUCT),
        JULY.at,
    )


def join_store_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order to every employee of its store."""
    return wide.build_partial_table(
        _load_silver(spark, data_dir),
        (wide.ORDER.only(wide.KEY_COLUMNS), wide.EMPLOYEE),
        JULY.at,
    )


def join_orders_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to stores, keeping the order's store ID even if no store matches."""
    return wide.build_partial_table(
        _load_silver(spark, data_dir), (wide.ORDER, wide.STORE), JULY.at
    )


def eph_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table's distinct customers, used as the SCD2 snapshot source."""
    return dimensions.CUSTOMERS.members(_load_silver(spark, data_dir), JULY.at)


def eph_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table's distinct employees, used as the SCD2 snapshot source."""
    return dimensions.EMPLOYEES.members(_load_silver(spark, data_dir), JULY.at)


def eph_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table's distinct orders and line IDs, used as the SCD2 snapshot source."""
    return dimensions.ORDERS.members(_load_silver(spark, data_dir), JULY.at)


def eph_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table's distinct products, used as the SCD2 snapshot source."""
    return dimensions.PRODUCTS.members(_load_silver(spark, data_dir), JULY.at)


def eph_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table's distinct stores, used as the SCD2 snapshot source."""
    return dimensions.STORES.members(_load_silver(spark, data_dir), JULY.at)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of customers with orders, taking one snapshot per run."""
    return _build_dimension(spark, data_dir, dimensions.CUSTOMERS)


def dim_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of employees at stores with orders, taking one snapshot per run."""
    return _build_dimension(spark, data_dir, dimensions.EMPLOYEES)


def dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of orders and their line IDs, taking one snapshot per run."""
    return _build_dimension(spark, data_dir, dimensions.ORDERS)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of sold products, taking one snapshot per run."""
    return _build_dimension(spark, data_dir, dimensions.PRODUCTS)


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of stores referenced by orders, taking one snapshot per run."""
    return _build_dimension(spark, data_dir, dimensions.STORES)


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    table = _create_gold_table(spark, dimension.name)
    _snapshot_each_run(table, data_dir, dimension)
    return _format_valid_to(table.read())


def _snapshot_each_run(
    table: Table, data_dir: str, dimension: dimensions.Dimension
) -> None:
    for run in RUNS:
        dimension.advance(table, _load_silver(table.spark, data_dir, run), run.at)


def _format_valid_to(history_df: DataFrame) -> DataFrame:
    return history_df.withColumn("valid_to", format_timestamp("valid_to"))


def scd2_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of order lines, taking one snapshot per run. Current versions have a null `valid_to`."""
    return _build_snapshot_history(spark, data_dir, "order_items", open_end=None)


def scd2_open_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of all products, taking one snapshot per run. Current versions end on 9999-12-31."""
    return _format_valid_to(
        _build_snapshot_history(spark, data_dir, "products", END_OF_TIME)
    )


def _build_snapshot_history(
    spark: SparkSession, data_dir: str, name: str, open_end: str | None
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    spec = SOURCES[name]
    table = _create_gold_table(spark, f"{name}_history")
    history = Scd2History((spec.key,), UPDATED_AT, open_end, one_row_per_key=True)
    for run in RUNS:
        history.snapshot(table, dataset.current_at(run)[name].select(*spec.columns))
    return table.read()


def fn_to_date_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current order's initial SCD2 validity period, from its updated timestamp to 9999-12-31."""
    orders_df = Dataset(spark, data_dir).current["orders"]
    versions_df = Scd2History(("order_id",), UPDATED_AT, END_OF_TIME).new_versions(
        None, orders_df
    )
    return _format_valid_to(versions_df.select("order_id", "valid_from", "valid_to"))


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full customer history from the change feed, including versions that snapshots missed."""
    timeline_df = get_change_feed("customers").timeline(
        Dataset(spark, data_dir).changes["customers"]
    )
    history = Scd2History(("customer_id",), UPDATED_AT, END_OF_TIME)
    versions_df = history.backfill(timeline_df.select(*SOURCES["customers"].columns))
    stored_df = _create_gold_table(spark, "customers_history").replace(
        versions_df.drop("created_timestamp", UPDATED_AT)
    )
    return _format_valid_to(stored_df)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order fact: six keys and four measures per order, line and employee."""
    return _create_gold_table(spark, facts.NAME).replace(
        facts.build_order_fact_from_silver(Dataset(spark, data_dir).current)
    )


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order line fact, whose amounts are additive."""
    return facts.store_line_fact(
        create_scratch_warehouse(spark), Dataset(spark, data_dir).current
    )


def soft_delete_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact, treating inactive source rows as soft-deleted."""
    current_tables = Dataset(spark, data_dir).current
    return facts.build_line_fact(
        LazySourceTables(lambda name: current_tables[name].where(is_live()))
    ).where(isnotnull("order_item_id"))


def fact_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact incrementally, replacing only the changed orders on each run."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    table_names = ("orders", "order_items")
    table = warehouse.table(GOLD, facts.LINE_FACT_TABLE)
    for run in RUNS:
        layer.advance(
            warehouse, dataset.changes_at(run), run.at, layer.BY_ARRIVAL, table_names
        )
        facts.refresh_line_fact(
            table, *(layer.table(warehouse, name) for name in table_names), run.day
        )
    return table.read()


def point_in_time_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sold line to the product and customer attributes that were valid at order time."""
    dataset = Dataset(spark, data_dir)
    return facts.build_point_in_time_fact(dataset.current, dataset.changes)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh a model on each run and read it back by name. Only the last run's orders remain."""
    dataset = Dataset(spark, data_dir)
    models = ModelRegistry(create_scratch_warehouse(spark))
    for run in RUNS:
        models.store("current_orders", dataset.current_at(run)["orders"], BUSINESS)
    return models.read("current_orders")


def materialize_ephemeral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with orders per country, using SQL over an ephemeral model that is inlined rather than stored."""
    models = ModelRegistry(create_scratch_warehouse(spark))
    models.inline(
        "buyers", dimensions.CUSTOMERS.members(_load_silver(spark, data_dir), JULY.at)
    )
    return models.sql(
        "SELECT customer_country, count(customer_id) AS customer_count FROM {buyers} GROUP BY ALL"
    )
