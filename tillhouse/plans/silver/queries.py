"""Named queries for the silver layer. Stateful queries replay a dataset through its three runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.functions.clock import fill_null_timestamp
from tillhouse.operators import incremental, merge
from tillhouse.operators.columns import union_with_label, add_processing_timestamp
from tillhouse.operators.incremental import PROCESSED_AT
from tillhouse.plans.dataset import (
    JULY,
    JUNE,
    MAY,
    RUNS,
    Dataset,
    create_scratch_warehouse,
)
from tillhouse.plans.retail import (
    BRONZE,
    GOLD,
    ORDER_ITEMS,
    SILVER,
    SOURCES,
    UPDATED_AT,
    get_change_feed,
    get_silver_name,
)
from tillhouse.plans.silver import compaction, deletes, layer
from tillhouse.session import run_concurrently
from tillhouse.sources.models import ModelRegistry

LOOKBACK_DAYS = 7


def customers_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver customers by merging the changes above the watermark on each run."""
    return _load_all_runs(spark, data_dir, "customers")


def employees_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver employees by merging the changes above the watermark on each run."""
    return _load_all_runs(spark, data_dir, "employees")


def order_items_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver order lines by merging the changes above the watermark on each run."""
    return _load_all_runs(spark, data_dir, "order_items")


def orders_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver orders by merging the changes above the watermark on each run."""
    return _load_all_runs(spark, data_dir, "orders")


def products_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver products by merging the changes above the watermark on each run."""
    return _load_all_runs(spark, data_dir, "products")


def stores_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver stores by merging the changes above the watermark on each run."""
    return _load_all_runs(spark, data_dir, "stores")


def _load_all_runs(
    spark: SparkSession,
    data_dir: str,
    name: str,
    strategy: layer.LoadStrategy = layer.ABOVE_WATERMARK,
) -> DataFrame:
    changes = Dataset(spark, data_dir).changes[name]
    table = layer.table(create_scratch_warehouse(spark), name)
    for run in RUNS:
        strategy.merge(table, run.sees(changes), get_change_feed(name), run_at=run.at)
    return table.read()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver orders with an initial load, then a full refresh, then an incremental merge."""
    changes = Dataset(spark, data_dir).changes["orders"]
    table = layer.table(create_scratch_warehouse(spark), "orders")
    for run in RUNS:
        incremental.load_above_mark(
            table,
            run.sees(changes),
            get_change_feed("orders"),
            run.at,
            full_refresh=run == JUNE,
        )
    return table.read()


def incremental_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver orders with a one-week lookback to capture watermark ties and moderately late changes."""
    return _load_all_runs(spark, data_dir, "orders", layer.with_lookback(LOOKBACK_DAYS))


def incremental_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver order lines by arrival date so that no late-arriving change is lost."""
    return _load_all_runs(spark, data_dir, "order_items", layer.BY_ARRIVAL)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incrementally loaded silver table with a full refresh from bronze to show what was missed."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    for run in RUNS:
        layer.advance(warehouse, dataset.changes_at(run), run.at)
    before = layer.read(warehouse)
    layer.advance(warehouse, dataset.changes, JULY.at, layer.FULL_REFRESH)
    after = layer.read(warehouse)
    return union_with_label(
        "table_name",
        {
            get_silver_name(name): layer.compare(before[name], after[name], spec.key)
            for name, spec in SOURCES.items()
        },
    )


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the thirteen quality checks on freshly built silver, and report whether downstream layers may be built."""
    warehouse = create_scratch_warehouse(spark)
    layer.advance(warehouse, Dataset(spark, data_dir).changes, JULY.at)
    return layer.gate(layer.read(warehouse))


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all later changes into the June run's customers, labeling each row with its merge action."""
    changes = Dataset(spark, data_dir).changes["customers"]
    feed = get_change_feed("customers")
    table = layer.table(create_scratch_warehouse(spark), "customers")
    target_df = table.replace(
        feed.current_and_keyless(JUNE.sees(changes)).withColumn(
            "merge_action", lit("kept")
        )
    )
    batch_df = merge.classify_merge_actions(
        target_df, feed.current_and_keyless(JUNE.misses(changes)), feed.keys
    )
    return merge.merge_into(table, batch_df, feed.keys)


def cdc_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each order line, with its total change count."""
    return get_change_feed("order_items").current_with_counts(
        Dataset(spark, data_dir).changes["order_items"]
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the order-line feed by removing duplicate and redelivered changes."""
    table = create_scratch_warehouse(spark).table(BRONZE, "order_items_compacted")
    return compaction.compact_into(
        table,
        Dataset(spark, data_dir).changes["order_items"],
        list(ORDER_ITEMS.columns),
    )


def soft_delete_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active periods across soft deletes and reactivations."""
    timeline = get_change_feed("customers").timeline(
        Dataset(spark, data_dir).changes["customers"]
    )
    return deletes.compute_live_periods(timeline, "customer_id")


def hard_delete_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orders that no longer exist in the source, and report the outcome for each order and its lines."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    tables = {name: layer.table(warehouse, name) for name in ("orders", "order_items")}
    orders_before, lines_before = run_concurrently(
        spark, lambda name: tables[name].replace(dataset.current[name]), tables
    )
    deletes.sync_hard_deletes(
        tables["orders"], tables["order_items"], dataset.live_order_keys()
    )
    return deletes.build_deletion_report(
        orders_before,
        lines_before,
        tables["orders"].read(),
        tables["order_items"].read(),
    )


def layer_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five models with different namespace settings, and list the tables that were persisted."""
    current_dfs = Dataset(spark, data_dir).current
    registry = ModelRegistry(create_scratch_warehouse(spark))
    namespaces = {
        "orders": SILVER,
        "order_items": f" {SILVER} ",
        "products": GOLD,
        "customers": None,
    }
    run_concurrently(
        spark,
        lambda name: registry.store(name, current_dfs[name], namespaces[name]),
        namespaces,
    )
    registry.inline("stores", current_dfs["stores"])
    return registry.inventory()


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed order feed by source name, using its declared schema."""
    return Dataset(spark, data_dir).changes["orders"]


def audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the last run's timestamp to the order feed as an audit column."""
    return add_processing_timestamp(
        Dataset(spark, data_dir).changes["orders"], PROCESSED_AT, JULY.at
    )


def fn_current_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the current timestamp to each feed, and count its timestamped rows and distinct timestamps (always one)."""
    timestamped_dfs = {
        name: add_processing_timestamp(df, PROCESSED_AT).select(PROCESSED_AT)
        for name, df in Dataset(spark, data_dir).changes.items()
    }
    counts = count(PROCESSED_AT).alias("stamped_rows"), count_distinct(
        PROCESSED_AT
    ).alias("distinct_stamps")
    return (
        union_with_label("source_table", timestamped_dfs)
        .groupBy("source_table")
        .agg(*counts)
    )


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's watermark, above which the next run would load changes."""
    changes = Dataset(spark, data_dir).changes
    return union_with_label(
        "source_table",
        {
            name: incremental.get_high_water_mark(changes[name], UPDATED_AT)
            for name in SOURCES
        },
    )


def watermark_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order changes strictly above the first run's watermark."""
    changes = Dataset(spark, data_dir).changes["orders"]
    return incremental.filter_above_watermark(changes, MAY.sees(changes), UPDATED_AT)


def fn_coalesce_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest update timestamp, or the sentinel minimum if all its timestamps are null."""
    changes = get_change_feed("orders").keyed(
        Dataset(spark, data_dir).changes["orders"]
    )
    return changes.groupBy("order_id").agg(
        fill_null_timestamp(F.max(UPDATED_AT)).alias("mark")
    )
