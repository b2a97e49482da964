"""Named queries that check and profile a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tillhouse.audits import consistency, exports, feeds
from tillhouse.audits.rules import LOAD_RULES, ROW_RULES
from tillhouse.operators import quality, sketches
from tillhouse.operators.columns import union_with_label, union_all, filter_any_null
from tillhouse.operators.wide import build_wide_table
from tillhouse.plans.dataset import JULY, JUNE, Dataset, create_scratch_warehouse
from tillhouse.plans.gold import facts, wide
from tillhouse.plans.retail import (
    CHANGE_ID,
    FOREIGN_KEYS,
    GOLD,
    LOAD_DATE,
    SOURCES,
    UPDATED_AT,
    get_change_feed,
)

HOT_KEY_THRESHOLD = 0.01
TRACKED_CUSTOMER_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "city",
    "province",
    "country",
    "is_active",
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingested rows per source."""
    return quality.count_table_rows(Dataset(spark, data_dir).changes)


def _id_columns(table_name: str) -> list[str]:
    return [
        SOURCES[table_name].key,
        *(fk.column for fk in FOREIGN_KEYS if fk.table == table_name),
    ]


def any_null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full order-line change records with a null primary key, order ID or product ID."""
    return filter_any_null(
        Dataset(spark, data_dir).changes["order_items"], _id_columns("order_items")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested changes with a null primary or foreign key, one row per null column."""
    changes = Dataset(spark, data_dir).changes
    return union_with_label(
        "source_table",
        {
            name: feeds.find_null_values(changes[name], _id_columns(name))
            for name in SOURCES
        },
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's duplicate keys, which would make a merge of the raw feed ambiguous."""
    changes = Dataset(spark, data_dir).changes
    return union_with_label(
        "source_table",
        {
            name: feeds.find_duplicate_keys(changes[name], spec)
            for name, spec in SOURCES.items()
        },
    )


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current records that violate a business rule, one row per violation."""
    current = Dataset(spark, data_dir).current
    return union_all(
        current[name].select(
            explode(quality.failed_check_names(rules)).alias("rule_name"),
            lit(name).alias("source_table"),
            col(SOURCES[name].key).alias("key_value"),
            CHANGE_ID,
        )
        for name, rules in ROW_RULES.items()
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate business rules on current rows. An invalid price is an error; other violations are warnings."""
    return quality.gate(Dataset(spark, data_dir).current, ROW_RULES)


def quality_gate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each daily load of orders and order lines against its warning and error thresholds."""
    return quality.run_gate_per_group(
        Dataset(spark, data_dir).changes, LOAD_RULES, LOAD_DATE
    ).drop("column_name")


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, store, order and product keys that current rows reference but that do not exist."""
    current = Dataset(spark, data_dir).current
    return union_all(consistency.find_orphan_keys(current, fk) for fk in FOREIGN_KEYS)


def rows_missing_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current rows that are missing from gold because they do not join to any order."""
    return consistency.find_unreferenced_rows(Dataset(spark, data_dir).current)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header total does not match the sum of their lines."""
    return consistency.find_mismatched_totals(Dataset(spark, data_dir).current)


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much fan-out from the employee join inflates the fact table's row count and revenue per store."""
    current = Dataset(spark, data_dir).current
    parts = [
        part.only(facts.COLUMNS) for part in (wide.ORDER, wide.LINE, wide.EMPLOYEE)
    ]
    fact = (
        create_scratch_warehouse(spark)
        .table(GOLD, facts.NAME)
        .replace(build_wide_table(parts, current))
    )
    return consistency.reconcile_fact(fact, current)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each month's revenue since the June run due to late-arriving orders and corrections."""
    dataset = Dataset(spark, data_dir)
    return consistency.compute_revenue_restatements(
        dataset.current_at(JUNE)["orders"], dataset.current["orders"]
    )


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that are missing or differ between each full CSV export and bronze as of the delivery date."""
    dataset = Dataset(spark, data_dir)
    return exports.reconcile(dataset.archive(), dataset.changes)


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts per source, flagging missed, low-volume and high-volume loads."""
    return feeds.detect_volume_anomalies(Dataset(spark, data_dir).changes)


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes a strict watermark drops per load, with the lookback needed to capture late arrivals."""
    return feeds.audit_watermark_losses(Dataset(spark, data_dir).changes)


def late_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and products that were referenced by facts before being loaded, with the delay in days."""
    changes = Dataset(spark, data_dir).changes
    return union_with_label(
        "entity",
        {
            "customer": feeds.find_late_arriving_members(
                changes["orders"], changes["customers"], "customer_id"
            ),
            "product": feeds.find_late_arriving_members(
                changes["order_items"], changes["products"], "product_id"
            ),
        },
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer attribute change with its timestamp, old value and new value."""
    timeline = get_change_feed("customers").timeline(
        Dataset(spark, data_dir).changes["customers"]
    )
    return feeds.get_column_changes(timeline, "customer_id", TRACKED_CUSTOMER_COLUMNS)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which join key values account for at least 1% of the rows in orders or order lines."""
    changes = Dataset(spark, data_dir).changes
    return union_all(
        sketches.find_heavy_hitters(
            changes[fk.table], fk.column, HOT_KEY_THRESHOLD
        ).select(
            lit(fk.table).alias("source_table"),
            lit(fk.column).alias("column_name"),
            "*",
        )
        for fk in FOREIGN_KEYS
        if fk.table in ("orders", "order_items")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ingested column: row count, null count, maximum string length and approximate distinct count."""
    changes = Dataset(spark, data_dir).changes
    return union_with_label(
        "source_table", {name: sketches.profile(df) for name, df in changes.items()}
    )
