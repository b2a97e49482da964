"""Named queries on customer identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from tillhouse.identity import accounts, erasure
from tillhouse.operators.columns import union_with_label
from tillhouse.plans.dataset import JULY, RUNS, Dataset
from tillhouse.plans.gold import dimensions, wide
from tillhouse.plans.retail import BRONZE, BUSINESS, GOLD
from tillhouse.plans.silver import layer
from tillhouse.plans.silver.deletes import is_live
from tillhouse.sources.scratch import create_scratch_folder, materialize
from tillhouse.sources.warehouse import Table, Warehouse


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email or phone number."""
    return accounts.cluster_customers(Dataset(spark, data_dir).current["customers"])


def customer_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts by fuzzy matching on name and location alone, and assign a person ID."""
    dataset = Dataset(spark, data_dir)
    return accounts.lookalikes(
        dataset.changes["customers"],
        accounts.cluster_customers(dataset.current["customers"]),
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts' PII from four stored layers and count each customer's PII values before and after."""
    dataset = Dataset(spark, data_dir)
    scratch_folder = create_scratch_folder(spark)
    warehouse = _write_customer_layers(dataset, Warehouse(spark, scratch_folder.path))
    closed_accounts = materialize(
        dataset.current["customers"]
        .where(~is_live())
        .select("customer_id", lit(True).alias("erased"))
    )

    counts_before = materialize(
        _count_pii_by_table(warehouse, "values_before").drop("row_count")
    )
    for stale_folder in erasure.erase_pii(warehouse.tables().values(), closed_accounts):
        scratch_folder.remove_part(stale_folder)
    return (
        _count_pii_by_table(warehouse, "values_after")
        .join(counts_before, ["table_name", "customer_id"])
        .join(closed_accounts, "customer_id", "left")
        .fillna({"erased": False})
        .select(
            "table_name",
            "customer_id",
            "erased",
            "row_count",
            "values_before",
            "values_after",
        )
    )


def _write_customer_layers(dataset: Dataset, warehouse: Warehouse) -> Warehouse:
    """Write the bronze, silver and dimension tables for customers, plus the wide table, as of the final run."""
    warehouse.table(BRONZE, "bronze_customers").replace(dataset.changes["customers"])
    for run in RUNS:
        layer.advance(warehouse, dataset.changes_at(run), run.at, names=["customers"])
        dimensions.CUSTOMERS.advance(
            warehouse.table(GOLD, dimensions.CUSTOMERS.name),
            dataset.silver_at(run),
            run.at,
        )
    warehouse.table(BUSINESS, wide.NAME).replace(
        wide.build_business_table(dataset.silver_at(JULY), JULY.at)
    )
    return warehouse


def _count_pii_by_table(warehouse: Warehouse, output_col: str) -> DataFrame:
    def count_by_customer(table: Table) -> DataFrame:
        nested_table = table.read_nested()
        df = nested_table.select(
            "customer_id", *erasure.get_pii_columns(nested_table)
        ).flat()
        by_customer = df.where(isnotnull("customer_id")).groupBy("customer_id")
        return by_customer.agg(
            count("*").alias("row_count"),
            F.sum(erasure.count_pii_values(df)).alias(output_col),
        )

    return union_with_label(
        "table_name",
        {
            name: count_by_customer(table)
            for (_, name), table in warehouse.tables().items()
        },
    )
