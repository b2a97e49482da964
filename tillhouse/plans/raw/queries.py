"""Named queries for the raw layer. They restore a dataset's archived deliveries as files and load them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from tillhouse.operators import quality
from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.dataset import (
    Dataset,
    restore_scratch_deliveries,
    create_scratch_landing,
    create_scratch_warehouse,
)
from tillhouse.plans.raw import bootstrap, handover
from tillhouse.plans.retail import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    RAW,
    SOURCES,
    UPDATED_AT,
)
from tillhouse.session import create_local_dataframe
from tillhouse.sources import archive as archives
from tillhouse.sources import csv_rules
from tillhouse.sources.deliveries import Delivery
from tillhouse.sources.schema import TableSpec
from tillhouse.sources.scratch import create_scratch_folder, materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import ingest

log = logging.getLogger(__name__)

_DELIVERY_TABLE_KEYS = ["delivery_date", "source_table"]
_LOAD_REPORT_SCHEMA = "delivery_date date, source_table string, status string, stored_rows bigint, max_updated timestamp_ntz"
_NOT_EMPTY_REPORT_SCHEMA = (
    "delivery_date date, source_table string, load_status string, status string"
)

_Loader = Callable[[Warehouse, Delivery], dict[str, str]]


def bootstrap_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries sequentially into the same raw tables, and report table statistics after each load."""
    archive = Dataset(spark, data_dir).archive()
    return (
        _build_load_report(archive, bootstrap.load_delivery)
        .join(_count_records(archive), _DELIVERY_TABLE_KEYS, "left")
        .fillna({"record_count": 0})
        .select(
            *_DELIVERY_TABLE_KEYS,
            "status",
            "record_count",
            "stored_rows",
            "max_updated",
        )
    )


def bootstrap_load_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the raw tables for each delivery, and report table statistics after each load."""
    return _build_load_report(
        Dataset(spark, data_dir).archive(), bootstrap.recreate_from_delivery
    )


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file and byte counts per delivery and expected table, flagging missing tables."""
    archive = Dataset(spark, data_dir).archive()
    root = f"{create_scratch_folder(spark).path}/deliveries"
    archives.restore_verbatim(archive, root)
    deliveries = archives.delivery(root)
    file_stats_df = (
        deliveries.list_files(spark, SOURCES)
        .groupBy(
            archives.extract_delivery_date("path").alias("delivery_date"),
            "source_table",
        )
        .agg(
            count_distinct(deliveries.name_of("path")).alias("file_count"),
            F.sum("length").alias("byte_count"),
        )
    )
    return (
        _get_expected_tables(archive)
        .join(file_stats_df, _DELIVERY_TABLE_KEYS, "left")
        .fillna(0)
        .withColumn("missing", col("file_count") == 0)
    )


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid order-line records from all deliveries as typed rows."""
    return _scan(Dataset(spark, data_dir).archive(), ORDER_ITEMS)


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid customer records from all deliveries, preserving quoted commas, quotes and line breaks."""
    return _scan(Dataset(spark, data_dir).archive(), CUSTOMERS)


def schema_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered record or value that violates its schema, with the reason."""
    records = Dataset(spark, data_dir).archive().where("record_no <> 0")
    violations_df = csv_rules.violations(
        records, "source_table", "record_text", list(SOURCES.values())
    )
    return violations_df.select(
        "record_id", "source_table", "column_name", "reason", "raw_value"
    )


def truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite raw orders with each delivery in turn, and return the rows of the last fully valid one."""
    archive = (
        Dataset(spark, data_dir).archive().where(col("source_table") == ORDERS.name)
    )
    warehouse = create_scratch_warehouse(spark)
    root = restore_scratch_deliveries(archive)
    bootstrap.create_tables(warehouse)
    for delivery_date in archives.list_delivery_dates(archive):
        bootstrap.load_table(
            warehouse, archives.delivery(root, delivery_date), ORDERS.name
        )
    return warehouse.table(RAW, ORDERS.name).read()


def raw_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze order feed from full snapshots alone, appending the new rows of each loaded delivery."""
    archive = (
        Dataset(spark, data_dir).archive().where(col("source_table") == ORDERS.name)
    )
    warehouse = create_scratch_warehouse(spark)
    landing = create_scratch_landing(spark)
    root = restore_scratch_deliveries(archive)
    for delivery_date in archives.list_delivery_dates(archive):
        if (
            bootstrap.load_table(
                warehouse, archives.delivery(root, delivery_date), ORDERS.name
            )
            == bootstrap.LOADED
        ):
            handover.ingest_raw_to_bronze(
                warehouse, landing, delivery_date, [ORDERS.name]
            )
    ingest.ingest(landing, warehouse, [ORDERS.name])
    return ingest.read_bronze(warehouse, ORDERS.name)


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery in turn, and report a failure for each table left empty, regardless of the cause."""
    results = _load_deliveries(
        Dataset(spark, data_dir).archive(), bootstrap.load_delivery
    )
    reports = (
        quality.run_checks(
            bootstrap.stored(result.warehouse, name), [quality.not_empty()]
        ).select(*result.labels(name, status="load_status"), "status")
        for result in results
        for name in SOURCES
    )
    return union_all(
        [create_local_dataframe(spark, [], _NOT_EMPTY_REPORT_SCHEMA), *reports]
    )


def load_refusal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery in turn, and report failures: missing tables, invalid values by file, and empty tables."""
    archive = Dataset(spark, data_dir).archive()
    reports = (
        bootstrap.diagnose_load_failures(
            result.warehouse, result.delivery, result.statuses
        ).withColumn("delivery_date", lit(result.day))
        for result in _load_deliveries(archive, bootstrap.load_delivery)
    )
    findings_df = union_all(
        [
            create_local_dataframe(
                spark, [], f"delivery_date date, {bootstrap.FINDINGS_SCHEMA}"
            ),
            *reports,
        ]
    )
    file_names_df = (
        archive.select("file_name")
        .distinct()
        .withColumn("restored_as", archives.restored_file_name())
    )
    return lookup_join(
        findings_df.withColumnRenamed("file_name", "restored_as"),
        file_names_df,
        "restored_as",
    ).select(findings_df.columns)


def _get_expected_tables(archive: DataFrame) -> DataFrame:
    return (
        archive.select("delivery_date")
        .distinct()
        .withColumn("source_table", explode(lit(list(SOURCES))))
    )


def _count_records(archive: DataFrame) -> DataFrame:
    return (
        archive.where("record_no <> 0")
        .groupBy(*_DELIVERY_TABLE_KEYS)
        .agg(count("*").alias("record_count"))
    )


class _LoadResult(NamedTuple):
    day: date
    warehouse: Warehouse
    delivery: Delivery
    statuses: dict[str, str]

    def labels(self, name: str, status: str = "status") -> list[Column]:
        """Return the delivery date, table name and load status as literal columns for a report row."""
        values = {
            "delivery_date": self.day,
            "source_table": name,
            status: self.statuses[name],
        }
        return [lit(value).alias(column_name) for column_name, value in values.items()]


def _load_deliveries(archive: DataFrame, load: _Loader) -> Iterator[_LoadResult]:
    """Lazily load the deliveries into one warehouse, yielding a result after each."""
    warehouse = create_scratch_warehouse(archive.sparkSession)
    root = restore_scratch_deliveries(archive)
    for delivery_date in archives.list_delivery_dates(archive):
        delivery = archives.delivery(root, delivery_date)
        yield _LoadResult(delivery_date, warehouse, delivery, load(warehouse, delivery))


def _build_load_report(archive: DataFrame, loader: _Loader) -> DataFrame:
    aggregates = count("*").alias("stored_rows"), F.max(UPDATED_AT).alias("max_updated")
    reports = (
        bootstrap.stored(result.warehouse, name).select(
            *result.labels(name), *aggregates
        )
        for result in _load_deliveries(archive, loader)
        for name in SOURCES
    )
    return union_all(
        [
            create_local_dataframe(archive.sparkSession, [], _LOAD_REPORT_SCHEMA),
            *reports,
        ]
    )


def _scan(archive: DataFrame, spec: TableSpec) -> DataFrame:
    spark = archive.sparkSession
    deliveries = archives.delivery(
        restore_scratch_deliveries(archive.where(col("source_table") == spec.name))
    )
    if deliveries.missing_tables(spark, [spec.name]):
        return create_local_dataframe(spark, [], f"delivery_date date, {spec.ddl}")
    scan = bootstrap.ValidatedScan(deliveries.records(spark, spec, multiline=True))
    valid_df = materialize(
        scan.good.select(
            archives.extract_delivery_date("file").alias("delivery_date"), *spec.columns
        )
    )
    valid_count, invalid_count = scan.tally()
    log.log(
        logging.WARNING if invalid_count else logging.INFO,
        "%s: %d good records, %d bad ones left out",
        spec.name,
        valid_count,
        invalid_count,
    )
    return valid_df
