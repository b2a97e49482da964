"""Exactly-once ingestion of raw change files from the landing zone into bronze.

Bronze is partitioned by month, so reads of recent changes or loads skip older files. Each change is
partitioned by the later of its load date and change date. The partition value is therefore an upper bound
on both, even when a source's clock runs ahead.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date
from posixpath import basename

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, month, year

from tillhouse.functions.clock import day_of, fill_null_timestamp
from tillhouse.plans.retail import (
    BRONZE,
    LOAD_DATE,
    SOURCES,
    UPDATED_AT,
    get_feed_schema,
)
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.job import CHECKPOINTS
from tillhouse.streaming.landing import Landing

# Spark cannot push TIMESTAMP_NTZ predicates down to Parquet, so the change date is also stored for data skipping.
CHANGED_ON = "_changed_on"
MONTH_PARTITION = "filed_month"


def ingest(
    landing: Landing, warehouse: Warehouse, source_names: Iterable[str] = SOURCES
) -> None:
    """Append all unprocessed landing files to bronze, then stop.

    The checkpoint tracks processed files and the file sink logs committed ones, so an interruption
    never loses or duplicates rows. Each load writes separate files, whose Parquet statistics let
    incremental reads skip older files in the same month partition.
    """

    def ingest_source(name: str) -> None:
        folder = warehouse.path(BRONZE, name)
        changes_df = landing.stream(name).withColumn(
            CHANGED_ON, fill_null_timestamp(day_of(UPDATED_AT))
        )
        writer = changes_df.withColumn(
            MONTH_PARTITION, _to_month_key(greatest(CHANGED_ON, LOAD_DATE))
        ).writeStream
        # Spark ignores files stored alongside partition folders, so an unpartitioned table must stay unpartitioned.
        if not files.glob_exists(warehouse.spark, f"{folder}/*.parquet"):
            writer = writer.partitionBy(MONTH_PARTITION)
        writer.trigger(availableNow=True).start(
            folder,
            "parquet",
            checkpointLocation=warehouse.path(CHECKPOINTS, f"ingest_{name}"),
        ).awaitTermination()

    run_concurrently(warehouse.spark, ingest_source, source_names)


def read_bronze(
    warehouse: Warehouse,
    name: str,
    changed_since: date | None = None,
    loaded_since: date | None = None,
) -> DataFrame:
    """Read a source's ingested changes, optionally pruned by inclusive start dates. Older rows may still appear."""
    df = _read_ingested(warehouse, name)
    consolidated_table = _settled(warehouse, name)
    if consolidated_table.exists():
        df = _filter_unconsolidated(df, consolidated_table).unionByName(
            consolidated_table.read()
        )
    for column, start_date in ((CHANGED_ON, changed_since), (LOAD_DATE, loaded_since)):
        if start_date is not None:
            df = df.where(
                _is_on_or_after(column, lit(start_date))
                & _is_on_or_after(MONTH_PARTITION, _to_month_key(lit(start_date)))
            )
    return df.drop(CHANGED_ON, MONTH_PARTITION)


def consolidate_bronze(warehouse: Warehouse, name: str) -> list[str]:
    """Consolidate a source's ingested changes into a versioned table, which unlike file sink output can be rewritten.

    `read_bronze` returns the same rows before and after. Returns the paths it no longer reads, for the
    caller to delete. An interrupted call has no effect, and a rerun processes only new files.
    """
    spark = warehouse.spark
    folder = warehouse.path(BRONZE, name)
    if not files.glob_exists(spark, folder):
        return []
    df = _read_ingested(warehouse, name)
    consolidated_table = _settled(warehouse, name)
    ingested_files = {basename(path) for path in df.inputFiles()}
    position = json.dumps(sorted(ingested_files))
    if position != consolidated_table.position():
        consolidated_table.append(
            _filter_unconsolidated(df, consolidated_table), position
        )
    existing_files = files.glob_sizes(spark, f"{folder}/*.parquet") | files.glob_sizes(
        spark, f"{folder}/{MONTH_PARTITION}=*/*.parquet"
    )
    return [path for path in existing_files if basename(path) in ingested_files]


def _read_ingested(warehouse: Warehouse, name: str) -> DataFrame:
    schema = f"{get_feed_schema(name)}, {CHANGED_ON} date, {MONTH_PARTITION} int"
    return warehouse.spark.read.schema(schema).parquet(warehouse.path(BRONZE, name))


def _settled(warehouse: Warehouse, name: str) -> Table:
    """Return the source's consolidated table, whose position lists the ingested files it replaces."""
    return warehouse.table(BRONZE, f"{name}_settled")


def _filter_unconsolidated(
    ingested_df: DataFrame, consolidated_table: Table
) -> DataFrame:
    """Exclude already consolidated files. Spark prunes them from the file listing, so they are never opened."""
    return ingested_df.where(
        ~col("_metadata.file_name").isin(
            json.loads(consolidated_table.position() or "[]")
        )
    )


def _to_month_key(date_column: Column) -> Column:
    return year(date_column) * 100 + month(date_column)


def _is_on_or_after(column: str, lower_bound: Column) -> Column:
    """Build a lower-bound predicate that accepts nulls, so files written without the column are read in full."""
    return (col(column) >= lower_bound) | isnull(column)
