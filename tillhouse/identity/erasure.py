"""Erasure of customer PII (names, emails and phone numbers) from stored tables without deleting rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import fetch_by_keys
from tillhouse.sources.key_ranges import partition_by_key_range
from tillhouse.sources.nested import NestedTable
from tillhouse.sources.scratch import staged
from tillhouse.sources.sieve import transform_candidates
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.ingest import consolidate_bronze

KEY = "customer_id"
PII_COLUMNS = ("first_name", "last_name", "email", "phone")


def get_pii_columns(table: DataFrame | NestedTable) -> list[str]:
    """Return the PII column names, with or without the wide table's `customer_` prefix."""
    return [
        name for name in table.columns if name.removeprefix("customer_") in PII_COLUMNS
    ]


def has_customer_pii(df: DataFrame) -> bool:
    """Check whether a DataFrame has the customer key and at least one PII column."""
    return KEY in df.columns and bool(get_pii_columns(df))


def count_pii_values(df: DataFrame) -> Column:
    """Count the non-null PII values in each row, including empty strings."""
    return sum(isnotnull(name).cast("bigint") for name in get_pii_columns(df))


def erase_pii(tables: Iterable[Table], customers: DataFrame) -> list[str]:
    """Null out the PII columns for the given `customer_id`s in each table, leaving all other data unchanged.

    Each table is fully rewritten so that it references no older folders. Tables that are already
    self-contained and have nothing to erase are skipped, so an interrupted run can be resumed with
    the same call. Returns the stale folders, which still contain the PII until their owner deletes them.
    """
    stale_folders = []
    with staged(customers.select(KEY).dropna().distinct()) as keys:
        for table in tables:
            nested_table = table.read_nested()
            if not {KEY, *get_pii_columns(nested_table)} <= set(
                nested_table.rows.columns
            ):
                nested_table = NestedTable.of(nested_table.flat())
            df = nested_table.rows
            if (
                table.edition().kept_files
                or not fetch_by_keys(df, keys).where(count_pii_values(df) > 0).isEmpty()
            ):
                table.replace(
                    replace(nested_table, rows=_erased(df, keys)), table.position()
                )
            stale_folders += table.unused_folders()
    return stale_folders


def erase_pii_from_warehouse(warehouse: Warehouse, customers: DataFrame) -> list[str]:
    """Run `erase_pii` on every table with customer PII, including bronze so that a rebuild cannot restore it.

    Returns the files and folders the warehouse no longer references, for their owner to delete.
    """
    change_files = consolidate_bronze(warehouse, "customers")
    return change_files + erase_pii(
        (
            table
            for table in warehouse.tables().values()
            if has_customer_pii(table.read())
        ),
        customers,
    )


def _erased(df: DataFrame, keys: DataFrame) -> DataFrame:
    def nullify_pii(candidates: DataFrame) -> DataFrame:
        masked_columns = {
            name: when(isnull("_erased"), col(name)) for name in get_pii_columns(df)
        }
        return (
            lookup_join(candidates, keys.withColumn("_erased", lit(True)), KEY)
            .withColumns(masked_columns)
            .drop("_erased")
        )

    erased = transform_candidates(df, keys, nullify_pii)
    # Only customer tables are looked up by this key. Sorting orders by it would add an unnecessary shuffle.
    return partition_by_key_range(erased, [KEY]) if df.columns[0] == KEY else erased
