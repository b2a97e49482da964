"""Definitions of the retail source tables and the layers built from them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.changes import ChangeFeed
from tillhouse.sources.schema import TableSpec

# DataFrames keyed by source table name: either change feeds or their current rows.
Tables = Mapping[str, DataFrame]

RAW = "raw"
BRONZE = "bronze"
QUARANTINE = "quarantine"
SILVER = "silver_tech"
BUSINESS = "silver_biz"
GOLD = "gold"

UPDATED_AT = "updated_timestamp"

# Metadata columns that the landing job adds to every change.
CHANGE_ID = "change_id"
LOAD_DATE = "load_date"

# Scheduled time of the daily job.
RUN_TIME = time(11)


def _build_source_spec(name: str, **columns: str) -> TableSpec:
    audit_columns = {
        "created_timestamp": "timestamp_ntz",
        UPDATED_AT: "timestamp_ntz",
        "is_active": "varchar(1)",
    }
    return TableSpec(name, key=next(iter(columns)), columns=columns | audit_columns)


# Table schemas as declared by the source system. The first column of each is the primary key.
CUSTOMERS = _build_source_spec(
    "customers",
    customer_id="bigint",
    first_name="varchar(100)",
    last_name="varchar(100)",
    email="varchar(255)",
    phone="varchar(50)",
    city="varchar(100)",
    province="varchar(100)",
    country="varchar(100)",
)
STORES = _build_source_spec(
    "stores",
    store_id="bigint",
    store_name="varchar(255)",
    city="varchar(100)",
    province="varchar(100)",
    country="varchar(100)",
)
PRODUCTS = _build_source_spec(
    "products",
    product_id="bigint",
    product_name="varchar(255)",
    category="varchar(100)",
    brand="varchar(100)",
    price="decimal(10,2)",
)
EMPLOYEES = _build_source_spec(
    "employees",
    employee_id="bigint",
    store_id="bigint",
    first_name="varchar(100)",
    last_name="varchar(100)",
    email="varchar(255)",
    job_title="varchar(100)",
    salary="decimal(10,2)",
)
ORDERS = _build_source_spec(
    "orders",
    order_id="bigint",
    customer_id="bigint",
    store_id="bigint",
    order_timestamp="timestamp_ntz",
    payment_method="varchar(50)",
    order_status="varchar(50)",
    total_amount="decimal(12,2)",
)
ORDER_ITEMS = _build_source_spec(
    "order_items",
    order_item_id="bigint",
    order_id="bigint",
    product_id="bigint",
    quantity="bigint",
    unit_price="decimal(10,2)",
    line_amount="decimal(12,2)",
)
SOURCES = {
    spec.name: spec
    for spec in (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES, ORDERS, ORDER_ITEMS)
}


class ForeignKey(NamedTuple):
    """A column of `table` that references the primary key of the same name in `target`."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("orders", "customer_id", "customers"),
    ForeignKey("orders", "store_id", "stores"),
    ForeignKey("order_items", "order_id", "orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("employees", "store_id", "stores"),
)


def get_change_feed(name: str) -> ChangeFeed:
    """Return a source table's change feed definition: its key and ordering columns."""
    return ChangeFeed((SOURCES[name].key,), UPDATED_AT, CHANGE_ID)


def get_feed_schema(name: str) -> str:
    """Return the DDL schema of a source table's landed changes."""
    return f"{SOURCES[name].ddl}, {CHANGE_ID} bigint, {LOAD_DATE} date"


def get_silver_name(name: str) -> str:
    """Return the silver table name for a source table."""
    return f"{name}_tech"


def get_run_timestamp(run_date: date) -> datetime:
    """Return the fixed processing timestamp for a run date, so that reruns write the same timestamps."""
    return datetime.combine(run_date, RUN_TIME)
