"""The business wide table: orders joined to their customer, lines, products, store and store employees.

Orders have no employee key, so each line fans out to one row per employee of its store. This inflates
sums over the table; use `facts.build_line_fact` for a grain at which amounts are additive.

Each order is stored with an array of lines and an array of employees, which are exploded into every combination on read.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.operators.columns import add_processing_timestamp, filter_any_null
from tillhouse.operators.wide import JoinSpec, build_nested_table, build_wide_table
from tillhouse.plans.retail import Tables
from tillhouse.sources.nested import NestedTable

NAME = "obt_biz"
BUILT_AT = "obt_b_processed_at"
AUDIT_COLUMNS = ("created_timestamp", "updated_timestamp", "is_active", "processed_at")
KEY_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "store_id",
    "employee_id",
    "customer_id",
)

# Output columns for each entity, in order. IDs and unambiguous names are not prefixed.
ORDER = JoinSpec(
    "orders",
    (
        "order_id",
        "store_id",
        "order_timestamp",
        "payment_method",
        "order_status",
        "total_amount",
        *AUDIT_COLUMNS,
        BUILT_AT,
    ),
    prefix="order_",
    prefixed=AUDIT_COLUMNS,
)
CUSTOMER = JoinSpec(
    "customers",
    (
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "city",
        "province",
        "country",
        *AUDIT_COLUMNS,
    ),
    prefix="customer_",
    on={"customer_id": "orders.customer_id"},
)
LINE = JoinSpec(
    "order_items",
    ("order_item_id", "quantity", "unit_price", "line_amount", *AUDIT_COLUMNS),
    prefix="order_item_",
    prefixed=AUDIT_COLUMNS,
    on={"order_id": "orders.order_id"},
    split_by="order_item_id",
)
PRODUCT = JoinSpec(
    "products",
    ("product_id", "product_name", "category", "brand", "price", *AUDIT_COLUMNS),
    prefix="product_",
    prefixed=AUDIT_COLUMNS,
    on={"product_id": "order_items.product_id"},
)
EMPLOYEE = JoinSpec(
    "employees",
    (
        "employee_id",
        "first_name",
        "last_name",
        "email",
        "job_title",
        "salary",
        *AUDIT_COLUMNS,
    ),
    prefix="employee_",
    prefixed=("first_name", "last_name", "email", *AUDIT_COLUMNS),
    on={"store_id": "orders.store_id"},
)
STORE = JoinSpec(
    "stores",
    ("store_name", "city", "province", "country", *AUDIT_COLUMNS),
    prefix="store_",
    on={"store_id": "orders.store_id"},
)
COLUMNS = tuple(
    name
    for spec in (ORDER, CUSTOMER, LINE, PRODUCT, EMPLOYEE, STORE)
    for name in spec.published
)

NESTED_LINES = replace(LINE, nested=True, one_to_one=True)
NESTED_EMPLOYEES = replace(EMPLOYEE, nested=True, split_by="employee_id")

# Employees account for most of each order's data, so join them last, after all shuffles.
JOIN_ORDER = (ORDER, CUSTOMER, NESTED_LINES, PRODUCT, STORE, NESTED_EMPLOYEES)

# One row per order line, including lines with no matching order.
LINE_DETAIL_PARTS = (
    JoinSpec("order_items", ("order_item_id", "quantity", "line_amount")),
    JoinSpec(
        "orders",
        ("order_id", "order_timestamp", "order_status"),
        on={"order_id": "order_items.order_id"},
    ),
    replace(PRODUCT, columns=("product_id", "product_name", "category")),
    replace(CUSTOMER, columns=("customer_id", "city")),
    replace(STORE, columns=("store_id", "store_name", "city")),
)

# Join each order to its store's active employees who were hired on or before the order time.
ACTIVE_EMPLOYEE_PARTS = (
    JoinSpec("orders", ("order_id", "store_id", "order_timestamp", "total_amount")),
    replace(STORE, columns=("store_name",)),
    replace(
        EMPLOYEE,
        columns=("employee_id", "job_title", "created_timestamp"),
        on={"store_id": "stores.store_id"},
        condition="""
            employees.is_active = 'Y'
            AND (employees.created_timestamp IS NULL OR employees.created_timestamp <= orders.order_timestamp)
        """,
    ),
)


def build_business_table(silver: Tables, run_at: datetime | None = None) -> NestedTable:
    """Build the full 58-column wide table, with one row per order, line and employee."""
    return build_nested_table(
        JOIN_ORDER, build_partial_table(silver, JOIN_ORDER, run_at), COLUMNS
    )


def build_partial_table(
    silver: Tables, specs: tuple[JoinSpec, ...], run_at: datetime | None = None
) -> DataFrame:
    """Build the wide table from only the given join specs. The first must be `ORDER`."""
    tables = {spec.table: silver[spec.table] for spec in specs}
    return build_wide_table(
        specs,
        tables
        | {"orders": add_processing_timestamp(tables["orders"], BUILT_AT, run_at)},
    )


def find_rows_with_null_keys(wide_df: DataFrame) -> DataFrame:
    """Return the six key columns of rows where any key is null. These rows have no match in at least one dimension."""
    return filter_any_null(wide_df.select(*KEY_COLUMNS), KEY_COLUMNS)
