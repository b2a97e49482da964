"""The five SCD Type 2 dimensions for the entities in the wide table.

A dimension's members are the distinct values of its columns in the wide table. Entities not linked
to any order are therefore excluded, and an unmatched join produces a row of nulls. When a wide table
is stored, members are read from it so that they are never fresher than it is. Otherwise they are computed
from silver by deduplicating the orders' join keys first, which gives the same rows without building it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.clock import END_OF_TIME
from tillhouse.operators.columns import add_processing_timestamp
from tillhouse.operators.history import Scd2History
from tillhouse.operators.joins import join_one_to_many
from tillhouse.operators.wide import JoinSpec, build_wide_table
from tillhouse.plans.gold import wide
from tillhouse.plans.retail import SOURCES, Tables
from tillhouse.sources.nested import NestedTable
from tillhouse.sources.warehouse import Table

_EMPLOYEE_COLUMNS = wide.EMPLOYEE.published
_EMPLOYEE_COLUMNS.insert(_EMPLOYEE_COLUMNS.index("salary") + 1, "store_id")
_ORDER_AUDIT_COLUMNS = [f"order_{name}" for name in wide.AUDIT_COLUMNS]
_ORDER_ATTRIBUTES = [
    "payment_method",
    "order_status",
    "order_timestamp",
    *_ORDER_AUDIT_COLUMNS,
    wide.BUILT_AT,
]
_ORDER_COLUMNS = ["order_id", "order_item_id", *_ORDER_ATTRIBUTES]
_PRODUCT_COLUMNS = [
    name for name in wide.PRODUCT.published if name != "product_processed_at"
]


@dataclass(frozen=True)
class Dimension:
    """A dimension definition: table name, entity prefix, wide-table columns and processing timestamp column.

    `extract` reads the members from silver. `detail` optionally expands each member into multiple rows.
    """

    name: str
    entity: str
    columns: Sequence[str]
    stamp_column: str
    extract: Callable[[Tables, datetime | None], DataFrame]
    detail: Callable[[Tables, DataFrame], DataFrame] = (
        lambda silver, members_df: members_df
    )

    @property
    def key(self) -> str:
        """The business key column."""
        return f"{self.entity}_id"

    @property
    def history(self) -> Scd2History:
        """The SCD2 configuration, which adds a version whenever a member's updated timestamp increases."""
        return Scd2History(
            (self.key,), f"{self.entity}_updated_timestamp", open_end=END_OF_TIME
        )

    def members(self, silver: Tables, run_at: datetime | None = None) -> DataFrame:
        """Return the current members as a lazy DataFrame that is never stored as its own table."""
        return self.detail(silver, self._stamped(silver, run_at))

    def advance(
        self,
        table: Table,
        silver: Tables,
        run_at: datetime | None = None,
        checkpoint: str | None = None,
    ) -> None:
        """Merge a snapshot of the current members into the SCD2 table."""
        self.history.snapshot(
            table,
            self._stamped(silver, run_at),
            partial(self.detail, silver),
            checkpoint,
        )

    def advance_from_wide(
        self,
        table: Table,
        wide_table: DataFrame | NestedTable,
        run_at: datetime | None = None,
        checkpoint: str | None = None,
    ) -> None:
        """Merge a snapshot of a stored wide table's distinct members into the SCD2 table."""
        members_df = NestedTable.of(wide_table).values(*self.columns).distinct()
        self.history.snapshot(
            table,
            add_processing_timestamp(members_df, self.stamp_column, run_at),
            position=checkpoint,
        )

    def _stamped(self, silver: Tables, run_at: datetime | None) -> DataFrame:
        return add_processing_timestamp(
            self.extract(silver, run_at), self.stamp_column, run_at
        )


def _get_referenced_rows(
    parent_spec: JoinSpec, parent_df: DataFrame, lookup_spec: JoinSpec, silver: Tables
) -> DataFrame:
    keys_df = parent_df.select(*lookup_spec.on).distinct()
    specs = [
        parent_spec,
        replace(
            lookup_spec,
            one_to_one=list(lookup_spec.on) == [SOURCES[lookup_spec.table].key],
        ),
    ]
    return build_wide_table(
        specs,
        {parent_spec.table: keys_df, lookup_spec.table: silver[lookup_spec.table]},
    )


def _extract_customers(silver: Tables, _: datetime | None) -> DataFrame:
    return _get_referenced_rows(
        JoinSpec("orders"), silver["orders"], wide.CUSTOMER, silver
    ).distinct()


def _extract_employees(silver: Tables, _: datetime | None) -> DataFrame:
    return _get_referenced_rows(
        JoinSpec("orders", ("store_id",)), silver["orders"], wide.EMPLOYEE, silver
    ).select(*_EMPLOYEE_COLUMNS)


def _extract_orders(silver: Tables, run_at: datetime | None) -> DataFrame:
    return wide.build_partial_table(silver, (wide.ORDER,), run_at).select(
        "order_id", *_ORDER_ATTRIBUTES
    )


def _add_line_ids(silver: Tables, orders: DataFrame) -> DataFrame:
    lines_df = silver["order_items"].select("order_id", "order_item_id")
    return join_one_to_many(orders, lines_df, "order_id", "order_item_id").select(
        *lines_df.columns, *orders.drop("order_id").columns
    )


def _extract_products(silver: Tables, _: datetime | None) -> DataFrame:
    sold_lines_df = build_wide_table(
        [JoinSpec("orders"), replace(wide.LINE, columns=("product_id",))], silver
    )
    return (
        _get_referenced_rows(
            JoinSpec("order_items"), sold_lines_df, wide.PRODUCT, silver
        )
        .select(*_PRODUCT_COLUMNS)
        .distinct()
    )


def _extract_stores(silver: Tables, _: datetime | None) -> DataFrame:
    return _get_referenced_rows(
        JoinSpec("orders", ("store_id",)), silver["orders"], wide.STORE, silver
    )


CUSTOMERS = Dimension(
    "dim_customers",
    "customer",
    wide.CUSTOMER.published,
    "customers_gold_processed_at",
    _extract_customers,
)
EMPLOYEES = Dimension(
    "dim_employees",
    "employee",
    _EMPLOYEE_COLUMNS,
    "employees_gold_processed_at",
    _extract_employees,
)
ORDERS = Dimension(
    "dim_orders",
    "order",
    _ORDER_COLUMNS,
    "order_gold_processed_at",
    _extract_orders,
    _add_line_ids,
)
PRODUCTS = Dimension(
    "dim_products",
    "product",
    _PRODUCT_COLUMNS,
    "products_gold_processed_at",
    _extract_products,
)
STORES = Dimension(
    "dim_stores",
    "store",
    ["store_id", *wide.STORE.published],
    "stores_gold_processed_at",
    _extract_stores,
)
DIMENSIONS = {
    dimension.name: dimension
    for dimension in (CUSTOMERS, EMPLOYEES, ORDERS, PRODUCTS, STORES)
}
