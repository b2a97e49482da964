"""Small synthetic test datasets. All names, addresses and phone numbers are fictitious.

The edge-case tables are far dirtier than a real feed: few keys with many changes, tied and null
timestamps, duplicates, late arrivals, orphaned foreign keys, and one hot key in every key column.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plans.dataset import ARCHIVE_SCHEMA, JUNE, KEY_LIST_SCHEMA
from tillhouse.plans.retail import SOURCES, UPDATED_AT, get_feed_schema
from tillhouse.sources.schema import TableSpec

Rows = list[dict]

SCHEMAS = {
    **{f"bronze_{name}": get_feed_schema(name) for name in SOURCES},
    "csv_records": ARCHIVE_SCHEMA,
    "live_order_keys": KEY_LIST_SCHEMA,
}
KEY_COUNTS = {
    "customer_id": 30,
    "store_id": 6,
    "product_id": 14,
    "employee_id": 10,
    "order_id": 70,
    "order_item_id": 220,
}
TEXT_VALUES_BY_COLUMN = {
    "is_active": ["Y", "Y", "Y", "y", "N", "n", ""],
    "order_status": [
        "Pending",
        "Pending",
        " pending ",
        "Shipped",
        "Completed",
        "CANCELLED ",
        "Cancelled",
        "",
    ],
    "email": [
        "",
        " ",
        " A1@Example.test ",
        *(f"a{number}@example.test" for number in range(25)),
    ],
    "phone": [
        "",
        "n/a",
        "(555) 0101",
        *(f"555-01{number:02d}" for number in range(25)),
    ],
}
DEFAULT_TEXT_VALUES = [
    "Alder",
    "alder ",
    "Brûlé",
    'say "hi", then',
    "back\\slash",
    "NULL",
    "🙂",
    "",
]


def write_table(path: Path, rows: Sequence[Mapping], ddl: str) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl))), path
    )


def write_dataset(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write a dataset for the named queries. Omitted tables are written with no rows."""
    for name, ddl in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), ddl)
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate all tables of a dataset. Rows that fail silver quality checks arrive only in the last run."""
    rng = random.Random(seed)
    live_order_ids = [*rng.choices(range(KEY_COUNTS["order_id"] + 5), k=120), None]
    return {
        **{f"bronze_{name}": _feed(rng, spec) for name, spec in SOURCES.items()},
        "csv_records": _generate_archive(rng),
        "live_order_keys": [
            {"order_id": key, "listed_date": date(2026, 7, 1)} for key in live_order_ids
        ],
    }


def generate_sales_tables(seed: int = 2) -> dict[str, Rows]:
    """Generate a year of sales with learnable patterns, mixed with the edge-case rows.

    A product's name predicts its category, each customer has a purchase frequency and a preferred
    category, and orders paid by invoice are cancelled more often.
    """
    rng = random.Random(seed)
    tables = generate_edge_case_tables()

    def append_row(table_name: str, **row: object) -> int:
        feed = tables[f"bronze_{table_name}"]
        key = 10_000 + len(feed)
        feed.append(
            {
                SOURCES[table_name].key: key,
                "change_id": key,
                "load_date": JUNE.day,
                **row,
            }
        )
        return key

    def generate_timestamp() -> datetime:
        return datetime(2025, 7, 1) + timedelta(minutes=rng.randrange(365 * 24 * 60))

    products_by_category = {
        category: [] for category in ("Garden", "Kitchen", "Toys", "Sport")
    }
    for category in rng.choices(list(products_by_category), k=400):
        name = f"{rng.choice(['Big', 'small', 'ECO'])} {category[:3]}{rng.randrange(5)}"
        products_by_category[category].append(
            append_row(
                "products",
                product_name=name,
                category=category,
                created_timestamp=generate_timestamp(),
            )
        )

    for customer_id in range(100, 800):
        product_ids = rng.choice(list(products_by_category.values()))
        for _ in range(rng.choice([1, 1, 2, 4, 20])):
            method = rng.choice(["card", "cash", "invoice", None])
            order_id = append_row(
                "orders",
                customer_id=customer_id,
                store_id=rng.choice([1, 1, 2, 3]),
                order_timestamp=generate_timestamp(),
                payment_method=method,
                order_status=(
                    "Cancelled"
                    if rng.random() < (0.4 if method == "invoice" else 0.05)
                    else "Completed"
                ),
                total_amount=Decimal(rng.randrange(100, 20_000)) / 100,
            )
            for product_id in rng.choices(
                product_ids, [1 / rank for rank in range(1, len(product_ids) + 1)], k=2
            ):
                append_row(
                    "order_items",
                    order_id=order_id,
                    product_id=product_id,
                    quantity=rng.randrange(1, 4),
                )
    return tables


def _generate_value(rng: random.Random, column: str, data_type: str) -> object:
    if rng.random() < 0.08:
        return None
    if column in KEY_COUNTS:
        return 1 if rng.random() < 0.3 else rng.randrange(-1, KEY_COUNTS[column])
    if data_type == "bigint":
        return rng.randrange(-1, 6)
    if data_type.startswith("decimal"):
        return Decimal(
            rng.choice(["-1.50", "0.00", "2.25", "2.25", "4.50", "9.00", "99999999.99"])
        )
    if data_type == "timestamp_ntz":
        return datetime(2026, 3, 20) + timedelta(
            days=3 * rng.randrange(36), microseconds=rng.choice([0, 0, 0, 1])
        )
    return rng.choice(TEXT_VALUES_BY_COLUMN.get(column, DEFAULT_TEXT_VALUES))


def _generate_source_row(rng: random.Random, spec: TableSpec) -> dict:
    return {
        column: _generate_value(rng, column, data_type)
        for column, data_type in spec.columns.items()
    }


def _feed(rng: random.Random, spec: TableSpec) -> Rows:
    changes = [_generate_source_row(rng, spec) for _ in range(4 * KEY_COUNTS[spec.key])]
    changes += [
        dict(duplicate) for duplicate in rng.sample(changes, len(changes) // 10)
    ]
    rng.shuffle(changes)
    for change_id, change in enumerate(changes):
        event_date = (
            change[UPDATED_AT] or datetime(2026, rng.randrange(4, 7), 15)
        ).date()
        load_date = event_date + timedelta(days=rng.choice([0, 0, 1, 5, 9, 40]))
        if change[spec.key] is None or (
            change.get("price") is not None and change["price"] <= 0
        ):
            load_date = max(load_date, JUNE.day + timedelta(days=1))
        change.update(change_id=change_id, load_date=load_date)
    return changes + rng.sample(changes, len(changes) // 10)


def _to_csv_record(row: dict) -> str:
    def format_field(value: object) -> str:
        text = (
            f"{value:%Y-%m-%d %H:%M:%S}"
            if isinstance(value, datetime)
            else "" if value is None else str(value)
        )
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",\n') else text

    return ",".join(map(format_field, row.values()))


def _generate_archive(rng: random.Random) -> Rows:
    """Generate three deliveries: one valid, one missing a table, and one with malformed and empty tables."""
    first, second, third = (date(2025, 7, day) for day in (1, 8, 15))
    files = {
        (day, name, f"{name}_{part}.csv"): [
            _to_csv_record(_generate_source_row(rng, spec)) for _ in range(8)
        ]
        for day in (first, second, third)
        for name, spec in SOURCES.items()
        for part in range(2 if name.startswith("order") else 1)
    }
    del files[second, "stores", "stores_0.csv"]
    files[third, "employees", "employees_0.csv"] = []
    files[third, "returns", "returns.csv"] = ["1,2"]
    files[third, "orders", "orders (copy).txt"] = (
        files[first, "orders", "orders_0.csv"] * 2
    )
    customer, order_item = (
        _generate_source_row(rng, SOURCES[name])
        for name in ("customers", "order_items")
    )
    files[first, "customers", "customers_0.csv"].insert(
        3, _to_csv_record(customer | {"last_name": 'one\n\n"two",\nthree'})
    )

    # These records are intentionally malformed.
    files[third, "order_items", "order_items_1.csv"][2:2] = [
        _to_csv_record(order_item | {"quantity": "1e3", "unit_price": "123456789"}),
        _to_csv_record(order_item | {"is_active": "Y\r"}),
        _to_csv_record(order_item) + ",",
        '7,"unclosed',
        "",
    ]
    return build_archive(files)


def build_archive(files: Mapping[tuple[date, str, str], Sequence[str]]) -> Rows:
    """Build archive rows from CSV records keyed by delivery date, table and file name, adding a header per file."""
    records = [
        {
            "delivery_date": day,
            "source_table": name,
            "file_name": file,
            "record_no": record_no,
            "record_text": text,
        }
        for (day, name, file), texts in files.items()
        for record_no, text in enumerate(["the,header", *texts])
    ]
    return [
        record | {"record_id": record_id} for record_id, record in enumerate(records)
    ]
