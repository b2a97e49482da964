"""Test file pruning: a small batch should read only a small fraction of the stored rows.

To verify this, the data in every file the batch doesn't need is deliberately corrupted while it runs.
"""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, make_dt_interval

from tests.support import assert_rows, day, create_session_with_settings
from tillhouse.functions.clock import END_OF_TIME, timestamp_or_now
from tillhouse.operators.history import Scd2History
from tillhouse.operators.incremental import load_by_arrival
from tillhouse.operators.merge import fetch_by_keys
from tillhouse.plans.gold.facts import refresh_line_fact
from tillhouse.plans.raw.handover import ingest_raw_to_bronze
from tillhouse.plans.retail import ORDERS, get_change_feed, get_feed_schema
from tillhouse.session import create_local_dataframe
from tillhouse.sources.key_ranges import FILE_BYTES_SETTING, prune_by_key_range
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import SMALL_FILE_SHARE, Warehouse
from tillhouse.streaming import ingest, orders

ROWS, FILE_BYTES = 20_000, 24_000
ID_COLUMNS = ("order_id", "order_item_id", "product_id")

# Keys in the incremental batch: one of the oldest (a late update), a recent one and a new one.
BATCH = (3, ROWS - 1, ROWS + 5)


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(
        create_session_with_settings(spark, {FILE_BYTES_SETTING: str(FILE_BYTES)}),
        str(tmp_path / "warehouse"),
    )


def changes(store, table_name, day_num):
    """Generate one change record per key: all `ROWS` keys on day 1, and only the `BATCH` keys on later days."""
    keys = store.spark.range(ROWS + 9).where(
        col("id") < ROWS if day_num == 1 else col("id").isin(*BATCH)
    )
    columns = {
        **dict.fromkeys(ID_COLUMNS, col("id")),
        **dict.fromkeys(["change_id", "quantity"], col("id") + day_num * 2 * ROWS),
        "updated_timestamp": timestamp_or_now(day(day_num))
        + make_dt_interval(secs=col("id")),
        "load_date": lit(day(day_num).date()),
        "order_status": lit("Pending"),
        "price": lit(day_num).cast("decimal(10,2)"),
    }
    empty = create_local_dataframe(store.spark, [], get_feed_schema(table_name))
    return materialize(
        empty.unionByName(keys.withColumns(columns), allowMissingColumns=True).select(
            empty.columns
        )
    )


@contextmanager
def spoilt(folder, is_needed):
    """Temporarily zero out unneeded Parquet files, except their footers. Yield the fraction of rows corrupted."""
    tables = {path: pq.read_table(path) for path in Path(folder).rglob("*.parquet")}
    originals = {
        path: path.read_bytes()
        for path, rows in tables.items()
        if len(rows) and not is_needed(path, rows)
    }
    for path, content in originals.items():
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
    yield sum(len(tables[path]) for path in originals) / sum(map(len, tables.values()))
    for path, content in originals.items():
        path.write_bytes(content)


def spans_batch_keys(path, rows):
    is_small = path.stat().st_size < FILE_BYTES * SMALL_FILE_SHARE
    keys = rows[0].to_pylist()
    return is_small or any(min(keys) <= key <= max(keys) for key in BATCH)


def test_line_fact_refresh_reads_only_changed_orders_and_includes_second_same_day_batch(
    store,
):
    silver = {name: store.table("silver", name) for name in ("orders", "order_items")}
    fact = store.table("gold", "fact")

    def run_batch(batch_day, run_day):
        for name, table in silver.items():
            load_by_arrival(
                table,
                changes(store, name, batch_day),
                get_change_feed(name),
                "load_date",
                day(run_day),
            )
        refresh_line_fact(fact, *silver.values(), day(run_day).date())

    run_batch(1, run_day=1)
    run_batch(2, run_day=2)
    with spoilt(store.root, spans_batch_keys) as pruned_fraction:
        run_batch(3, run_day=2)
    rebuilt = store.table("gold", "rebuilt")
    refresh_line_fact(rebuilt, *silver.values(), day(3).date())
    assert pruned_fraction > 0.7
    assert_rows(
        fact.read().drop("refreshed_on"), rebuilt.read().drop("refreshed_on").collect()
    )


def test_closed_versions_are_not_rewritten(store):
    history = Scd2History(("order_id",), "updated_timestamp", END_OF_TIME)
    table = store.table("gold", "history")
    for day_num in (1, 2, 3):
        history.snapshot(
            table,
            changes(store, "orders", 1).withColumn(
                "updated_timestamp", timestamp_or_now(day(day_num))
            ),
        )
    assert table.read().count() == 3 * ROWS
    assert (
        table.written_after("00000002")
        .where(col("valid_from") == timestamp_or_now(day(1)))
        .count()
        < ROWS / 4
    )


@pytest.mark.parametrize(
    "key",
    [
        "xxhash64(id)",
        "id * id - 900",
        "string(id)",
        "make_timestamp_ntz(id, 3, 8, 2, 30, 0)",
        "id / 7",
    ],
)
def test_range_pruning_preserves_requested_keys_of_any_type(strained, key):
    stored_df = materialize(
        strained.range(3000).selectExpr(f"IF(id = 0, NULL, {key}) AS key", "id")
    )
    for requested_df in (
        stored_df.where("id % 7 = 0"),
        stored_df.where("id = 0"),
        stored_df.limit(0),
    ):
        assert set(requested_df.collect()) <= set(
            prune_by_key_range(stored_df, requested_df.select("key")).collect()
        )
        assert_rows(
            fetch_by_keys(stored_df, requested_df.select("key")),
            requested_df.dropna().collect(),
        )
