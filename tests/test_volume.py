"""Tests that jobs shuffle and write no more data than necessary. All test data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count

from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows,
    day,
    create_session_with_settings,
    shuffled,
)
from tests.test_pruning import changes
from tillhouse.identity import erasure
from tillhouse.operators.changes import get_latest_per_key
from tillhouse.operators.history import Scd2History
from tillhouse.operators.incremental import load_by_arrival
from tillhouse.operators.merge import upsert_into
from tillhouse.plans.gold.facts import refresh_line_fact
from tillhouse.plans.retail import get_change_feed
from tillhouse.sources.key_ranges import FILE_BYTES_SETTING
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sieve import transform_candidates, prefilter_by_keys
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.lines import MatchedLines

ROWS = 20_000


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(
        create_session_with_settings(spark, NO_BROADCAST_SETTINGS),
        str(tmp_path / "warehouse"),
    )


@pytest.mark.parametrize(
    "key", ["xxhash64(id)", "string(id)", "date_from_unix_date(int(id))"]
)
def test_prefilter_has_no_false_negatives_or_duplicates(store, key):
    df = materialize(
        store.spark.range(3000).selectExpr(f"IF(id = 0, NULL, {key}) AS key", "id")
    )
    matching_df = df.where("id % 7 = 0")
    keys = matching_df.union(matching_df).select("key")
    candidate_rows = prefilter_by_keys(df, keys).collect()
    assert (
        set(matching_df.collect()) <= set(candidate_rows) and len(candidate_rows) < 500
    )
    assert_rows(
        transform_candidates(df, keys, lambda candidates: candidates), df.collect()
    )


def test_prefilter_matches_keys_of_narrower_type(store):
    df = store.spark.range(10)
    assert_rows(prefilter_by_keys(df, df.selectExpr("int(id) AS id")), df.collect())


def test_erasure_shuffles_only_orders_of_erased_customers(store):
    spark = store.spark
    table = store.table("layer", "orders")
    spark.conf.set(FILE_BYTES_SETTING, "4000")
    table.replace(
        spark.range(ROWS).selectExpr(
            "id AS order_id", "id % 500 AS customer_id", "'x' AS customer_email"
        )
    )
    with shuffled(spark) as volume:
        erasure.erase_pii([table], spark.range(5).toDF("customer_id"))
    assert volume.rows < ROWS / 10
    assert_rows(
        table.read().agg(count("*"), count("customer_email")),
        [(ROWS, ROWS * 99 // 100)],
    )


def test_upsert_does_not_shuffle_unchanged_rows(store):
    spark = store.spark
    table = store.table("layer", "rows")
    table.replace(spark.range(ROWS).selectExpr("id", "0 AS value"))
    with shuffled(spark) as volume:
        upsert_into(
            table, spark.range(0, ROWS + 1, 100).selectExpr("id", "1 AS value"), ["id"]
        )
    assert volume.rows < ROWS / 10
    assert_rows(table.read(), [(key, int(key % 100 == 0)) for key in range(ROWS + 1)])


def test_incremental_line_fact_refresh_shuffles_only_changed_orders(store):
    silver = {name: store.table("silver", name) for name in ("orders", "order_items")}
    fact = store.table("gold", "f")
    for load_day in (1, 2):
        for name, table in silver.items():
            load_by_arrival(
                table,
                changes(store, name, load_day),
                get_change_feed(name),
                "load_date",
                day(load_day),
            )
        with shuffled(store.spark) as volume:
            refresh_line_fact(fact, *silver.values(), day(load_day).date())
    assert volume.rows < ROWS / 10
    assert_rows(
        fact.read().groupBy("refreshed_on").count(),
        [(day(1).date(), ROWS - 2), (day(2).date(), 3)],
    )


def test_line_fact_includes_batch_at_watermark_followed_by_next_day_batch(store):
    silver = {name: store.table("silver", name) for name in ("orders", "order_items")}
    fact = store.table("gold", "f")
    for name, table in silver.items():
        load_by_arrival(
            table, changes(store, name, 1), get_change_feed(name), "load_date", day(1)
        )
    refresh_line_fact(fact, *silver.values(), day(1).date())
    for order_id, load_day in ((3, 1), (ROWS - 1, 2)):
        batch = changes(store, "order_items", 2).where(col("order_id") == order_id)
        load_by_arrival(
            silver["order_items"],
            batch,
            get_change_feed("order_items"),
            "load_date",
            day(load_day),
        )
    refresh_line_fact(fact, *silver.values(), day(2).date())
    assert_rows(
        fact.read().where(col("refreshed_on") == day(2).date()).select("order_id"),
        [(3,), (ROWS - 1,)],
    )


def test_scd2_snapshot_shuffles_source_and_current_keys_once_each(store):
    history = Scd2History(("key",), "changed", one_row_per_key=True)
    table = store.table("gold", "history")
    for day_expr in ("1", "IF(id % 100 = 0, 2, 1)"):
        source = materialize(
            store.spark.range(ROWS).selectExpr(
                f"date_from_unix_date({day_expr}) changed", "nullif(id, 0) key"
            )
        )
        with shuffled(store.spark) as volume:
            history.snapshot(table, get_latest_per_key(source, ["key"], ["changed"]))
    assert (
        volume.rows < 2.2 * ROWS
        and table.read().where("valid_to IS NULL").count() == ROWS
    )
    assert_rows(
        table.read().where("valid_to IS NOT NULL").select("key"),
        zip([None, *range(100, ROWS, 100)]),
    )
