"""Test the sketch-based approximate queries against exact counts."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.comparison import run_sql
from tests.support import assert_rows
from tillhouse.audits import queries as audits
from tillhouse.operators import sketches
from tillhouse.plans.retail import SOURCES
from tillhouse.reports import queries as reports


def read_bronze_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/bronze_{table_name}.parquet")


def test_column_profiles(spark, trading_data):
    profiles = {
        row[:2]: row
        for row in audits.approx_column_profile(spark, trading_data).collect()
    }
    for name in SOURCES:
        table = read_bronze_table(trading_data, name)
        for column, values in zip(table.column_names, table.columns, strict=True):
            profile = profiles.pop((name, column))
            distinct_count = pc.count_distinct(values).as_py()
            max_length = (
                pc.max(pc.utf8_length(values)).as_py()
                if values.type == "string"
                else None
            )
            assert profile[2:5] == (len(values), values.null_count, max_length)
            assert abs(profile.approx_distinct - distinct_count) <= max(
                2, 0.05 * distinct_count
            )
    assert not profiles


def test_hot_keys(spark, trading_data):
    hot_keys = audits.approx_hot_keys(spark, trading_data).collect()
    for name, columns in {
        "orders": ["customer_id", "store_id"],
        "order_items": ["order_id", "product_id"],
    }.items():
        for column in columns:
            counts = (
                read_bronze_table(trading_data, name)[column]
                .drop_null()
                .to_pandas()
                .value_counts()
            )
            total, reported = counts.sum(), [
                row for row in hot_keys if row[:2] == (name, column)
            ]
            keys = {row.key_value for row in reported}
            assert (
                set(counts[counts >= 0.01 * total].index)
                <= keys
                <= set(counts[counts >= 0.005 * total].index)
            )
            for row in reported:
                assert row.total_rows == total
                assert abs(row.approx_rows - counts[row.key_value]) <= 0.005 * total


def test_sketches_handle_more_partitions_than_merge_groups_and_empty_input(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "TEAMS", 4)
    df = spark.range(0, 300, numPartitions=11).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert_rows(sketches.find_heavy_hitters(df, "key", 0.1), [(-1, 100, 200)])
    assert_rows(sketches.profile(df), [("key", 300, 100, None, 101)])
    assert_rows(sketches.find_heavy_hitters(df.where("key > 300"), "key", 0.1), [])
    assert_rows(sketches.profile(df.where("key > 300")), [("key", 0, 0, None, 0)])


def test_distinct_customers_at_every_cube_level(spark, trading_data):
    sql = """
        SELECT orders, buyers, order_count, approx_customers
        FROM (
            SELECT store_id, date_trunc('month', order_timestamp)::DATE AS month,
                   count(*) AS orders, count(DISTINCT customer_id) AS buyers
            FROM current_orders
            WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL
            GROUP BY CUBE (store_id, month)
        ) t
        FULL JOIN result r ON r.store_id IS NOT DISTINCT FROM t.store_id AND order_month IS NOT DISTINCT FROM month
    """
    joined = run_sql(
        trading_data,
        sql,
        result=reports.approx_distinct_customers(spark, trading_data).toArrow(),
    )
    assert (joined.order_count == joined.orders).all()
    assert (
        (joined.approx_customers - joined.buyers).abs()
        <= np.maximum(2, 0.05 * joined.buyers)
    ).all()


def test_order_value_quantiles(spark, trading_data):
    sql = """
        SELECT amounts, order_count, p50, p90, p99
        FROM (
            SELECT store_id, list(total_amount) AS amounts FROM current_orders WHERE total_amount NOTNULL GROUP BY 1
        ) t
        FULL JOIN result r ON r.store_id IS NOT DISTINCT FROM t.store_id
    """
    result = reports.approx_order_value_quantiles(spark, trading_data).toArrow()
    for amounts, count, *estimates in run_sql(
        trading_data, sql, result=result
    ).itertuples(index=False):
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = np.flatnonzero(np.sort(amounts) == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= count / 500 + 1
