"""Test that tables with nested arrays flatten to the same rows as plain joins. All data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows,
    day,
    create_session_with_settings,
    shuffled,
)
from tillhouse.operators.joins import MAX_ARRAY_ROWS
from tillhouse.operators.skew import SLICE_ROWS_SETTING
from tillhouse.operators.wide import JoinSpec, build_nested_table, build_wide_table
from tillhouse.plans.gold import wide


def count_parquet_rows(data_dir):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(data_dir).rglob("*.parquet")
    )


@pytest.mark.parametrize("slice_rows", ["100", "1000000"])
def test_lines_are_shuffled_once_into_bounded_arrays_regardless_of_order_size(
    spark, slice_rows
):
    session = create_session_with_settings(
        spark, {**NO_BROADCAST_SETTINGS, SLICE_ROWS_SETTING: slice_rows}
    )
    lines = session.range(3000).selectExpr(
        "IF(id < 1000, 0, id) AS order_id", "id AS order_item_id"
    )
    tables = {"orders": session.range(3000).toDF("order_id"), "order_items": lines}
    specs = [
        JoinSpec("orders", ("order_id",)),
        wide.NESTED_LINES.only(["order_item_id"]),
    ]
    table = build_nested_table(specs, build_wide_table(specs, tables), lines.columns)
    with shuffled(session) as shuffle_metrics:
        nested_rows = table.rows.collect()
    assert (
        shuffle_metrics.rows < 6100
        and max(len(row.order_items or ()) for row in nested_rows) == MAX_ARRAY_ROWS
    )
    assert_rows(
        table.flat(), tables["orders"].join(lines, "order_id", "left").collect()
    )
