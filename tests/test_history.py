"""Test SCD Type 2 snapshot versioning, integrity checks and schema evolution."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import SimulatedCrash, assert_rows, day, stopping
from tillhouse.functions.clock import END_OF_TIME
from tillhouse.operators.changes import ChangeFeed
from tillhouse.operators.evolution import merge_with_history
from tillhouse.operators.history import Scd2History
from tillhouse.operators.quality import CheckFailedError

SCHEMA = "key string, time timestamp_ntz, note string"


@pytest.mark.parametrize(
    ("open_end", "end"), [(None, None), (END_OF_TIME, datetime(9999, 12, 31))]
)
def test_snapshot_creates_version_only_for_strictly_later_timestamp(
    spark, table, open_end, end
):
    timestamps = {
        "later": (day(1), day(2)),
        "equal": (day(1), day(1)),
        "earlier": (day(2), day(1)),
        "lost its time": (day(1), None),
        "had no time": (None, day(2)),
        None: (None, None),
    }
    first_batch = [(key, before, "old") for key, (before, _) in timestamps.items()] + [
        ("gone", day(1), "old")
    ]
    second_batch = [(key, after, "new") for key, (_, after) in timestamps.items()] + [
        ("added", day(2), "new")
    ]
    history = Scd2History(("key",), "time", open_end)
    for batch in (first_batch, second_batch):
        history.snapshot(table, spark.createDataFrame(batch, SCHEMA))

    old_rows = [
        (key, "old", time, day(2) if key == "later" else end)
        for key, time, _ in first_batch
    ]
    assert_rows(
        table.read().drop("time"),
        [*old_rows, ("later", "new", day(2), end), ("added", "new", day(2), end)],
    )

    table_version = table.edition()
    history.snapshot(table, spark.createDataFrame(second_batch, SCHEMA))
    assert table.edition() == table_version


def test_rows_with_same_key_are_versioned_together(spark, table):
    history = Scd2History(("key",), "time", valid_from="since", valid_to="until")
    for day_num, lines in [(1, "ab"), (1, "abc"), (2, "bc"), (3, "c")]:
        history.snapshot(
            table,
            spark.createDataFrame(
                [("order", day(day_num), line) for line in lines], SCHEMA
            ),
        )
    closed = [
        (line, day(day_num), day(day_num + 1))
        for day_num, lines in [(1, "ab"), (2, "bc")]
        for line in lines
    ]
    assert_rows(
        table.read().select("note", "since", "until"), [*closed, ("c", day(3), None)]
    )


def test_counts_each_type_of_integrity_violation(spark):
    periods = {
        "sound": [(day(1), day(2)), (day(2), None)],
        "open twice": [(day(1), None), (day(2), None)],
        "never open": [(day(1), day(2))],
        "no start": [(None, None)],
        "backward": [(day(2), day(2)), (day(3), day(1)), (day(1), None)],
        "overlapping": [(day(1), day(9)), (day(2), day(3)), (day(4), None)],
    }
    rows = [
        (key, i, *period) for key in periods for i, period in enumerate(periods[key])
    ]
    versions = spark.createDataFrame(
        rows, "key string, number int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    expected = [
        ("open twice", 2, 2, 0, 0, 1),
        ("never open", 1, 0, 0, 0, 0),
        ("no start", 1, 1, 1, 0, 0),
        ("backward", 3, 1, 0, 2, 0),
        ("overlapping", 3, 1, 0, 0, 2),
    ]
    assert_rows(Scd2History(("key",), "time").faults(versions, "number"), expected)


def test_schema_evolution_allows_added_and_missing_columns_but_rejects_type_changes(
    spark, warehouse
):
    current_table = warehouse.table("silver", "rows")
    history_table = warehouse.table("gold", "rows")
    feed = ChangeFeed(("key",), "time", "time")
    history = Scd2History(("key",), "time")

    def merge_batch(columns_ddl, *rows):
        batch_df = spark.createDataFrame(rows, f"key int, time int, {columns_ddl}")
        return merge_with_history(current_table, history_table, batch_df, feed, history)

    assert merge_batch("old string", (1, 1, "a"), (2, 1, "b")) == ([], [])
    assert merge_batch("old string, new string", (1, 1, "a", "unseen")) == (["new"], [])
    with stopping(after=1), pytest.raises(SimulatedCrash):
        merge_batch("new string", (2, 2, "c"))
    assert_rows(history_table.read(), [(1, 1, "a", 1, None), (2, 1, "b", 1, None)])

    assert merge_batch("new string", (2, 2, "c")) == ([], ["old"])
    assert_rows(current_table.read(), [(1, 1, "a", None), (2, 2, None, "c")])
    expected = [(1, "a", None, None), (2, "b", None, 2), (2, None, "c", None)]
    assert_rows(history_table.read().select("key", "old", "new", "valid_to"), expected)
    with pytest.raises(CheckFailedError, match="old no longer has the type"):
        merge_batch("old int", (3, 3, 0))
