"""Test merges, incremental loads and deletes: change selection, crash recovery and idempotency."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import SimulatedCrash, assert_rows, day, executed_plan, stopping
from tillhouse.operators import incremental, merge
from tillhouse.operators.changes import ChangeFeed
from tillhouse.operators.quality import CheckFailedError
from tillhouse.plans.silver import compaction, deletes
from tillhouse.sources.scratch import materialize

FEED = ChangeFeed(("key",), "time", "change")
SCHEMA = "key int, time timestamp_ntz, change int, load int, note string"


@pytest.fixture(scope="module")
def changes(spark):
    rows = [
        (1, day(19), 1, 1, "superseded"),
        (1, day(20), 2, 1, "first"),
        (2, None, 3, 1, "untimed at first"),
        (2, day(21), 4, 2, "newer"),
        (3, day(20), 5, 2, "tied"),
        (4, day(13), 6, 2, "a week late"),
        (5, day(12), 7, 2, "too late"),
        (6, None, 8, 2, "untimed later"),
        (1, day(18), 9, 2, "stale"),
        (None, day(21), 10, 2, "keyless"),
        (None, day(21), 10, 2, "keyless"),
    ]
    return materialize(spark.createDataFrame(rows, SCHEMA))


def assert_notes(table, first_run_notes, second_run_notes):
    expected = [(note, day(1)) for note in first_run_notes] + [
        (note, day(2)) for note in second_run_notes
    ]
    assert_rows(table.read().select("note", incremental.PROCESSED_AT), expected)


def test_watermark_is_exclusive_and_rerun_writes_nothing(table, changes):
    incremental.load_above_mark(table, changes.where("load = 1"), FEED, day(1))
    incremental.load_above_mark(table, changes, FEED, day(2))
    assert_notes(table, ["first"], ["newer", "keyless"])

    table_version = table.edition()
    incremental.load_above_mark(table, changes, FEED, day(3))
    assert table.edition() == table_version


def test_full_refresh_recovers_missed_changes(table, changes):
    incremental.load_above_mark(table, changes.where("load = 1"), FEED, day(1))
    incremental.load_above_mark(table, changes, FEED, day(2), full_refresh=True)
    assert_notes(
        table,
        [],
        [
            "first",
            "newer",
            "tied",
            "a week late",
            "too late",
            "untimed later",
            "keyless",
        ],
    )


def test_null_watermark_keeps_all_timestamped_changes(changes):
    assert (
        incremental.filter_above_watermark(
            changes, changes.where("time IS NULL"), "time"
        ).count()
        == 9
    )


def test_watermark_filter_is_pushed_down(changes):
    plan = executed_plan(
        incremental.filter_above_watermark(changes, changes.where("load = 1"), "time")
    )
    assert "PushedFilters: [IsNotNull(time), GreaterThan(time," in plan


def test_lookback_loads_late_arriving_changes_and_skips_stale_ones(table, changes):
    incremental.load_with_lookback(
        table, changes.where("load = 1"), FEED, timedelta(days=7), day(1)
    )
    incremental.load_with_lookback(table, changes, FEED, timedelta(days=7), day(2))
    assert_notes(table, ["first"], ["newer", "tied", "a week late"])


def test_load_by_arrival_resumes_after_crash_without_data_loss(table, changes):
    incremental.load_by_arrival(table, changes.where("load = 1"), FEED, "load", day(1))
    with stopping(after=0), pytest.raises(SimulatedCrash):
        incremental.load_by_arrival(table, changes, FEED, "load", day(2))
    assert table.position() == "1"

    incremental.load_by_arrival(table, changes, FEED, "load", day(2))
    assert_notes(
        table, ["first"], ["newer", "tied", "a week late", "too late", "untimed later"]
    )
    assert table.position() == "2"


def test_merge_fails_only_when_multiple_source_rows_match_a_target_row(spark, table):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key int, note string")

    table.replace(make_df((1, "old"), (None, "old")))
    with pytest.raises(merge.AmbiguousMergeError):
        merge.merge_into(
            table, make_df((1, "this"), (1, "or that"), (2, "new")), ["key"]
        )
    assert_rows(table.read(), [(1, "old"), (None, "old")])

    batch = [(1, None), (2, "new"), (2, "new"), (None, "new"), (None, "new")]
    assert_rows(
        merge.merge_into(table, make_df(*batch), ["key"]), [(None, "old"), *batch]
    )


def test_hard_deletes_reject_empty_key_list_and_resume_after_crash(spark, warehouse):
    def make_keys_df(*order_ids):
        return spark.createDataFrame(
            [(order_id,) for order_id in order_ids], "order_id bigint"
        )

    orders = warehouse.table("silver", "orders")
    lines = warehouse.table("silver", "lines")
    orders.replace(make_keys_df(1, 2))
    lines.replace(make_keys_df(1, 2, 2, 9, None))
    assert not deletes.sync_hard_deletes(orders, lines, make_keys_df(None))
    assert orders.read().count() == 2

    with stopping(after=1), pytest.raises(SimulatedCrash):
        deletes.sync_hard_deletes(orders, lines, make_keys_df(1, 1, 7))
    assert deletes.sync_hard_deletes(orders, lines, make_keys_df(1, 1, 7))
    assert_rows(orders.read(), [(1,)])
    assert_rows(lines.read(), [(1,), (9,), (None,)])


def test_compaction_check_detects_missing_state(spark):
    source_df = spark.createDataFrame([(1,), (1,), (None,)], "state int")
    with pytest.raises(CheckFailedError):
        compaction.require_same_states(
            source_df,
            spark.createDataFrame([(1, 3)], "state int, copies int"),
            ["state"],
        )
