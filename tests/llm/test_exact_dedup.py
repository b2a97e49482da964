"""Tests for the digest index with single, incremental and replayed batches."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents
from tests.support import assert_rows, executed_plan
from tillhouse.llm.exact_dedup import DigestIndex

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "an 'index'"), buckets=4)


def test_keeps_longest_duplicate_and_breaks_ties_by_id(spark, index):
    long_text = "word " * 200_000
    rows = [
        *[(1, "ab c"), (2, "a\tb\r\nc"), (3, " a b\vc"), (4, "AB c"), (5, "ab\u00a0c")],
        *[(6, None), (7, ""), (8, " \f")],
        *[
            (9, long_text + "a"),
            (10, long_text + "b"),
            (11, "twice"),
            (11, "twice"),
            (None, "ab     c"),
        ],
    ]
    decisions = index.add(documents(spark, rows))
    expected = [
        *[
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
        *[(6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)],
        *[(9, 9, 1, True), (10, 10, 1, True), (11, 11, 2, True), (11, 11, 2, True)],
    ]
    assert_rows(decisions.select(DECISION_COLUMNS), expected)
    assert (
        decisions.where("doc_id = 1").first().digest == hashlib.sha256(b"abc").digest()
    )
    assert "Python" not in executed_plan(decisions)


def test_earlier_batches_take_precedence_and_replays_are_idempotent(
    spark, index, tmp_path
):
    index.add(documents(spark, [(10, "old"), (11, "other")]))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened = DigestIndex(spark.newSession(), str(tmp_path / "an 'index'"), buckets=9)
    assert reopened.buckets == 4

    batch = documents(
        reopened.entries().sparkSession, [(1, "o l d"), (2, "new"), (3, "n e w")]
    )
    for _ in range(2):
        assert_rows(
            reopened.add(batch).select(DECISION_COLUMNS),
            [(1, 10, 1, False), (2, 3, 2, False), (3, 3, 2, True)],
        )
        assert_rows(reopened.entries().select("keep_id"), [(10,), (11,), (3,)])


def test_index_is_stored_in_sorted_buckets_and_not_shuffled(spark, index, tmp_path):
    decisions = index.add(
        documents(spark, [(doc_id, f"text {doc_id % 200}") for doc_id in range(300)])
    )
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("*/*.parquet")
    ]
    assert (
        len(buckets) == 4
        and sum(map(len, buckets)) == 200
        and all(bucket == sorted(bucket) for bucket in buckets)
    )

    batch = spark.createDataFrame(
        [(b"new",), (decisions.first().digest,)], "digest binary"
    )
    plan = executed_plan(index.unseen(batch)).split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert_rows(index.unseen(batch), [(b"new",)])


def test_empty_batch_is_a_noop(spark, index):
    assert index.add(documents(spark, [])).isEmpty() and index.entries().isEmpty()
