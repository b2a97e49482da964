"""Test previous/next values and running totals against plain Python, with and without hot-key splitting."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tests.support import assert_rows, create_session_with_settings
from tillhouse.operators import ordered, quantiles
from tillhouse.operators.skew import MAX_SLICES, SLICE_ROWS_SETTING


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def readings():
    """Generate rows for two hot keys, one of them null, and for keys too small to be split."""
    rng = random.Random(3)
    sizes = {"hot": 150, None: 60, "pair": 2, "single": 1}
    values = [None] * 8 + [-3, 0, 5, 9]
    return [
        (key, seq, rng.choice(values))
        for key, size in sizes.items()
        for seq in [None, *range(size - 1)]
    ]


def test_window_measures_match_python_reference(session):
    rows, expected = readings(), []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        for i, row in enumerate(group):
            before, after = (
                [value for *_, value in part if value is not None]
                for part in (group[:i], group[i + 1 :])
            )
            nearest_non_null = next(reversed(before), None), next(iter(after), None)
            expected.append(
                (*row, i, sum(before), max(before, default=None), *nearest_non_null)
            )

    result = ordered.add_window_measures(
        session.createDataFrame(rows, "key string, at int, value int"),
        ["key"],
        ["at"],
        count=ordered.count_before(),
        total=ordered.sum_before("value"),
        highest=ordered.max_before("value"),
        last=ordered.previous_non_null("value"),
        next=ordered.next_non_null("value"),
    )
    assert_rows(result, expected)


def test_numbers_rows_globally_without_partition_keys(session):
    numbered = ordered.add_window_measures(
        session.range(300).repartition(5), [], ["id"], earlier=ordered.count_before()
    )
    assert_rows(numbered, [(i, i) for i in range(300)])


def test_hot_key_is_spread_across_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = create_session_with_settings(
        spark, settings | {SLICE_ROWS_SETTING: "200"}
    )
    df = session.range(40_000).withColumn("key", expr("IF(id % 10 = 0, id, 1)"))
    numbered = ordered.add_window_measures(
        df, ["key"], ["id"], earlier=ordered.count_before()
    )
    partition_counts = (
        numbered.groupBy(spark_partition_id())
        .agg(count("earlier").alias("rows"))
        .collect()
    )
    assert sum(partition.rows for partition in partition_counts) == 40_000
    assert max(partition.rows for partition in partition_counts) < 10_000


@pytest.mark.parametrize(("keys", "expected"), [(["key"], "id DIV 2"), ([], "id")])
def test_window_measures_scale_to_max_slices(spark, keys, expected):
    df = (
        create_session_with_settings(spark, {SLICE_ROWS_SETTING: "2"})
        .range(4 * MAX_SLICES)
        .withColumn("key", col("id") % 2)
    )
    numbered = ordered.add_window_measures(
        df, keys, ["id"], earlier=ordered.count_before()
    )
    assert numbered.where(f"earlier = {expected}").count() == 4 * MAX_SLICES


def test_value_change_detection_is_null_safe(spark):
    prices = [5, 5, None, None, 5, 7]
    df = spark.createDataFrame(
        [(1, seq, price) for seq, price in enumerate(prices)],
        "key int, at int, price int",
    )
    assert_rows(
        ordered.find_value_changes(df, ["key"], ["at"], "price").select("at"),
        [(0,), (2,), (4,), (5,)],
    )


def test_as_of_join_matches_effective_version_and_ignores_later_ones(spark):
    versions = spark.createDataFrame(
        [(1, 10, "old"), (1, 20, None), (2, 5, "other")],
        "key int, since int, tag string",
    )
    cases = {
        (1, 9): (None, None),
        (1, 10): (10, "old"),
        (1, 19): (10, "old"),
        (1, 25): (20, None),
        (1, None): (None, None),
        (None, 25): (None, None),
        (3, 25): (None, None),
    }
    df = spark.createDataFrame(
        [(i, *case) for i, case in enumerate(cases)], "id int, key int, at int"
    )
    joined = ordered.as_of_join(df, "id", "at", versions, "key", "since")
    assert_rows(
        joined.drop("id"), [(*case, *version) for case, version in cases.items()]
    )


def test_medians_are_exact(session):
    rng, groups = random.Random(4), defaultdict(list)
    sizes = {"even": 80, None: 41, "pair": 2, "single": 1}
    rows = [
        (key, rng.randrange(60)) for key, size in sizes.items() for _ in range(size)
    ]
    for key, value in rows:
        groups[key].append(value)
    result = quantiles.compute_medians(
        session.createDataFrame([*rows, ("pair", None)], "key string, n int"),
        ["key"],
        "n",
    )
    assert_rows(
        result, [(key, statistics.median(values)) for key, values in groups.items()]
    )
