"""Test the matching semantics and skew handling of the join helpers and wide tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_rows, executed_plan, create_session_with_settings
from tillhouse.operators import joins
from tillhouse.operators.changes import get_latest_per_key
from tillhouse.operators.skew import SLICE_ROWS_SETTING, sample_rows
from tillhouse.operators.wide import JoinSpec, build_wide_table


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled and a skew threshold of a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        SLICE_ROWS_SETTING: "100",
    }
    return create_session_with_settings(spark, settings)


def create_orders_and_lines(session):
    changes = session.range(4_000).selectExpr("id % 2000 AS order_id", "id AS version")
    lines = session.range(30_000).selectExpr(
        "IF(id % 3 = 0, 7, id % 1500) AS order_id", "xxhash64(id) AS line"
    )
    return get_latest_per_key(changes, ["order_id"], ["version"]), lines


def max_partition_rows(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


def test_skew_join_applies_when_other_side_is_already_partitioned(shuffling):
    orders, lines = create_orders_and_lines(shuffling)
    assert "skew=true" in executed_plan(joins.lookup_join(lines, orders, "order_id"))


def test_skew_join_applies_when_other_side_was_joined_on_same_key(shuffling):
    orders, lines = create_orders_and_lines(shuffling)
    filtered_orders = joins.semi_join(
        orders, shuffling.range(1_000).toDF("order_id"), "order_id"
    )
    assert "skew=true" in executed_plan(
        joins.matched(filtered_orders, lines, "order_id")
    )


def test_salting_splits_hot_key_on_right_side_of_left_join(shuffling):
    orders, lines = create_orders_and_lines(shuffling)
    salted = joins.join_one_to_many(orders, lines, "order_id", "line")
    unsalted = orders.join(lines, "order_id", "left")
    assert max_partition_rows(salted) < 5_000 < 10_000 < max_partition_rows(unsalted)
    assert_rows(salted, unsalted.collect())


def test_salting_does_not_duplicate_or_drop_parent_rows(strained):
    parents = strained.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "key bigint")
    children = strained.range(900).selectExpr(
        "CASE WHEN id < 800 THEN 1L WHEN id = 800 THEN 2L END AS key", "id"
    )
    assert_rows(
        joins.join_one_to_many(parents, children, "key", "id"),
        parents.join(children, "key", "left").collect(),
    )


def test_deduplication_applies_partial_window_limit_before_shuffle(shuffling):
    orders, _ = create_orders_and_lines(shuffling)
    assert "row_number(), 1, Partial" in executed_plan(orders)


def test_null_safe_matching_is_opt_in(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert_rows(
        joins.lookup_join(df, lookup_df, "key"), [(1, "one"), (2, None), (None, None)]
    )
    assert_rows(
        joins.lookup_join(df, lookup_df, "key", nulls_match=True),
        [(1, "one"), (2, None), (None, "none")],
    )
    assert_rows(
        joins.join_one_to_many(df, lookup_df, "key", "name"),
        [(1, "one"), (2, None), (None, None)],
    )
    assert_rows(joins.semi_join(df, lookup_df, "key"), [(1,)])
    assert_rows(joins.anti_join(df, lookup_df, "key"), [(2,), (None,)])


def test_join_spec_can_reference_multiple_preceding_tables(spark):
    sales = [(1, 10, "tea"), (2, 10, "jam"), (3, 99, "tea")]
    tables = {
        "sales": spark.createDataFrame(sales, "id int, shop int, item string"),
        "shops": spark.createDataFrame([(10, "north")], "id int, region string"),
        "rates": spark.createDataFrame(
            [("north", "tea", 7), (None, "tea", 0)],
            "region string, item string, tax int",
        ),
    }
    specs = [
        JoinSpec("sales", ("id",)),
        JoinSpec(
            "shops",
            ("id", "region"),
            "shop_",
            prefixed=("id",),
            on={"id": "sales.shop"},
        ),
        JoinSpec(
            "rates", ("tax",), on={"region": "shops.region", "item": "sales.item"}
        ),
    ]
    wide_df = build_wide_table(specs, tables)
    assert wide_df.columns == ["id", "shop_id", "region", "tax"]
    assert_rows(
        wide_df, [(1, 10, "north", 7), (2, 10, "north", None), (3, None, None, None)]
    )


@pytest.mark.parametrize(
    "match",
    [
        {
            "on": {"shop": "sales.shop"},
            "condition": "staff.active = 'Y' AND staff.since <= sales.id",
        },
        {
            "condition": "staff.active LIKE 'Y' AND staff.shop - sales.shop = 0 AND NOT staff.since > sales.id"
        },
    ],
)
def test_join_condition_filters_matches_and_preserves_left_rows(spark, match):
    staff = [
        ("Al", 10, "Y", 0),
        ("Bo", 10, "Y", 2),
        ("Cy", 10, "N", 0),
        ("Di", 20, "N", 0),
        ("Ed", 20, None, 0),
    ]
    tables = {
        "sales": spark.createDataFrame(
            [(1, 10), (2, 10), (3, 20), (4, None)], "id int, shop int"
        ),
        "staff": spark.createDataFrame(
            staff, "name string, shop int, active string, since int"
        ),
    }
    wide_df = build_wide_table(
        [JoinSpec("sales", ("id",)), JoinSpec("staff", ("name",), **match)], tables
    )
    assert_rows(wide_df, [(1, "Al"), (2, "Al"), (2, "Bo"), (3, None), (4, None)])


def test_one_to_one_join_reuses_existing_partitioning(shuffling):
    orders, lines = create_orders_and_lines(shuffling)
    specs = [
        JoinSpec("sold"),
        JoinSpec(
            "orders", ("version",), on={"order_id": "sold.order_id"}, one_to_one=True
        ),
    ]
    plan = executed_plan(
        build_wide_table(
            specs, {"sold": lines.select("order_id").distinct(), "orders": orders}
        )
    )
    assert plan.split("== Initial Plan ==")[1].count("Exchange") == 2


def test_hot_key_sampling_is_pushed_below_deduplication(shuffling):
    orders, _ = create_orders_and_lines(shuffling)
    plan = (
        sample_rows(orders, col("order_id"))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "xxhash64" in plan.partition("WindowGroupLimit")[2]


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        (JoinSpec("sales", on={"id": "sales.id"}), "listed twice"),
        (JoinSpec("shops"), "no match condition"),
        (JoinSpec("shops", on={"id": "rates.shop"}), "must come before"),
        (JoinSpec("shops", condition="true", split_by="id"), "takes no condition"),
        (JoinSpec("shops", ("id",), on={"id": "sales.shop"}), "give them prefixes"),
    ],
)
def test_rejects_invalid_join_specs(second, complaint):
    with pytest.raises(ValueError, match=complaint):
        build_wide_table([JoinSpec("sales", ("id",)), second], {})
