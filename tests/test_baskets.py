"""Test frequent pair and itemset mining against brute-force counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import assert_rows
from tillhouse.operators import baskets


def generate_baskets(sizes):
    rng = random.Random(5)
    return [sorted(rng.sample(range(24), size)) for size in sizes]


def create_items_df(spark, transactions):
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(transactions)
        for item in basket
    ]
    return spark.createDataFrame(rows, "basket bigint, item bigint")


@pytest.mark.parametrize("block_items", [4, 100])
def test_frequent_pairs_match_brute_force_for_any_basket_size(spark, block_items):
    transactions = generate_baskets([1, 2, 3, 4] * 12 + [6, 9, 14, 14, 20, 24])
    counts = Counter(
        pair for basket in transactions for pair in combinations(basket, 2)
    )
    result_df = baskets.find_frequent_pairs(
        create_items_df(spark, transactions), 3, block_items
    )
    assert_rows(
        result_df, [(*pair, count) for pair, count in counts.items() if count >= 3]
    )


def test_large_baskets_do_not_cause_pair_explosion(spark):
    items = spark.range(60_000).selectExpr(
        "explode(array(-1, -2, id DIV 2)) AS basket", "id AS item"
    )
    assert_rows(
        baskets.find_frequent_pairs(items, 3),
        [(item, item + 1, 3) for item in range(0, 60_000, 2)],
    )


def test_frequent_itemsets_match_brute_force(spark):
    transactions = generate_baskets([1, 3, 5, 8, 10] * 8)
    counts = Counter(
        subset
        for basket in transactions
        for size in range(1, 11)
        for subset in combinations(basket, size)
    )
    actual = baskets.find_frequent_itemsets(
        create_items_df(spark, transactions), 3
    ).collect()
    assert {tuple(items): count for items, count in actual} == {
        subset: n for subset, n in counts.items() if n >= 3
    }


def test_handles_basket_with_thousands_of_frequent_items(spark):
    items = spark.range(2_000).selectExpr(
        "explode(array(-1, id DIV 2, 5000 + id DIV 2)) AS basket", "id AS item"
    )
    assert_rows(
        baskets.find_frequent_itemsets(items, 3).selectExpr("size(items)", "baskets"),
        [(1, 3), (1, 3), (2, 3)] * 1_000,
    )
