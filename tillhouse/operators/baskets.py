"""Exact co-occurrence counts and frequent itemsets. The input has one row per `basket` and distinct `item`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
)

from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import semi_join, lookup_join, matched
from tillhouse.sources.scratch import materialize

# Approximate block size for pair generation, which bounds the work and memory per row.
ITEMS_PER_BLOCK = 500


def count_frequent_items(items: DataFrame, min_count: int = 1) -> DataFrame:
    """Return the items that occur in at least `min_count` baskets, with the count as `baskets`."""
    return (
        items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .where(col("baskets") >= min_count)
    )


def find_frequent_pairs(
    items: DataFrame, min_count: int, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the pairs `a` < `b` that co-occur in at least `min_count` baskets, with the count as `together`.

    Prefix filtering avoids exploding huge baskets into pairs. Each item's `min_count` - 1 largest
    oversized baskets are deferred: a frequent pair must still co-occur in a basket deferred for
    neither item. The deferred baskets are then checked only for the resulting candidate pairs.
    """
    items = semi_join(
        items, count_frequent_items(items, min_count).select("item"), "item"
    )
    oversized = materialize(
        items.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(col("size") > items_per_block)
    )
    if oversized.isEmpty():
        return _count_pairs(items.withColumn("blocks", lit(1))).where(
            col("together") >= min_count
        )

    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred = materialize(
        matched(items, oversized, "basket")
        .withColumn("place", row_number().over(size_window))
        .where(col("place") < min_count)
        .select("basket", "item", "place")
    )
    prefix_items = lookup_join(
        lookup_join(items, oversized, "basket"), deferred, ["basket", "item"]
    ).where(isnull("place"))
    n_blocks = ceil(coalesce("size", lit(1)) / items_per_block).cast("int")
    candidates = materialize(_count_pairs(prefix_items.withColumn("blocks", n_blocks)))

    deferred_by_item = deferred.groupBy("item").agg(collect_list("basket"))
    oversized_basket_items = semi_join(items, oversized, "basket")
    deferred_pairs = lookup_join(
        lookup_join(candidates, deferred_by_item.toDF("a", "of_a"), "a"),
        deferred_by_item.toDF("b", "of_b"),
        "b",
    ).selectExpr(
        "a", "b", "explode(coalesce(array_union(of_a, of_b), of_a, of_b)) AS basket"
    )
    for item_col in ("a", "b"):
        deferred_pairs = semi_join(
            deferred_pairs,
            oversized_basket_items.withColumnRenamed("item", item_col),
            ["basket", item_col],
        )
    return (
        candidates.unionByName(
            deferred_pairs.select("a", "b", lit(1).alias("together"))
        )
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
        .where(col("together") >= min_count)
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count item pairs using one tile per pair of blocks in a basket. A typical basket has one block, and so one tile."""
    replicated = items.selectExpr(
        "basket",
        "item",
        "pmod(hash(item), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiles = replicated.groupBy(
        "basket", least("own", "other"), greatest("own", "other")
    ).agg(
        expr("collect_list(item) FILTER (WHERE own <= other)").alias("lefts"),
        expr("collect_list(item) FILTER (WHERE own >= other)").alias("rights"),
        expr("bool_or(own <> other)").alias("two_blocks"),
    )
    return (
        tiles.withColumn("one", explode("lefts"))
        .withColumn("another", explode("rights"))
        .where("two_blocks OR one < another")
        .groupBy(
            least("one", "another").alias("a"), greatest("one", "another").alias("b")
        )
        .agg(count("*").alias("together"))
    )


def find_frequent_itemsets(items: DataFrame, min_count: int) -> DataFrame:
    """Return all itemsets in at least `min_count` baskets, as sorted `items` with the support count as `baskets`.

    Baskets are first pruned to the frequent items, whose number is bounded by the average basket size
    divided by the minimum support, however large a single basket is. Itemsets then grow by one item
    per pass. Each keeps its basket's suffix in `rest`, pruned to the items that can still extend it.
    """
    frequent_items = materialize(count_frequent_items(items, min_count))
    baskets = (
        semi_join(items, frequent_items, "item")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
    )
    prefixes = _extend_itemsets(
        baskets.selectExpr("slice(rest, 1, 0) AS items", "rest", "1L AS baskets")
    )
    levels = [frequent_items.select(array("item").alias("items"), "baskets")]
    while not prefixes.isEmpty():
        extensions = materialize(
            prefixes.withColumn("item", explode("rest"))
            .groupBy("items", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .where(col("baskets") >= min_count)
        )
        levels.append(
            extensions.select(
                array_append("items", col("item")).alias("items"), "baskets"
            )
        )
        allowed_items = extensions.groupBy("items").agg(
            collect_list("item").alias("allowed")
        )
        pruned_suffix = sort_array(array_intersect("allowed", "rest"))
        prefixes = _extend_itemsets(
            matched(
                prefixes.where("size(rest) > 1"), allowed_items, "items"
            ).withColumn("rest", pruned_suffix)
        )
    return union_all(levels)


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each item in `rest` except the last, then merge identical rows and sum their counts."""
    return materialize(
        itemsets.select("*", posexplode("rest").alias("at", "item"))
        .where("at + 1 < size(rest)")
        .selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, at + 2, size(rest)) AS rest",
            "baskets",
        )
        .groupBy("items", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )
