"""Equi-joins that handle skewed join keys.

Inputs are only broadcast when Spark considers them small enough. Otherwise adaptive query execution (AQE)
splits skewed partitions across tasks. These helpers work around two of its limitations:

* It only splits a join that reads both sides directly from a shuffle. A side that was just
  deduplicated, aggregated or joined on the same key needs no shuffle, which disables splitting.
* It never splits the null-supplying side of an outer join.

The first workaround adds a shuffle. Use a plain join when neither side can be skewed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from tillhouse.operators.skew import find_large_keys

JoinKeys = str | Sequence[str] | Mapping[str, str]

# Maximum number of child rows that `join_one_to_many` collects into one array.
MAX_ARRAY_ROWS = 64


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str,
    nulls_match: bool = False,
    also: Column | None = None,
) -> DataFrame:
    """Join two DataFrames in a way that lets AQE split skewed partitions.

    `on` either names columns common to both sides (only the left ones are kept), or maps left columns
    to right columns (both are kept if their names differ). `also` is an additional join condition.
    """
    key_map = _normalize_join_keys(on)
    left_keys = _copy_key_columns(key_map.keys(), "_left")
    right_keys = _copy_key_columns(key_map.values(), "_right")
    right = right.withColumns(right_keys).drop(
        *(key for key in key_map if key_map[key] == key)
    )
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        expr(f"{left_key} {equality_op} {right_key}")
        for left_key, right_key in zip(left_keys, right_keys, strict=True)
    ]
    if also is not None:
        conditions.append(also)
    return (
        left.withColumns(left_keys)
        .join(right, conditions, how)
        .drop(*left_keys, *right_keys)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Left join to `lookup_df`, which should have at most a few rows per key. `df` may be skewed on any key."""
    return skew_join(df, lookup_df, on, "left", nulls_match)


def matched(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Inner join two DataFrames. Either side may be skewed."""
    return skew_join(left, right, on, "inner")


def semi_join(
    df: DataFrame, keys_df: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key is in `keys_df`, which should have at most a few rows per key."""
    return skew_join(df, keys_df, on, "left_semi", nulls_match)


def anti_join(
    df: DataFrame, keys_df: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key is not in `keys_df`, which should have at most a few rows per key."""
    return skew_join(df, keys_df, on, "left_anti", nulls_match)


def join_one_to_many(
    parents: DataFrame,
    children: DataFrame,
    on: JoinKeys,
    child_id: str,
    listed: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Left join parents to children, where a parent may have any number of children.

    For skewed keys, children are salted by `child_id` and the parent is replicated once per salt.
    The children's key and ID columns are scanned eagerly, once, to detect those keys.

    If `listed` names a child column, only its values are returned, collected into arrays (null for parents without
    children), with one output row per array. Set `unique` if the parent keys are unique and named differently
    from the child keys: the join then reuses the partitioning that built the arrays, which avoids shuffling them.
    """
    key_map = _normalize_join_keys(on)
    parent_keys = _quote_columns(key_map.keys())
    child_keys = _quote_columns(key_map.values())
    row_id = col(f"`{child_id}`")
    large_keys = find_large_keys(
        children.dropna(subset=child_keys), struct(*child_keys), row_id
    )
    if not large_keys.most_slices:
        return _join_children(parents, children, key_map, child_id, listed, unique)

    num_salts = coalesce("_slices", lit(1))
    salted_children = large_keys.attach(children, struct(*child_keys)).withColumn(
        "_child_salt", pmod(F.hash(row_id), num_salts)
    )
    salt_values = explode(sequence(lit(0), num_salts - 1))
    replicated_parents = large_keys.attach(parents, struct(*parent_keys)).withColumn(
        "_salt", salt_values
    )
    salted_key_map = {**key_map, "_salt": "_child_salt"}
    return (
        _join_children(
            replicated_parents,
            salted_children.drop("_slices", "_large_key"),
            salted_key_map,
            child_id,
            listed,
            unique,
        )
        # A skewed key always has children, so unmatched replicas of its parent can be dropped.
        .where("_large_key IS NULL OR _child_salt IS NOT NULL").drop(
            "_slices", "_large_key", "_salt", "_child_salt"
        )
    )


def _join_children(
    parents: DataFrame,
    children: DataFrame,
    key_map: Mapping[str, str],
    child_id: str,
    listed: str | None,
    unique: bool,
) -> DataFrame:
    if listed is not None:
        child_keys = _quote_columns(key_map.values())
        window = Window.partitionBy(*child_keys).orderBy(f"`{child_id}`")
        chunk = collect_list(listed).over(window.rowsBetween(0, MAX_ARRAY_ROWS - 1))
        numbered_df = children.select(
            *child_keys,
            chunk.alias(listed),
            row_number().over(window).alias("_child_no"),
        )
        children = numbered_df.where((col("_child_no") - 1) % MAX_ARRAY_ROWS == 0).drop(
            "_child_no"
        )
        if unique:
            return parents.join(
                children,
                [
                    expr(f"`{left_key}` = `{right_key}`")
                    for left_key, right_key in key_map.items()
                ],
                "left",
            )
    return lookup_join(parents, children, key_map)


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    if isinstance(on, Mapping):
        return on
    return {on: on} if isinstance(on, str) else {key: key for key in on}


def _quote_columns(columns: Iterable[str]) -> list[str]:
    return [f"`{column}`" for column in columns]


def _copy_key_columns(keys: Iterable[str], prefix: str) -> dict[str, Column]:
    """Return copies of the key columns that, unlike plain aliases, neither inherit nor propagate partitioning."""
    copies = (
        expr(f"CASE WHEN {key} IS NOT NULL THEN {key} END")
        for key in _quote_columns(keys)
    )
    return {f"{prefix}_{i}": copy for i, copy in enumerate(copies)}
