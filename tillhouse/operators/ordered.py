"""Skew-tolerant lag, lead and running aggregates, per key or over a whole table.

A plain window sends all rows for a key to one task. `add_window_measures` splits skewed keys into
slices of consecutive rows and evaluates the window within each slice. Results are then combined
across slices using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.skew import find_large_keys


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and combined across slices.

    `seen` evaluates it over an ordered window. `summary` aggregates a slice's values, given their
    sort keys, into a single value. `combine` merges the within-slice result with the cross-slice
    result, which is null for keys that are not split.
    """

    value: Column | str
    seen: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the previous non-null value. Wrap the value in a struct to include nulls."""
    return WindowMeasure(
        value,
        seen=lambda name, window: last(name, ignorenulls=True).over(_before(window)),
        summary=lambda name, sort_key: max_by(name, when(isnotnull(name), sort_key)),
        combine=coalesce,
    )


def next_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the next non-null value."""
    return WindowMeasure(
        value,
        seen=lambda name, window: expr(f"lead({name}) IGNORE NULLS").over(window),
        summary=lambda name, sort_key: min_by(name, when(isnotnull(name), sort_key)),
        combine=coalesce,
    )


def sum_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over all preceding rows, or 0 if there are none."""
    return WindowMeasure(
        value,
        seen=lambda name, window: coalesce(F.sum(name).over(_before(window)), lit(0)),
        summary=lambda name, sort_key: F.sum(name),
        combine=lambda within_slice, cross_slice: within_slice
        + coalesce(cross_slice, lit(0)),
    )


def count_before() -> WindowMeasure:
    """Return a measure for the number of preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum over all preceding rows."""
    return WindowMeasure(
        value,
        seen=lambda name, window: F.max(name).over(_before(window)),
        summary=lambda name, sort_key: F.max(name),
        combine=greatest,
    )


def add_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted ascending by `order_by`.

    `order_by` must be unique within each key. With no keys, the window spans the whole table.
    The key and sort columns are scanned eagerly, once, to detect skewed keys, so stage `df` first
    if it is expensive to compute. Pass only the required columns: above Spark's codegen field limit,
    every row of a skewed key would carry a copy of that key's slice boundaries through the binary search.
    """
    input_cols = {name: f"_input_{name}" for name in measures}
    input_df = df.withColumns(
        {
            input_cols[name]: _to_column(measure.value)
            for name, measure in measures.items()
        }
    )

    def build_window_columns(window: WindowSpec, suffix: str = "") -> list[Column]:
        return [
            measure.seen(input_cols[name], window).alias(name + suffix)
            for name, measure in measures.items()
        ]

    sort_key = struct(*order_by)
    sliced_df = _assign_slices(input_df, keys, sort_key)
    if sliced_df is None:
        return input_df.select(
            *df.columns,
            *build_window_columns(Window.partitionBy(*keys).orderBy(*order_by)),
        )

    slice_keys = ["_large_key", "_slice"]
    summaries = (
        sliced_df.where(isnotnull("_large_key"))
        .groupBy(*slice_keys)
        .agg(
            *(
                measure.summary(input_cols[name], sort_key).alias(input_cols[name])
                for name, measure in measures.items()
            )
        )
    )
    cross_slice_df = summaries.select(
        *slice_keys,
        *build_window_columns(
            Window.partitionBy("_large_key").orderBy("_slice"), "_far"
        ),
    )
    within_slice_df = sliced_df.select(
        *df.columns,
        *slice_keys,
        *build_window_columns(Window.partitionBy(*keys, "_slice").orderBy(*order_by)),
    )
    combined_cols = (
        measure.combine(col(name), col(name + "_far")).alias(name)
        for name, measure in measures.items()
    )
    return within_slice_df.join(broadcast(cross_slice_df), slice_keys, "left").select(
        *df.columns, *combined_cols
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _assign_slices(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame | None:
    """Add a skewed key ID (`_large_key`) and a slice index (`_slice`), or return None if no key is skewed.

    Each sampled row starts a slice, so boundaries follow the data distribution even when values are tightly clustered.
    """
    key = struct(*keys) if keys else lit(0)
    large_keys = find_large_keys(
        df,
        key,
        struct(key, sort_key),
        sort_array(collect_list(sort_key)).alias("_cuts"),
    )
    if not keys:
        df = df.withColumns(
            {
                name: large_keys.table.select(name).scalar()
                for name in ("_cuts", "_large_key")
            }
        )
    elif large_keys.most_slices:
        df = large_keys.attach(df, key)
    else:
        return None
    return _add_slice_index(
        df.withColumn("_position", sort_key), max(large_keys.most_slices, 1)
    )


def _add_slice_index(df: DataFrame, max_slices: int) -> DataFrame:
    """Add `_slice`, the number of boundaries in `_cuts` at or before each row's `_position`, using binary search."""
    df = df.withColumn("_slice", lit(0))
    for bit in reversed(range(max_slices.bit_length())):
        candidate = col("_slice") + (1 << bit)
        slice_index = when(
            get("_cuts", candidate - 1) <= col("_position"), candidate
        ).otherwise(col("_slice"))
        # The optimizer inlines each step into the next, tripling the expression size. An explode blocks inlining.
        df = df.withColumn(
            "_slice", slice_index if bit % 4 else explode(array(slice_index))
        )
    return df


def find_value_changes(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Return rows where `column` differs from the previous row for the same key, using null-safe comparison.

    The added `before` column is a struct holding the previous value, or null for a key's first row.
    """
    value = struct(column)
    return add_window_measures(
        df, keys, order_by, before=previous_non_null(value)
    ).where(~value.eqNullSafe(col("before")))


def as_of_join(
    df: DataFrame,
    row_id: str,
    time_col: str,
    versions: DataFrame,
    key: str,
    valid_from: str,
) -> DataFrame:
    """Join each row to the latest version of its key that started at or before `time_col`.

    `versions` must have one row per `key` and `valid_from`, both non-null. The inputs are unioned and
    sorted, so the cost for a skewed key scales with the sum of their sizes, not the product as in a range join.
    """
    attributes = [name for name in versions.columns if name != key]
    combined_df = df.withColumn("_is_row", lit(True)).unionByName(
        versions.select(
            key,
            col(valid_from).alias(time_col),
            lit(False).alias("_is_row"),
            struct(*attributes).alias("_version"),
        ),
        allowMissingColumns=True,
    )
    filled_df = add_window_measures(
        combined_df,
        [key],
        [time_col, "_is_row", row_id],
        _in_force=previous_non_null("_version"),
    )
    return filled_df.where("_is_row").select(*df.columns, "_in_force.*")
