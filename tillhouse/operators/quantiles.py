"""Exact quantiles computed from value counts, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, isnotnull

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import add_window_measures, sum_before
from tillhouse.sources.scratch import materialize


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each group and non-null value, count rows with that value (`equal`), a lower one (`below`) or any (`total`)."""
    counts = materialize(
        df.where(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("equal"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("equal").alias("total"))
    return lookup_join(
        add_window_measures(counts, keys, [value_col], below=sum_before("equal")),
        totals,
        keys,
        nulls_match=True,
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact `median`, averaging the two middle values when the count is even."""
    middle_values = compute_distribution(df, keys, value_col).where(
        "total BETWEEN 2 * below AND 2 * (below + equal)"
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))


def compute_quantile_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, num_buckets: int
) -> DataFrame:
    """Return each group's non-empty quantile buckets (`grade`) with their minimum values (`floor`).

    A value's bucket is 1 + floor(`num_buckets` * the fraction of rows with a lower value).
    """
    bucket = expr(f"CAST(1 + {num_buckets} * below DIV total AS int)").alias("grade")
    return (
        compute_distribution(df, keys, value_col)
        .groupBy(*keys, bucket)
        .agg(F.min(value_col).alias("floor"))
    )
