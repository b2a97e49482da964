"""Approximate statistics using sketches: bounded-size summaries that are built per task and merged losslessly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

# 2^14 HyperLogLog registers give a distinct count with a standard error of 0.8%, in about 8 KB.
DISTINCT_PRECISION = 14

# This many counters keep the frequency estimation error below 0.05% of the row count.
FREQUENCY_COUNTERS = 10_000

# Per-task sketches are first merged into this many buckets, so the final merge cost doesn't grow with the input.
TEAMS = 512


def distinct_sketch(column: str) -> Column:
    """Return an aggregate that builds a HyperLogLog sketch of the non-null values in a column of any type."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), DISTINCT_PRECISION)


def find_heavy_hitters(rows: DataFrame, column: str, share: float) -> DataFrame:
    """Return values found in at least `share` of the non-null rows, as `key_value`, `approx_rows` and `total_rows`.

    The threshold is lowered by 25% so that estimation error cannot cause false negatives.
    """
    threshold = 0.75 * share
    k = 2 * math.ceil(1 / threshold)
    num_counters = max(FREQUENCY_COUNTERS, 16 * k)
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {k})"
    )
    return (
        _group_by_partition_bucket(rows.where(isnotnull(column)))
        .agg(
            expr(f"approx_top_k_accumulate(`{column}`, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Spark fails when combining zero sketches. Grouping by a constant avoids this, as empty input has no groups.
        .groupBy(lit(True))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias("key_value", "approx_rows"), "total_rows")
        .where(col("approx_rows") >= threshold * col("total_rows"))
    )


def profile(rows: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, maximum string length and approximate distinct count in one pass."""

    def build_partial_stats(name: str, dtype: str) -> Column:
        max_length = F.max(length(name)) if dtype == "string" else lit(None).cast("int")
        return struct(
            count("*").alias("rows"),
            count_if(isnull(name)).alias("nulls"),
            max_length.alias("longest"),
            distinct_sketch(name).alias("sketch"),
        ).alias(name)

    def merge_partial_stats(name: str) -> Column:
        stats = col(name)
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum(stats["rows"])).alias("row_count"),
            zeroifnull(F.sum(stats["nulls"])).alias("null_count"),
            F.max(stats["longest"]).alias("max_length"),
            hll_sketch_estimate(hll_union_agg(stats["sketch"])).alias(
                "approx_distinct"
            ),
        )

    partial_stats = _group_by_partition_bucket(rows).agg(
        *(build_partial_stats(name, dtype) for name, dtype in rows.dtypes)
    )
    return partial_stats.agg(
        array(*map(merge_partial_stats, rows.columns)).alias("lines")
    ).select(inline("lines"))


def _group_by_partition_bucket(rows: DataFrame) -> GroupedData:
    return rows.withColumn("_team", spark_partition_id() % TEAMS).groupBy("_team")
