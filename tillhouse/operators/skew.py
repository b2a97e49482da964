"""Detect skewed keys with too many rows for one task, so that operators can split them into slices.

Detection only affects how work is distributed, never the results.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    xxhash64,
)

# Target average number of rows per slice. Slices grow larger once their count would exceed
# MAX_SLICES, which bounds the skewed key metadata that is collected or broadcast.
SLICE_ROWS_SETTING = "spark.tillhouse.sliceRows"
SLICE_ROWS = 32_768
MAX_SLICES = 65_536

# A non-skewed key may have one or two rows sampled by chance; such keys are not split.
MIN_SLICES = 3


class LargeKeys(NamedTuple):
    """A local `table` of skewed keys (`_key`) with their IDs (`_large_key`) and slice counts (`_slices`).

    `most_slices` is the maximum slice count, or 0 if no key is skewed.
    """

    table: DataFrame
    most_slices: int

    def attach(self, df: DataFrame, key: Column) -> DataFrame:
        """Broadcast join the table to `df` to avoid a shuffle. The added columns are null for non-skewed keys."""
        return df.join(broadcast(self.table), key == col("_key"), "left").drop("_key")


def sample_rows(df: DataFrame, row_id: Column) -> DataFrame:
    """Deterministically sample one row per slice by hashing `row_id`.

    If `df` selects the latest row per `row_id`, Spark pushes the sampling filter below the
    deduplication, directly after the scan.
    """
    rows_per_slice = int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(SLICE_ROWS)))
    sampled_df = df.withColumn("_draw", xxhash64(row_id)).where(
        col("_draw") % rows_per_slice == 0
    )
    return sampled_df.orderBy("_draw").limit(MAX_SLICES)


def find_large_keys(
    df: DataFrame, key: Column, row_id: Column, *extra_aggs: Column
) -> LargeKeys:
    """Detect skewed keys in `df`. This triggers a Spark job that recomputes the key and ID columns.

    `extra_aggs` are additional aggregates over each key's rows from `sample_rows`.
    """
    spark = df.sparkSession
    large_keys_df = (
        sample_rows(df, row_id)
        .groupBy(key.alias("_key"))
        .agg(count("*").alias("_slices"), *extra_aggs)
        .where(col("_slices") >= MIN_SLICES)
        .withColumn("_large_key", monotonically_increasing_id())
    )
    arrow_table = large_keys_df.toArrow()
    return LargeKeys(
        spark.createDataFrame(arrow_table, large_keys_df.schema),
        max(arrow_table["_slices"].to_pylist(), default=0),
    )
