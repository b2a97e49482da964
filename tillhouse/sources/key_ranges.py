"""Range partitioning on write and key range pruning on read.

Parquet stores min/max statistics for each row group and page, which Spark uses for data skipping.
Both optimizations only benefit large tables, and neither affects query results.

Spark does not skip data on timestamp_ntz columns, even though its plans list those filters as pushed down.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, xxhash64
from pyspark.sql.types import DateType, IntegralType, StringType

from tillhouse.sources.files import get_input_bytes

# Target file size for large writes.
FILE_BYTES_SETTING = "spark.tillhouse.fileBytes"
FILE_BYTES = 128 * 1024 * 1024

# Below this many output files, range partitioning isn't worth the shuffle.
MIN_FILES = 8

# A batch's keys are grouped into KEY_BUCKETS buckets, which are then merged into at most MAX_RANGES ranges.
KEY_BUCKETS = 4096
MAX_RANGES = 32


def get_target_file_bytes(spark: SparkSession) -> int:
    """Return the session's `FILE_BYTES_SETTING` value, defaulting to `FILE_BYTES`."""
    return int(spark.conf.get(FILE_BYTES_SETTING, str(FILE_BYTES)))


def partition_by_key_range(
    df: DataFrame,
    keys: Sequence[str],
    size_bytes: int | None = None,
    min_files: int = MIN_FILES,
) -> DataFrame:
    """Repartition `df` so that each file holds one sorted key range.

    `size_bytes` is the size of `df` and defaults to the size of its inputs.
    """
    num_partitions = math.ceil(
        (get_input_bytes(df) if size_bytes is None else size_bytes)
        / get_target_file_bytes(df.sparkSession)
    )
    # Spark reports Long.MaxValue for inputs of unknown size.
    if not min_files <= num_partitions < 2**31:
        return df
    # Salt with a row hash so a hot key can span multiple partitions. Map columns cannot be hashed.
    salt = xxhash64(*(name for name, data_type in df.dtypes if "map<" not in data_type))
    return df.repartitionByRange(num_partitions, *keys, salt).sortWithinPartitions(
        *keys
    )


def prune_by_key_range(table_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `table_df` to rows that could match `keys_df`, including null keys, using predicate pushdown.

    `keys_df` is evaluated eagerly, so materialize it first if it is expensive to compute.
    """
    prunable_fields = [
        field
        for field in keys_df.schema
        if isinstance(field.dataType, (IntegralType, StringType, DateType))
    ]
    if not prunable_fields or get_input_bytes(table_df) < get_target_file_bytes(
        table_df.sparkSession
    ):
        return table_df
    key_columns = [col(field.name) for field in prunable_fields]
    key_stats = keys_df.agg(
        *(struct(F.min(key), F.max(key), bool_or(key.isNull())) for key in key_columns)
    ).first()
    for key, (min_key, max_key, has_null) in zip(key_columns, key_stats, strict=True):
        key_ranges = (
            _compute_key_ranges(keys_df, key, min_key, max_key)
            if isinstance(min_key, int)
            else [(min_key, max_key)]
        )
        table_df = table_df.where(
            reduce(
                or_,
                (key.between(*key_range) for key_range in key_ranges),
                key.isNull() & bool(has_null),
            )
        )
    return table_df


def _compute_key_ranges(
    keys_df: DataFrame, key: Column, min_key: int, max_key: int
) -> list[tuple[int, int]]:
    """Return up to `MAX_RANGES` ranges that cover all values of an integer key, excluding the widest gaps.

    With a single range, one late-arriving update to an old key would force a scan of all keys in between.
    """
    bucket_width = (max_key - min_key) // KEY_BUCKETS + 1
    buckets = keys_df.where(key.isNotNull()).groupBy(key - key % bucket_width)
    bucket_ranges = sorted(
        (start, end) for _, start, end in buckets.agg(F.min(key), F.max(key)).collect()
    )
    gaps = sorted(
        (
            (prev_range[1], next_range[0])
            for prev_range, next_range in pairwise(bucket_ranges)
        ),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [min_key, max_key, *(bound for gap in gaps[: MAX_RANGES - 1] for bound in gap)]
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))
