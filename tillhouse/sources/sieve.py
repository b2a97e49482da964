"""Bloom filter prefiltering to avoid shuffling rows that cannot match a set of join keys.

When the key set is too large to broadcast, a join shuffles the entire other table. A bounded-size Bloom filter
of the keys is broadcast instead. It produces false positives, at a rate that grows with the number of keys,
so an exact join must follow. Null is treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from tillhouse.sources.files import fits_broadcast

# Bloom filter size in 64-bit words. The false positive rate is about 2% at two million keys and 20% at ten million.
FILTER_WORDS = 2**19

# Types for which equal values are guaranteed to have equal hashes.
_HASHED_TYPES = (LongType(), IntegerType(), StringType(), DateType())


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows matching `keys_df`, possibly with false positives, without shuffling `df`."""
    flagged_df = _flag_candidates(df, keys_df)
    return (
        df if flagged_df is None else flagged_df.where("_candidate").drop("_candidate")
    )


def transform_candidates(
    df: DataFrame, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` only to rows that pass `prefilter_by_keys`. It must leave non-matching rows unchanged."""
    flagged_df = _flag_candidates(df, keys_df)
    if flagged_df is None:
        return transform(df)
    updated_df = transform(flagged_df.where("_candidate").drop("_candidate"))
    return updated_df.unionByName(
        flagged_df.where("NOT _candidate"), allowMissingColumns=True
    ).select(*updated_df.columns)


def _flag_candidates(df: DataFrame, keys_df: DataFrame) -> DataFrame | None:
    """Add a boolean `_candidate` column to `df`, or return None if a Bloom filter would not help."""
    same_type_keys = [
        key
        for key in keys_df.schema
        if key.dataType == df.select(key.name).schema[0].dataType
    ]
    hash_columns = [
        f"`{key.name}`" for key in same_type_keys if key.dataType in _HASHED_TYPES
    ]
    if not hash_columns or fits_broadcast(keys_df):
        return None
    hash_sql = f"xxhash64({', '.join(hash_columns)})"
    word_index = expr(f"pmod({hash_sql}, {FILTER_WORDS})")
    bitmask = expr(
        f"shiftleft(1L, int({hash_sql} >>> 58)) | shiftleft(1L, int({hash_sql} >>> 52) & 63)"
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return (
        df.join(broadcast(bloom_filter_df), word_index == col("_word"), "left")
        .withColumn(
            "_candidate", coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
        )
        .drop("_word", "_bits")
    )
