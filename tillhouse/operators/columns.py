"""Projections, row filters and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from tillhouse.functions.clock import timestamp_or_now


def add_processing_timestamp(
    df: DataFrame, col_name: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add a processing time column set to `timestamp`, which defaults to the current time."""
    return df.withColumn(col_name, timestamp_or_now(timestamp))


def filter_any_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which at least one of `columns` is null."""
    return df.where(reduce(or_, map(isnull, columns)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_all`, but prepend a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
