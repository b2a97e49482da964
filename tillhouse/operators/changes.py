"""Deduplicate a change data capture (CDC) feed in which each record is the full after-image of a source row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count_distinct, desc, expr, row_number


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `order_by` descending with nulls last.

    Spark also applies the rank filter before the shuffle (a partial WindowGroupLimit), so a hot
    key shuffles one row per input task. Unlike aggregating whole rows, this allows unused columns
    to be pruned from the scan.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_rank", row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


@dataclass(frozen=True)
class ChangeFeed:
    """The key and ordering columns of a CDC feed.

    `time` is the event time at the source. `sequence` is the number assigned at ingestion: it breaks
    ties, and rows that share it are duplicates of the same change.
    """

    keys: tuple[str, ...]
    time: str
    sequence: str

    @property
    def order(self) -> tuple[str, str]:
        """The columns that order changes from oldest to newest."""
        return self.time, self.sequence

    @property
    def per_moment(self) -> ChangeFeed:
        """This feed with the event time added to the key, for jobs that need a row's full history."""
        return replace(self, keys=(*self.keys, self.time))

    def keyed(self, changes: DataFrame) -> DataFrame:
        """Return the changes whose key columns are all non-null."""
        return changes.where(self._has_key)

    def current(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, dropping rows with a null key."""
        return get_latest_per_key(self.keyed(changes), self.keys, self.order)

    def current_and_keyless(self, changes: DataFrame) -> DataFrame:
        """Like `current`, but keep deduplicated null-key changes so that data quality checks can detect them."""
        null_key_group = expr(f"IF({self._has_key}, NULL, `{self.sequence}`)")
        return get_latest_per_key(changes, [*self.keys, null_key_group], self.order)

    def current_with_counts(self, changes: DataFrame) -> DataFrame:
        """Like `current`, but add the number of distinct changes per key as `change_count`."""
        counts = (
            self.keyed(changes)
            .groupBy(*self.keys)
            .agg(count_distinct(self.sequence).alias("change_count"))
        )
        return self.current(changes).join(counts, list(self.keys))

    def timeline(self, changes: DataFrame) -> DataFrame:
        """Return the last ingested change per key and event time, dropping rows where either is null."""
        return self.per_moment.current(changes)

    @property
    def _has_key(self) -> str:
        return " AND ".join(f"`{key}` IS NOT NULL" for key in self.keys)
