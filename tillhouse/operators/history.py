"""SCD Type 2 history: each version of a row is valid from its update time until the next version starts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tillhouse.operators.columns import filter_any_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    add_window_measures,
    count_before,
    next_non_null,
    max_before,
)
from tillhouse.sources.key_ranges import partition_by_key_range
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Table


@dataclass(frozen=True)
class Scd2History:
    """Configuration and operations for an SCD2 table. Validity intervals are [valid_from, valid_to).

    `open_end` is the sentinel end date for open versions, or None to use null. A key may have
    several rows per version, such as an order and its line items. These must share the same
    `updated_at`, and are opened and closed together. Null is treated as a regular key value.
    Set `one_row_per_key` when the source is unique by key: it avoids a shuffle for sources already
    partitioned by key and does not affect the result.
    """

    keys: tuple[str, ...]
    updated_at: str
    open_end: str | None = None
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    one_row_per_key: bool = False

    def is_open(self, versions: DataFrame) -> Column:
        """Return a predicate that is true for rows of `versions` that have not been closed."""
        return col(self.valid_to).eqNullSafe(self._end(versions, self.valid_to))

    def new_versions(self, target: DataFrame | None, source: DataFrame) -> DataFrame:
        """Return source rows that have a new key or are strictly newer than their key's open version."""
        if target is not None:
            open_version_starts = (
                target.where(self.is_open(target))
                .groupBy(*self.keys)
                .agg(F.max(self.valid_from).alias("_since"), lit(True).alias("_known"))
            )
            source = (
                self._beside(source, open_version_starts)
                .where(isnull("_known") | (col(self.updated_at) > col("_since")))
                .drop("_since", "_known")
            )
        return source.withColumns(
            {
                self.valid_from: col(self.updated_at),
                self.valid_to: self._end(source, self.updated_at),
            }
        )

    def close_succeeded(self, target: DataFrame, new_versions: DataFrame) -> DataFrame:
        """Return `target` with each superseded version closed at the start of its successor in `new_versions`."""
        next_starts = new_versions.groupBy(*self.keys).agg(
            F.max(self.valid_from).alias("_next")
        )
        is_superseded = self.is_open(target) & isnotnull("_next")
        return (
            lookup_join(target, next_starts, self.keys, nulls_match=True)
            .withColumn(
                self.valid_to,
                when(is_superseded, col("_next")).otherwise(col(self.valid_to)),
            )
            .drop("_next")
        )

    def snapshot(
        self,
        table: Table,
        source: DataFrame,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
        position: str | None = None,
    ) -> None:
        """Apply the `source` snapshot to the history table. Skip the write if there are no new versions.

        `enrich` transforms new versions into the rows to store, so expensive joins skip unchanged keys.
        Large histories are sorted by `valid_to` first, so closed versions land in separate files
        that later snapshots never rewrite. `position` is recorded with each write.
        """
        if not table.exists():
            table.replace(
                partition_by_key_range(
                    enrich(self.new_versions(None, source)), self.keys
                ),
                position,
            )
            return
        with staged(self.new_versions(table.read(), source)) as updates:
            if not updates.isEmpty():
                keys_df = updates.select(self.valid_to, *self.keys)
                inserts = enrich(updates)
                table.revise(
                    keys_df,
                    lambda target: self.close_succeeded(target, updates).unionByName(
                        inserts
                    ),
                    position,
                )

    def backfill(self, changes: DataFrame) -> DataFrame:
        """Build the full history from one row per key and timestamp, adding `version_no` and `is_current`."""
        time_col = self.updated_at
        return add_window_measures(
            changes,
            self.keys,
            [time_col],
            _older=count_before(),
            _next=next_non_null(time_col),
        ).select(
            *changes.columns,
            (col("_older") + 1).cast("int").alias("version_no"),
            col(time_col).alias(self.valid_from),
            coalesce("_next", self._end(changes, time_col)).alias(self.valid_to),
            isnull("_next").alias("is_current"),
        )

    def faults(self, versions: DataFrame, version_id: str) -> DataFrame:
        """Return the keys with an invalid version history, with a count for each type of violation.

        `versions` must have one row per version. `version_id` breaks ties between versions with the same start.
        """
        start = col(self.valid_from)
        end = col(self.valid_to)
        is_open = self.is_open(versions)
        is_inverted = coalesce(~is_open & (end <= start), lit(False))
        is_valid = start.isNotNull() & ~is_inverted
        max_prior_end = max_before(
            when(is_valid, struct(is_open.alias("open"), end.alias("end")))
        )
        overlaps = is_valid & (col("_reach.open") | (start < col("_reach.end")))
        return (
            add_window_measures(
                versions, self.keys, [self.valid_from, version_id], _reach=max_prior_end
            )
            .groupBy(*self.keys)
            .agg(
                count("*").alias("version_count"),
                count_if(is_open).alias("open_count"),
                count_if(start.isNull()).alias("null_starts"),
                count_if(is_inverted).alias("backward_count"),
                count_if(overlaps).alias("overlap_count"),
            )
            .where(
                "open_count <> 1 OR null_starts + backward_count + overlap_count > 0"
            )
        )

    def _beside(self, source: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if not self.one_row_per_key:
            return lookup_join(source, lookup_df, self.keys, nulls_match=True)
        # A null-safe join cannot reuse existing partitioning on the keys, so join null-key rows separately.
        null_key_df = lookup_join(
            *(filter_any_null(df, self.keys) for df in (source, lookup_df)),
            self.keys,
            nulls_match=True,
        )
        non_null_key_df = source.where(
            " AND ".join(f"`{key}` IS NOT NULL" for key in self.keys)
        )
        return null_key_df.unionByName(
            non_null_key_df.join(lookup_df, list(self.keys), "left")
        )

    def _end(self, df: DataFrame, reference_col: str) -> Column:
        end = lit(None) if self.open_end is None else to_date(lit(self.open_end))
        return end.cast(df.schema[reference_col].dataType)
