"""Merge batches into tables by key. Plain Parquet has no MERGE, so upserts use an anti-join and a union."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.operators.changes import ChangeFeed, get_latest_per_key
from tillhouse.operators.joins import semi_join, lookup_join, anti_join
from tillhouse.sources.key_ranges import partition_by_key_range, prune_by_key_range
from tillhouse.sources.scratch import staged
from tillhouse.sources.sieve import prefilter_by_keys
from tillhouse.sources.warehouse import Table


class AmbiguousMergeError(ValueError):
    """Raised when multiple batch rows match the same target row."""


def fetch_by_keys(target: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return target rows matching `keys_df`. If the table is partitioned by key range, most other data is skipped."""
    return semi_join(
        prefilter_by_keys(prune_by_key_range(target, keys_df), keys_df),
        keys_df.distinct(),
        keys_df.columns,
    )


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows in full and insert unmatched ones, with no deletes. Null keys never match."""
    return anti_join(target, batch.select(*keys), keys).unionByName(batch)


def upsert_into(
    table: Table, batch: DataFrame, keys: Sequence[str], position: str | None = None
) -> None:
    """Upsert a batch with one row per key into `table`. Skip the write if the batch is empty."""
    with staged(batch) as staged_df:
        if not staged_df.isEmpty():
            table.revise(
                staged_df.select(*keys).dropna(),
                lambda target: upsert(target, staged_df, keys),
                position,
            )


def merge_into(table: Table, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert an unvalidated batch into `table`. Like SQL MERGE, reject the whole batch if a match is ambiguous."""
    with staged(batch) as staged_df:
        duplicate_keys = (
            staged_df.groupBy(*keys)
            .agg(count("*").alias("_rows"))
            .where("_rows > 1")
            .select(*keys)
        )
        conflict = fetch_by_keys(table.read().select(*keys), duplicate_keys).first()
        if conflict is not None:
            raise AmbiguousMergeError(
                f"several batch rows match the row {conflict.asDict()} of {table.path}"
            )
        return table.revise(
            staged_df.select(*keys).dropna(),
            lambda target: upsert(target, staged_df, keys),
        )


def classify_merge_actions(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `merge_action` column indicating whether each batch row would be updated or inserted."""
    target_keys = (
        target.select(*keys).distinct().withColumn("merge_action", lit("updated"))
    )
    return lookup_join(batch, target_keys, keys).fillna({"merge_action": "inserted"})


def replace_groups(
    table: Table,
    keys_df: DataFrame,
    replacements: DataFrame,
    position: str | None = None,
) -> None:
    """Delete all rows matching the distinct keys in `keys_df` and insert `replacements`, which may omit some keys.

    Key matching is null-safe. If the table does not exist, it is created from `replacements`.
    """

    def delete_and_insert(target: DataFrame) -> DataFrame:
        return anti_join(
            target, keys_df, keys_df.columns, nulls_match=True
        ).unionByName(replacements)

    if table.exists():
        table.revise(keys_df, delete_and_insert, position)
    else:
        table.replace(partition_by_key_range(replacements, keys_df.columns), position)


def select_newer_changes(
    target: DataFrame, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return the latest change per key if it is newer than the target row. Replayed changes are ignored."""
    changes = feed.keyed(changes)
    existing_df = fetch_by_keys(target, changes.select(*feed.keys))
    candidates = changes.withColumn("_stored", lit(False)).unionByName(
        existing_df.select(
            *dict.fromkeys([*feed.keys, *feed.order]), lit(True).alias("_stored")
        ),
        allowMissingColumns=True,
    )
    return (
        get_latest_per_key(candidates, feed.keys, [*feed.order, "_stored"])
        .where("NOT _stored")
        .drop("_stored")
    )


def upsert_latest(
    table: Table, changes: DataFrame, feed: ChangeFeed, position: str | None = None
) -> None:
    """Upsert the latest change per key. This is idempotent and handles out-of-order changes."""
    if table.exists():
        upsert_into(
            table,
            select_newer_changes(table.read(), changes, feed),
            feed.keys,
            position,
        )
    else:
        table.replace(
            partition_by_key_range(feed.current(changes), feed.keys), position
        )
