"""Schema evolution for a table and its SCD2 history when the source adds or drops columns.

A table retains every column seen so far. Parquet reads a column missing from a file as null, so adding
a column rewrites no rows, and a column dropped by the source keeps its stored values.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.changes import ChangeFeed
from tillhouse.operators.history import Scd2History
from tillhouse.operators.merge import upsert_latest
from tillhouse.operators.quality import CheckFailedError
from tillhouse.sources.warehouse import Table

log = logging.getLogger(__name__)


class SchemaDrift(NamedTuple):
    """The columns added and dropped in a batch, relative to the table's schema."""

    added: list[str]
    dropped: list[str]


def evolve_schema(table: Table, batch: DataFrame) -> tuple[DataFrame, SchemaDrift]:
    """Add the batch's new columns to the table. Return the batch, with missing columns set to null, and the drift.

    A type change raises `CheckFailedError`, since existing files could not be read with the new type.
    """
    if not table.exists():
        return batch, SchemaDrift([], [])
    existing_df = table.read()
    old_types = dict(existing_df.dtypes)
    new_types = dict(batch.dtypes)
    if type_mismatches := [
        name
        for name in old_types
        if new_types.get(name, old_types[name]) != old_types[name]
    ]:
        raise CheckFailedError(
            f"{', '.join(type_mismatches)} no longer has the type stored in {table.path}"
        )
    drift = SchemaDrift(
        [name for name in new_types if name not in old_types],
        [name for name in old_types if name not in new_types],
    )
    conformed_df = existing_df.limit(0).unionByName(batch, allowMissingColumns=True)
    if drift.added:
        table.append(conformed_df.limit(0), table.position())
    return conformed_df, drift


def merge_with_history(
    current_table: Table,
    history_table: Table,
    batch: DataFrame,
    feed: ChangeFeed,
    history: Scd2History,
) -> SchemaDrift:
    """Upsert a batch into `current_table` with schema evolution, snapshot it into `history_table`, and return the drift.

    The latest row per key replaces the whole record, with no backfill from other rows. A schema change
    alone creates no new version. After a failure both tables stay readable, and the call is safe to retry.
    """
    batch, drift = evolve_schema(current_table, batch)
    if drift.added or drift.dropped:
        log.warning(
            "the source of %s has added %s and dropped %s",
            current_table.path,
            drift.added,
            drift.dropped,
        )
    upsert_latest(current_table, batch, feed)
    history.snapshot(
        history_table,
        current_table.read(),
        lambda new_versions: evolve_schema(history_table, new_versions)[0],
    )
    return drift
