"""Three strategies for incrementally loading a table from a change feed.

`load_above_mark` is the cheapest, but misses late-arriving changes. `load_with_lookback` captures
those within a lookback window. `load_by_arrival` captures all of them, provided the feed records arrival time.
The latter two reprocess some changes, so they drop null-key rows, which would otherwise accumulate as duplicates.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.clock import fill_null_timestamp
from tillhouse.operators.changes import ChangeFeed
from tillhouse.operators.columns import add_processing_timestamp
from tillhouse.operators.merge import upsert_latest, upsert_into
from tillhouse.sources.key_ranges import partition_by_key_range
from tillhouse.sources.warehouse import Table

PROCESSED_AT = "processed_at"


def get_high_water_mark(target: DataFrame, cursor_col: str) -> DataFrame:
    """Return one row whose `mark` is the maximum of `cursor_col`, or the minimum timestamp if there is none."""
    return target.agg(fill_null_timestamp(F.max(cursor_col)).alias("mark"))


def filter_above_watermark(
    changes: DataFrame, target: DataFrame, cursor_col: str
) -> DataFrame:
    """Return changes strictly after the target's high-water mark. The predicate is pushed down to the scan."""
    return changes.where(
        col(cursor_col) > get_high_water_mark(target, cursor_col).scalar()
    )


def filter_within_lookback(
    changes: DataFrame, target: DataFrame, cursor_col: str, lookback: timedelta
) -> DataFrame:
    """Return changes at or after the target's high-water mark minus `lookback`."""
    lower_bound = get_high_water_mark(target, cursor_col).select(
        col("mark") - lit(lookback)
    )
    return changes.where(col(cursor_col) >= lower_bound.scalar())


def load_above_mark(
    table: Table,
    changes: DataFrame,
    feed: ChangeFeed,
    run_at: datetime | None = None,
    full_refresh: bool = False,
) -> None:
    """Upsert changes after the table's high-water mark. An initial load or full refresh reads all changes.

    Null-key rows are appended so that the quality gate can detect them. Untouched rows keep
    their existing processing timestamp.
    """
    if full_refresh or not table.exists():
        table.replace(
            partition_by_key_range(
                add_processing_timestamp(
                    feed.current_and_keyless(changes), PROCESSED_AT, run_at
                ),
                feed.keys,
            )
        )
        return
    batch = feed.current_and_keyless(
        filter_above_watermark(changes, table.read(), feed.time)
    )
    upsert_into(table, add_processing_timestamp(batch, PROCESSED_AT, run_at), feed.keys)


def load_with_lookback(
    table: Table,
    changes: DataFrame,
    feed: ChangeFeed,
    lookback: timedelta,
    run_at: datetime | None = None,
) -> None:
    """Upsert changes since the high-water mark minus `lookback`. An older change never overwrites a newer one."""
    if table.exists():
        changes = filter_within_lookback(changes, table.read(), feed.time, lookback)
    upsert_latest(table, add_processing_timestamp(changes, PROCESSED_AT, run_at), feed)


def load_by_arrival(
    table: Table,
    changes: DataFrame,
    feed: ChangeFeed,
    arrival: str,
    run_at: datetime | None = None,
) -> None:
    """Upsert changes that arrived since the last run, based on the `arrival` column.

    The checkpoint is committed together with the merged rows, so an interrupted run reprocesses the same rows.
    The last batch is reread in case it was incomplete; changes that were already applied are ignored.
    """
    checkpoint = table.position()
    if checkpoint is not None:
        changes = changes.where(
            col(arrival) >= lit(checkpoint).cast(changes.schema[arrival].dataType)
        )
    (latest_arrival,) = changes.agg(F.max(arrival).cast("string")).first()
    upsert_latest(
        table,
        add_processing_timestamp(changes, PROCESSED_AT, run_at),
        feed,
        latest_arrival or checkpoint,
    )
