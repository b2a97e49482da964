"""Build, read and validate the six silver tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from tillhouse.operators import quality
from tillhouse.operators.incremental import (
    get_high_water_mark,
    load_above_mark,
    load_by_arrival,
    load_with_lookback,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.retail import (
    CHANGE_ID,
    LOAD_DATE,
    SILVER,
    SOURCES,
    UPDATED_AT,
    Tables,
    get_change_feed,
    get_silver_name,
)
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.warehouse import Table, Warehouse

POSITIVE_PRICE_CHECK = quality.RowCheck("positive_price", "price", "price > 0")
PASSED_MARKER = "_passed_gate"


@dataclass(frozen=True)
class LoadStrategy:
    """A strategy for selecting the changes that a run merges.

    If `reach` is set, changes made more than that interval before the watermark are excluded. If
    `by_arrival` is set, changes loaded before the table's checkpoint position are excluded.
    """

    merge: Callable[..., None]
    reach: timedelta | None = None
    by_arrival: bool = False

    def first_load(self, silver_table: Table) -> date | None:
        """Return the earliest load date this strategy could merge into the table, or None if unbounded."""
        checkpoint = silver_table.position() if self.by_arrival else None
        return checkpoint and date.fromisoformat(checkpoint)

    def first_day(self, silver_table: Table) -> date | None:
        """Return the earliest update date this strategy could merge into the table, or None if unbounded."""
        if self.reach is None or not silver_table.exists():
            return None
        earliest_date = (col("mark") - lit(self.reach)).cast("date")
        return (
            get_high_water_mark(silver_table.read(), UPDATED_AT)
            .select(earliest_date)
            .first()[0]
        )


ABOVE_WATERMARK = LoadStrategy(load_above_mark, reach=timedelta(0))
FULL_REFRESH = LoadStrategy(partial(load_above_mark, full_refresh=True))
BY_ARRIVAL = LoadStrategy(partial(load_by_arrival, arrival=LOAD_DATE), by_arrival=True)


def with_lookback(days: int) -> LoadStrategy:
    """Return a strategy that loads changes starting `days` days before the watermark."""
    return LoadStrategy(
        partial(load_with_lookback, lookback=timedelta(days=days)),
        reach=timedelta(days=days),
    )


def get_row_checks(name: str) -> list[quality.RowCheck]:
    """Return the row-level quality checks for a source's silver table."""
    return [
        quality.not_null(SOURCES[name].key),
        *([POSITIVE_PRICE_CHECK] if name == "products" else []),
    ]


def table(warehouse: Warehouse, name: str) -> Table:
    """Return a source's silver table."""
    return warehouse.table(SILVER, get_silver_name(name))


def read(warehouse: Warehouse) -> Tables:
    """Read the six silver tables, keyed by source name."""
    return {name: table(warehouse, name).read() for name in SOURCES}


def advance(
    warehouse: Warehouse,
    changes: Tables,
    run_at: datetime | None = None,
    strategy: LoadStrategy = ABOVE_WATERMARK,
    names: Iterable[str] = SOURCES,
) -> None:
    """Merge the changes of the named sources into their silver tables."""

    def merge_changes(name: str) -> None:
        strategy.merge(
            table(warehouse, name), changes[name], get_change_feed(name), run_at=run_at
        )

    run_concurrently(warehouse.spark, merge_changes, names)


def gate(silver_dfs: Tables) -> DataFrame:
    """Check that keys are non-null and unique and that prices are positive, as the wide table requires."""
    return quality.gate(
        {get_silver_name(name): df for name, df in silver_dfs.items()},
        {
            get_silver_name(name): [
                *get_row_checks(name),
                quality.unique(SOURCES[name].key),
            ]
            for name in silver_dfs
        },
    )


def get_gate_errors(warehouse: Warehouse) -> list[Row]:
    """Return the failed `gate` checks for stored silver. Table versions that pass are marked and never rechecked."""
    silver_dfs = read(warehouse)
    tables = {name: table(warehouse, name) for name in SOURCES}
    marker_paths = {
        name: f"{silver_table.path}/{silver_table.edition().folder}/{PASSED_MARKER}"
        for name, silver_table in tables.items()
    }
    unvalidated_dfs = {
        name: silver_dfs[name]
        for name in SOURCES
        if not files.glob_exists(warehouse.spark, marker_paths[name])
    }
    errors = (
        [row for row in gate(unvalidated_dfs).collect() if row.status == quality.ERROR]
        if unvalidated_dfs
        else []
    )
    for name in unvalidated_dfs:
        if all(row.table_name != get_silver_name(name) for row in errors):
            files.write_text(warehouse.spark, marker_paths[name], "")
    return errors


def compare(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Summarize a silver table rebuild in one row: row counts before and after, and keys added and changed."""
    previous_df = before_df.where(isnotnull(key)).select(
        key, col(CHANGE_ID).alias("earlier")
    )
    return (
        lookup_join(after_df, previous_df, key)
        .agg(
            count("*").alias("rows_after"),
            count_if(isnotnull(key) & isnull("earlier")).alias("keys_added"),
            count_if(col(CHANGE_ID) != col("earlier")).alias("keys_changed"),
        )
        .select(before_df.agg(count("*")).scalar().alias("rows_before"), "*")
    )
