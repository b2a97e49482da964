"""Input data for the named queries: a directory of exported change feeds.

It contains bronze_<table>.parquet for each source, csv_records.parquet (the archive of CSV
deliveries) and live_order_keys.parquet (the orders that still exist in the source). Queries that
only read change feeds also accept a warehouse root, in which case they read its bronze layer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.columns import add_processing_timestamp
from tillhouse.operators.incremental import PROCESSED_AT
from tillhouse.plans.retail import (
    BRONZE,
    LOAD_DATE,
    SOURCES,
    Tables,
    get_change_feed,
    get_feed_schema,
    get_run_timestamp,
)
from tillhouse.session import apply_skew_settings
from tillhouse.sources import files
from tillhouse.sources.archive import restore_for_loading
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import read_bronze
from tillhouse.streaming.landing import Landing

ARCHIVE_SCHEMA = "record_id bigint, delivery_date date, source_table string, file_name string, record_no int, record_text string"
KEY_LIST_SCHEMA = "order_id bigint, listed_date date"


@dataclass(frozen=True)
class Run:
    """One run of a stateful job. It reads changes loaded on or before `day`; a final run reads all changes."""

    day: date
    final: bool = False

    @property
    def at(self) -> datetime:
        """The run's processing timestamp."""
        return get_run_timestamp(self.day)

    def sees(self, changes_df: DataFrame) -> DataFrame:
        """Return the changes loaded as of this run."""
        return (
            changes_df if self.final else changes_df.where(col(LOAD_DATE) <= self.day)
        )

    def misses(self, changes_df: DataFrame) -> DataFrame:
        """Return the changes loaded after this run."""
        return changes_df.where(lit(not self.final) & (col(LOAD_DATE) > self.day))


# The runs that the named queries use to replay a dataset.
MAY = Run(date(2026, 5, 1))
JUNE = Run(date(2026, 6, 1))
JULY = Run(date(2026, 7, 1), final=True)
RUNS = (MAY, JUNE, JULY)


class LazySourceTables(Mapping[str, DataFrame]):
    """One DataFrame per source table, created on first access so that a job opens only the tables it reads."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._make = cache(loader)

    def __getitem__(self, name: str) -> DataFrame:
        return self._make(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCES)

    def __len__(self) -> int:
        return len(SOURCES)


class Dataset:
    """The tables in a data directory, read with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_skew_settings(spark)
        self.folder = data_dir
        self.changes: Tables = LazySourceTables(self._feed)
        self.current: Tables = self.current_at(JULY)

    def changes_at(self, run: Run) -> Tables:
        """Return the changes loaded as of `run`."""
        return LazySourceTables(lambda name: run.sees(self.changes[name]))

    def arrivals(self, runs: Sequence[Run]) -> Iterator[tuple[Run, Tables]]:
        """Yield each run with the changes loaded since the previous run."""

        def get_changes_between(previous_run: Run, run: Run) -> Tables:
            return LazySourceTables(
                lambda name: previous_run.misses(run.sees(self.changes[name]))
            )

        yield runs[0], self.changes_at(runs[0])
        for previous_run, run in pairwise(runs):
            yield run, get_changes_between(previous_run, run)

    def current_at(self, run: Run) -> Tables:
        """Return the latest record for each key as of `run`."""
        return LazySourceTables(
            lambda name: get_change_feed(name).current(run.sees(self.changes[name]))
        )

    def silver_at(self, run: Run) -> Tables:
        """Return the latest records as of `run`, timestamped as if that run had fully rebuilt silver."""
        return LazySourceTables(
            lambda name: add_processing_timestamp(
                self.current_at(run)[name], PROCESSED_AT, run.at
            )
        )

    def archive(self) -> DataFrame:
        """Read the archived records of all CSV deliveries."""
        return self._read("csv_records", ARCHIVE_SCHEMA)

    def live_order_keys(self) -> DataFrame:
        """Read the keys of the orders that still exist in the source."""
        return self._read("live_order_keys", KEY_LIST_SCHEMA)

    def _feed(self, name: str) -> DataFrame:
        warehouse = Warehouse(self.spark, self.folder)
        if files.glob_exists(self.spark, warehouse.path(BRONZE, name)):
            return read_bronze(warehouse, name)
        return self._read(f"bronze_{name}", get_feed_schema(name))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory, for queries that write intermediate tables."""
    return Warehouse(spark, create_scratch_folder(spark).path)


def create_scratch_landing(spark: SparkSession) -> Landing:
    """Create an empty landing zone in the shared scratch directory, for queries that replay change feeds as files."""
    return Landing(spark, create_scratch_folder(spark).path)


def restore_scratch_deliveries(archive_df: DataFrame) -> str:
    """Restore archived records as CSV files in the shared scratch directory and return the deliveries' root path."""
    root = f"{create_scratch_folder(archive_df.sparkSession).path}/deliveries"
    restore_for_loading(archive_df, root, SOURCES.values())
    return root
