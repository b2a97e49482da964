"""Load a delivery of CSV files into the six raw tables. Each table is loaded atomically."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit

from tillhouse.operators.columns import union_with_label, union_all
from tillhouse.operators.quality import CheckFailedError, not_empty
from tillhouse.plans.retail import RAW, SOURCES
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.deliveries import Delivery
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
EMPTY = "empty"
REJECTED = "rejected"
MISSING = "missing"
SKIPPED = "skipped"

FINDINGS_SCHEMA = "source_table string, file_name string, column_name string, reason string, raw_value string, record_count bigint"


class RecordCounts(NamedTuple):
    """Counts of valid and invalid records."""

    good: int
    bad: int


class ValidatedScan:
    """The valid records of a CSV scan. An observation counts the invalid ones in the same write job."""

    def __init__(self, records: DataFrame):
        self._seen = Observation()
        counts = count_if("is_good").alias("good"), count_if(~col("is_good")).alias(
            "bad"
        )
        self.good = (
            records.observe(self._seen, *counts).where("is_good").drop("is_good")
        )

    def tally(self) -> RecordCounts:
        """Return the observed record counts. Only available after `good` has been written."""
        return RecordCounts(**self._seen.get)


def create_tables(warehouse: Warehouse, recreate: bool = False) -> None:
    """Create the raw namespace and its empty, typed tables. Existing tables are truncated only if `recreate` is set."""

    def create_table(name: str) -> None:
        table = warehouse.table(RAW, name)
        if recreate or not table.exists():
            table.replace(
                create_local_dataframe(warehouse.spark, [], SOURCES[name].ddl)
            )

    warehouse.create_namespace(RAW)
    run_concurrently(warehouse.spark, create_table, SOURCES)


def load_table(
    warehouse: Warehouse, delivery: Delivery, name: str, multiline: bool = True
) -> str:
    """Overwrite one raw table from a delivery. Any invalid record rejects the load and leaves the table unchanged."""
    scan = ValidatedScan(
        delivery.records(warehouse.spark, SOURCES[name], multiline).drop("file")
    )

    def require_valid_records(_: DataFrame) -> None:
        if scan.tally().bad:
            raise CheckFailedError(
                f"{name} has {scan.tally().bad} bad records in {delivery.folder}"
            )

    try:
        warehouse.table(RAW, name).replace(scan.good, check=require_valid_records)
    except CheckFailedError as error:
        log.warning("%s", error)
        return REJECTED
    return LOADED if scan.tally().good else EMPTY


def load_delivery(warehouse: Warehouse, delivery: Delivery) -> dict[str, str]:
    """Load a delivery and return each table's status. Any status other than `LOADED` is a failure.

    If any table has no files, nothing is created or changed. Otherwise the tables load independently.
    """
    missing = delivery.missing_tables(warehouse.spark, SOURCES)
    if missing:
        log.warning("%s has no files for %s", delivery.folder, ", ".join(missing))
        return {name: MISSING if name in missing else SKIPPED for name in SOURCES}
    create_tables(warehouse)
    statuses = run_concurrently(
        warehouse.spark, lambda name: load_table(warehouse, delivery, name), SOURCES
    )
    return dict(zip(SOURCES, statuses, strict=True))


def recreate_from_delivery(warehouse: Warehouse, delivery: Delivery) -> dict[str, str]:
    """Truncate all six tables, then load the available files with multiline parsing disabled.

    No rows from earlier loads are retained, and a table without records counts as loaded.
    """
    missing = delivery.missing_tables(warehouse.spark, SOURCES)

    def load_if_present(name: str) -> str:
        if name in missing:
            return MISSING
        return (
            REJECTED
            if load_table(warehouse, delivery, name, multiline=False) == REJECTED
            else LOADED
        )

    create_tables(warehouse, recreate=True)
    return dict(
        zip(
            SOURCES,
            run_concurrently(warehouse.spark, load_if_present, SOURCES),
            strict=True,
        )
    )


def stored(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a raw table, or return an empty DataFrame if it does not exist."""
    table = warehouse.table(RAW, name)
    return (
        table.read()
        if table.exists()
        else create_local_dataframe(warehouse.spark, [], SOURCES[name].ddl)
    )


def diagnose_load_failures(
    warehouse: Warehouse,
    delivery: Delivery,
    statuses: Mapping[str, str],
    multiline: bool = True,
) -> DataFrame:
    """Return the causes of failure for a load with these statuses, or no rows if it succeeded.

    If the preflight check aborted the load, only the missing tables are reported. Otherwise the report
    lists each validation error in a rejected table's files, and each stored table that is now empty.
    """
    spark = warehouse.spark

    def build_table_findings(tables_df: DataFrame, reason: str) -> DataFrame:
        null_columns = dict.fromkeys(
            ["file_name", "column_name", "raw_value"], lit(None)
        )
        return tables_df.select("source_table").withColumns(
            {**null_columns, "reason": lit(reason), "record_count": lit(0)}
        )

    missing_df = create_local_dataframe(
        spark,
        [(name,) for name in SOURCES if statuses[name] == MISSING],
        "source_table string",
    )
    findings = [
        create_local_dataframe(spark, [], FINDINGS_SCHEMA),
        build_table_findings(missing_df, MISSING),
    ]
    if not set(statuses.values()) <= {MISSING, SKIPPED}:
        rejected_specs = [
            spec for name, spec in SOURCES.items() if statuses[name] == REJECTED
        ]
        findings += run_concurrently(
            spark, lambda spec: delivery.faults(spark, spec, multiline), rejected_specs
        )
        empty_tables_df = union_with_label(
            "source_table",
            {name: not_empty().violations(stored(warehouse, name)) for name in SOURCES},
        )
        findings.append(build_table_findings(empty_tables_df, EMPTY))
    return union_all(findings)
