"""Reconcile change feeds against full exports from the source system."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.operators.changes import get_latest_per_key
from tillhouse.operators.columns import union_all
from tillhouse.plans.raw.bootstrap import ValidatedScan
from tillhouse.plans.retail import (
    LOAD_DATE,
    SOURCES,
    UPDATED_AT,
    Tables,
    get_change_feed,
)
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.archive import list_delivery_dates
from tillhouse.sources.csv_rules import enforce_schema, split_fields
from tillhouse.sources.schema import TableSpec, parse_varchar_length
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

FINDINGS_SCHEMA = "delivery_date date, source_table string, key_value bigint, finding string, differing_columns string"

_JOIN_KEYS = ["delivery_date", "key_value"]


def reconcile(archive: DataFrame, changes: Tables) -> DataFrame:
    """Return keys whose rows differ between an archived export and the change feed as of its delivery date.

    Invalid records are skipped and their count is logged. Null keys and exact duplicates are ignored.
    """

    def reconcile_table(spec: TableSpec) -> DataFrame:
        records = archive.where(col("source_table") == spec.name)
        if not (dates := list_delivery_dates(records)):
            return create_local_dataframe(archive.sparkSession, [], FINDINGS_SCHEMA)
        return _findings(
            _get_exported_rows(records, spec),
            _known(changes[spec.name], spec, dates),
            spec,
        )

    return union_all(
        run_concurrently(archive.sparkSession, reconcile_table, SOURCES.values())
    )


def _get_exported_rows(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one `exported` row per delivery date and key, flagging keys with conflicting rows as `ambiguous`."""
    fields = records.where("record_no <> 0").select(
        "delivery_date", split_fields(col("record_text")).alias("fields")
    )
    scan = ValidatedScan(enforce_schema(fields, spec))
    valid_df = materialize(scan.good).where(isnotnull(spec.key))
    valid_count, invalid_count = scan.tally()
    log.log(
        logging.WARNING if invalid_count else logging.INFO,
        "%s: %d good records, %d bad ones left out",
        spec.name,
        valid_count,
        invalid_count,
    )
    row = struct(*spec.columns)
    grouped = valid_df.groupBy("delivery_date", col(spec.key).alias("key_value"))
    return grouped.agg(
        F.min(row).alias("exported"), (F.min(row) != F.max(row)).alias("ambiguous")
    )


def _known(changes: DataFrame, spec: TableSpec, dates: Sequence[date]) -> DataFrame:
    """Return each key's latest row as of each date in a `known` struct. Empty strings become null to match CSV."""
    exploded_df = changes.withColumn(
        "delivery_date", explode(lit(list(dates)))
    ).withColumn("key_value", col(spec.key))
    loaded_df = exploded_df.where(
        isnotnull("key_value") & (col(LOAD_DATE) <= col("delivery_date"))
    )
    exprs = (
        f"nullif({name}, '') AS {name}" if parse_varchar_length(dtype) else name
        for name, dtype in spec.columns.items()
    )
    latest_df = get_latest_per_key(
        loaded_df, _JOIN_KEYS, get_change_feed(spec.name).order
    )
    return latest_df.selectExpr(*_JOIN_KEYS, f"struct({', '.join(exprs)}) AS known")


def _findings(export_df: DataFrame, bronze_df: DataFrame, spec: TableSpec) -> DataFrame:
    differing_columns = (
        expr(f"IF(exported.{name} <=> known.{name}, NULL, '{name}')")
        for name in spec.columns
    )
    is_comparable = expr("NOT ambiguous AND known IS NOT NULL")
    # Wrap the timestamps in structs so that null compares as the lowest value.
    export_ts, bronze_ts = (
        struct(f"{side}.{UPDATED_AT}") for side in ("exported", "known")
    )
    finding = (
        when(col("ambiguous"), "ambiguous")
        .when(isnull("known"), "only_in_export")
        .when(isnull("exported"), "only_in_bronze")
        .when(bronze_ts < export_ts, "bronze_behind")
        .when(bronze_ts > export_ts, "bronze_ahead")
        .when(col("known") != col("exported"), "differs")
    )
    return (
        export_df.join(bronze_df, _JOIN_KEYS, "full")
        .select(
            "delivery_date",
            lit(spec.name).alias("source_table"),
            "key_value",
            finding.alias("finding"),
            when(is_comparable, concat_ws(",", *differing_columns)).alias(
                "differing_columns"
            ),
        )
        .where(isnotnull("finding"))
    )
