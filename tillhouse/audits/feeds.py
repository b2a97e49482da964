"""Audits of the raw change feeds, including superseded and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    percentile,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from tillhouse.functions.clock import fill_null_timestamp, seconds_between
from tillhouse.operators.columns import union_with_label, filter_any_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import add_window_measures, previous_non_null
from tillhouse.plans.retail import CHANGE_ID, LOAD_DATE, UPDATED_AT, Tables
from tillhouse.sources.schema import TableSpec

_LOAD_KEYS = ["source_table", LOAD_DATE]


def _union_feeds(changes: Tables, *columns: str) -> DataFrame:
    return union_with_label(
        "source_table", {name: df.select(*columns) for name, df in changes.items()}
    )


def find_null_values(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per change and null column in `columns`, with the number of times the change occurs."""
    null_columns = array_compact(array(*(when(isnull(name), name) for name in columns)))
    return (
        filter_any_null(changes, columns)
        .withColumn("column_name", explode(null_columns))
        .groupBy("column_name", CHANGE_ID, LOAD_DATE, UPDATED_AT)
        .agg(count("*").alias("copies"))
    )


def find_duplicate_keys(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return duplicate keys with their counts of rows, distinct changes and distinct states."""
    return (
        changes.where(isnotnull(spec.key))
        .groupBy(col(spec.key).alias("key_value"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(CHANGE_ID).alias("change_count"),
            count_distinct(struct(*spec.columns)).alias("state_count"),
        )
        .where("row_count > 1")
    )


def detect_volume_anomalies(
    changes: Tables, baseline_days: int = 28, factor: float = 2.0
) -> DataFrame:
    """Classify each source's daily row count against the median of the previous `baseline_days` calendar days."""
    load_counts = _union_feeds(changes, LOAD_DATE).groupBy(_LOAD_KEYS).count()
    # These windows process one row per source and day, regardless of feed size.
    daily_window = Window.partitionBy("source_table").orderBy(LOAD_DATE)
    day_before_next_load = coalesce(lead(LOAD_DATE).over(daily_window) - 1, LOAD_DATE)
    daily_counts = (
        load_counts.withColumn("days", sequence(LOAD_DATE, day_before_next_load))
        .select(
            "source_table",
            "count",
            posexplode("days").alias("days_since_load", LOAD_DATE),
        )
        .select(
            *_LOAD_KEYS, expr("IF(days_since_load = 0, count, 0)").alias("row_count")
        )
    )
    rolling_median = percentile("row_count", 0.5).over(
        daily_window.rowsBetween(-baseline_days, -1)
    )
    row_count = col("row_count")
    baseline = col("baseline")
    status = (
        when(baseline.isNull() | (baseline == 0), "unknown")
        .when(row_count == 0, "missed")
        .when(row_count < baseline / factor, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("normal")
    )
    has_baseline = row_number().over(daily_window) > baseline_days
    return daily_counts.withColumn(
        "baseline", when(has_baseline, rolling_median)
    ).withColumn("status", status)


def audit_watermark_losses(changes: Tables) -> DataFrame:
    """Count the changes a strict high watermark accepts and drops per source and load, assuming one run per load."""
    all_changes = _union_feeds(changes, LOAD_DATE, CHANGE_ID, UPDATED_AT)
    prior_loads = (
        Window.partitionBy("source_table")
        .orderBy(LOAD_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_watermark = when(
        count("*").over(prior_loads) > 0,
        fill_null_timestamp(F.max("newest").over(prior_loads)),
    )
    watermarks = (
        all_changes.groupBy(_LOAD_KEYS)
        .agg(F.max(UPDATED_AT).alias("newest"))
        .select(*_LOAD_KEYS, prior_watermark.alias("mark"))
    )

    updated_at = col(UPDATED_AT)
    watermark = col("mark")
    max_lateness = ceil(
        seconds_between(F.min(when(updated_at < watermark, updated_at)), watermark)
    )
    return (
        all_changes.distinct()
        # Safe to broadcast: there is at most one watermark per source and day.
        .join(broadcast(watermarks), _LOAD_KEYS)
        .groupBy(*_LOAD_KEYS, "mark")
        .agg(
            count("*").alias("change_count"),
            count_if(watermark.isNull() | (updated_at > watermark)).alias(
                "taken_count"
            ),
            count_if(updated_at == watermark).alias("tied_count"),
            count_if(updated_at < watermark).alias("late_count"),
            count_if(watermark.isNotNull() & updated_at.isNull()).alias(
                "untimed_count"
            ),
            coalesce(max_lateness, lit(0)).cast("bigint").alias("lookback_seconds"),
        )
    )


def find_late_arriving_members(
    fact_changes: DataFrame, dimension_changes: DataFrame, key: str
) -> DataFrame:
    """Return dimension keys that `fact_changes` referenced before any change for that member was loaded."""
    first_loads = dimension_changes.groupBy(key).agg(
        F.min(LOAD_DATE).alias("first_known")
    )
    return (
        lookup_join(fact_changes.where(isnotnull(key)), first_loads, key)
        .where(isnull("first_known") | (col(LOAD_DATE) < col("first_known")))
        .groupBy(key, "first_known")
        .agg(
            F.min(LOAD_DATE).alias("first_needed"),
            count_distinct(CHANGE_ID).alias("early_changes"),
        )
        .select(
            col(key).alias("key_value"),
            "first_needed",
            "first_known",
            datediff("first_known", "first_needed").alias("days_waited"),
            "early_changes",
        )
    )


def get_column_changes(
    timeline: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compare each change with the key's previous one and return a row per modified column in `columns`."""
    comparisons = (
        struct(
            lit(name).alias("column_name"),
            col("_before")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in columns
    )
    return (
        add_window_measures(
            timeline, [key], [UPDATED_AT], _before=previous_non_null(struct(*columns))
        )
        .where(isnotnull("_before"))
        .select(key, col(UPDATED_AT).alias("changed_at"), inline(array(*comparisons)))
        .where("NOT old_value <=> new_value")
    )
