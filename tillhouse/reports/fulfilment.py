"""Reports on order status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnotnull

from tillhouse.functions.clock import seconds_between
from tillhouse.functions.text import normalize_text
from tillhouse.operators.ordered import (
    add_window_measures,
    find_value_changes,
    previous_non_null,
)
from tillhouse.operators.quantiles import compute_medians
from tillhouse.plans.retail import UPDATED_AT
from tillhouse.sources.scratch import materialize


def extract_status_transitions(timeline: DataFrame) -> DataFrame:
    """Return one row per order status transition, with the whole seconds spent in the previous status."""
    statuses_df = timeline.select(
        "order_id", UPDATED_AT, normalize_text("order_status").alias("status")
    ).dropna()
    status_changes_df = materialize(
        find_value_changes(statuses_df, ["order_id"], [UPDATED_AT], "status")
    )
    return (
        add_window_measures(
            status_changes_df,
            ["order_id"],
            [UPDATED_AT],
            since=previous_non_null(UPDATED_AT),
        )
        .where(isnotnull("since"))
        .select(
            "order_id",
            col("before.status").alias("from_status"),
            col("status").alias("to_status"),
            seconds_between(col("since"), col(UPDATED_AT))
            .cast("bigint")
            .alias("seconds"),
        )
    )


def summarize_status_transitions(timeline: DataFrame) -> DataFrame:
    """Return the transition count, distinct order count and duration statistics for each pair of statuses."""
    transitions_df = materialize(extract_status_transitions(timeline))
    group_keys = ["from_status", "to_status"]
    summary_df = transitions_df.groupBy(group_keys).agg(
        count("*").alias("move_count"),
        count_distinct("order_id").alias("order_count"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    return summary_df.join(
        compute_medians(transitions_df, group_keys, "seconds"), group_keys
    ).select(
        *group_keys,
        "move_count",
        "order_count",
        "mean_seconds",
        col("median").alias("median_seconds"),
        "max_seconds",
    )
