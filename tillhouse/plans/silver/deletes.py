"""Soft deletes from the inactive flag and hard deletes from a key list. The silver merge itself never deletes."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.functions.text import equals_normalized
from tillhouse.operators.columns import union_with_label
from tillhouse.operators.joins import anti_join
from tillhouse.operators.ordered import add_window_measures, count_before, next_non_null
from tillhouse.plans.retail import UPDATED_AT
from tillhouse.sources.scratch import materialize, staged
from tillhouse.sources.warehouse import Table

log = logging.getLogger(__name__)


def is_live() -> Column:
    """Return a predicate for rows that are not soft-deleted. An unknown flag counts as active."""
    return ~equals_normalized("is_active", "N")


def compute_live_periods(timeline: DataFrame, key: str) -> DataFrame:
    """Group each key's consecutive active changes into periods that end at the next soft delete, if any."""
    flags_df = timeline.select(key, UPDATED_AT, is_live().alias("live"))
    next_deleted_at = next_non_null(when(~col("live"), col(UPDATED_AT)))
    periods_df = materialize(
        add_window_measures(flags_df, [key], [UPDATED_AT], active_to=next_deleted_at)
        .where("live")
        .groupBy(key, "active_to")
        .agg(F.min(UPDATED_AT).alias("active_from"), count("*").alias("change_count"))
    )
    return add_window_measures(
        periods_df, [key], ["active_from"], earlier=count_before()
    ).select(
        key,
        (col("earlier") + 1).cast("int").alias("period_no"),
        "active_from",
        "active_to",
        "change_count",
    )


def sync_hard_deletes(orders: Table, lines: Table, source_keys_df: DataFrame) -> bool:
    """Delete orders missing from the source's key list, along with their lines. Return False if skipped.

    An empty list is more likely a failed export than an empty source, so the sync is skipped. Lines are
    deleted first so that a retry after an interruption can find the pending deletes in the orders table.
    """
    valid_keys_df = source_keys_df.select("order_id").dropna()
    if valid_keys_df.isEmpty():
        log.warning("the key list is empty; nothing is deleted from %s", orders.path)
        return False
    with staged(
        anti_join(
            orders.read().select("order_id").dropna(),
            valid_keys_df.distinct(),
            "order_id",
        )
    ) as deleted_keys_df:
        if not deleted_keys_df.isEmpty():
            for table in (lines, orders):
                table.revise(
                    deleted_keys_df,
                    lambda target_df: anti_join(target_df, deleted_keys_df, "order_id"),
                    table.position(),
                )
    return True


def build_deletion_report(
    orders_before: DataFrame,
    lines_before: DataFrame,
    orders_after: DataFrame,
    lines_after: DataFrame,
) -> DataFrame:
    """Report whether each order stored before a sync was deleted, with its removed and remaining line counts."""
    snapshots = {
        "orders": orders_before,
        "lines": lines_before,
        "orders_left": orders_after,
        "lines_left": lines_after,
    }
    return (
        union_with_label(
            "state", {label: df.select("order_id") for label, df in snapshots.items()}
        )
        .groupBy("order_id")
        .agg(*(count_if(col("state") == label).alias(label) for label in snapshots))
        .where("orders > 0")
        .selectExpr(
            "order_id",
            "orders_left = 0 AS deleted",
            "lines - lines_left AS lines_removed",
            "lines_left",
        )
    )
