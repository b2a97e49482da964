"""Streaming jobs for the order change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

from tillhouse.functions.clock import day_of, timestamp_or_now
from tillhouse.functions.text import equals_normalized
from tillhouse.functions.totals import to_money, sum_money
from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import matched, anti_join
from tillhouse.operators.merge import (
    fetch_by_keys,
    upsert_latest,
    replace_groups,
    upsert,
    select_newer_changes,
)
from tillhouse.plans.retail import CHANGE_ID, UPDATED_AT, get_change_feed
from tillhouse.sources.key_ranges import partition_by_key_range
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.landing import Landing

_ORDERS_FEED = get_change_feed("orders")


class CurrentOrders(StreamJob):
    """Upsert each order's latest change into the `orders` table, even when changes arrive out of order."""

    name = "current_orders"

    def source(self, landing: Landing) -> DataFrame:
        return _ORDERS_FEED.keyed(landing.stream("orders"))

    def apply(self, batch_df: DataFrame, position: str) -> None:
        upsert_latest(self.table("orders"), batch_df, _ORDERS_FEED)


class StoreRevenue(StreamJob):
    """Maintain daily totals per store in the `totals` table, retracting the contributions of superseded changes.

    The `orders` state table tracks each order's contribution. It is written after the totals,
    so that a replayed batch can still read the previous values it needs to retract.
    """

    name = "store_revenue"
    _GROUP = ("store_id", "order_date")

    def source(self, landing: Landing) -> DataFrame:
        is_cancelled = equals_normalized("order_status", "cancelled")
        return _ORDERS_FEED.keyed(landing.stream("orders")).select(
            "order_id",
            *_ORDERS_FEED.order,
            "store_id",
            day_of("order_timestamp").alias("order_date"),
            lit(1).cast("bigint").alias("order_count"),
            is_cancelled.cast("bigint").alias("cancelled_count"),
            to_money(when(~is_cancelled, col("total_amount"))).alias("revenue"),
        )

    def apply(self, batch_df: DataFrame, position: str) -> None:
        orders_table = self.table("orders")
        totals_table = self.table("totals")
        state_df = orders_table.read() if orders_table.exists() else batch_df.limit(0)
        with staged(
            select_newer_changes(state_df, batch_df, _ORDERS_FEED)
        ) as updates_df:
            keys_df = updates_df.select("order_id")
            if totals_table.position() != position:
                retractions_df = fetch_by_keys(state_df, keys_df).withColumns(
                    {
                        name: -col(name)
                        for name in ("order_count", "cancelled_count", "revenue")
                    }
                )
                self._add_to_totals(self._summed(updates_df, retractions_df), position)
            if orders_table.exists():
                orders_table.revise(
                    keys_df,
                    lambda stored_df: upsert(stored_df, updates_df, _ORDERS_FEED.keys),
                )
            else:
                orders_table.replace(
                    partition_by_key_range(updates_df, _ORDERS_FEED.keys)
                )

    def _add_to_totals(self, deltas_df: DataFrame, position: str) -> None:
        totals_table = self.table("totals")
        if not totals_table.exists():
            totals_table.replace(deltas_df, position)
            return
        group_keys_df = deltas_df.select(*self._GROUP)
        totals_table.revise(
            group_keys_df,
            lambda stored_df: self._summed(stored_df, deltas_df).where(
                "order_count > 0"
            ),
            position,
        )

    def _summed(self, *contributions: DataFrame) -> DataFrame:
        return (
            union_all(contributions)
            .groupBy(*self._GROUP)
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("cancelled_count").alias("cancelled_count"),
                sum_money("revenue").alias("revenue"),
            )
        )


class StuckOrders(StreamJob):
    """Record orders that stayed pending for longer than `pending_timeout` in the `flagged` table.

    Timeouts are measured against the maximum event time seen. `statuses` stores each order's status
    history, since a late change can move the start or end of its pending period. `waiting` holds orders
    that are still pending, which are flagged as event time advances even if they never change again.
    Only those due within the date range the batch advances through are read.
    """

    name = "stuck_orders"

    def __init__(
        self, warehouse: Warehouse, pending_timeout: timedelta = timedelta(hours=72)
    ):
        super().__init__(warehouse)
        self.patience = pending_timeout

    def source(self, landing: Landing) -> DataFrame:
        changes_df = _ORDERS_FEED.per_moment.keyed(landing.stream("orders"))
        return changes_df.select(
            "order_id",
            UPDATED_AT,
            CHANGE_ID,
            equals_normalized("order_status", "pending").alias("pending"),
        )

    def apply(self, batch_df: DataFrame, position: str) -> None:
        statuses_table = self.table("statuses")
        waiting_table = self.table("waiting")
        flagged_table = self.table("flagged")
        upsert_latest(statuses_table, batch_df, _ORDERS_FEED.per_moment)
        prev_max_event_time = lit(flagged_table.position()).cast(
            batch_df.schema[UPDATED_AT].dataType
        )
        (max_event_time,) = batch_df.agg(
            greatest(F.max(UPDATED_AT), prev_max_event_time).cast("string")
        ).first()
        deadline = col("pending_since") + lit(self.patience)
        is_overdue = (
            coalesce("moved_on_at", timestamp_or_now(max_event_time)) > deadline
        )

        with (
            staged(batch_df.select("order_id").distinct()) as batch_keys_df,
            staged(
                get_first_pending_periods(
                    fetch_by_keys(statuses_table.read(), batch_keys_df)
                )
            ) as periods_df,
        ):
            pending_df = periods_df.where(isnull("moved_on_at"))
            replace_groups(
                waiting_table,
                batch_keys_df,
                pending_df.withColumn("due_on", deadline.cast("date")),
            )
            due_df = waiting_table.read().where(
                col("due_on").between(
                    prev_max_event_time.cast("date"),
                    timestamp_or_now(max_event_time).cast("date"),
                )
            )
            timed_out_df = anti_join(
                due_df.where(is_overdue & (deadline >= prev_max_event_time)).drop(
                    "due_on"
                ),
                batch_keys_df,
                "order_id",
            )
            affected_keys_df = batch_keys_df.unionByName(
                timed_out_df.select("order_id")
            )
            replace_groups(
                flagged_table,
                affected_keys_df,
                periods_df.where(is_overdue).unionByName(timed_out_df),
                max_event_time,
            )


def get_first_pending_periods(statuses_df: DataFrame) -> DataFrame:
    """Return the start and end of the first pending period for each order that was ever pending."""
    period_starts_df = (
        statuses_df.where("pending")
        .groupBy("order_id")
        .agg(F.min(UPDATED_AT).alias("pending_since"))
    )
    non_pending_time = when(
        ~col("pending") & (col(UPDATED_AT) > col("pending_since")), col(UPDATED_AT)
    )
    grouped = matched(statuses_df, period_starts_df, "order_id").groupBy(
        "order_id", "pending_since"
    )
    return grouped.agg(F.min(non_pending_time).alias("moved_on_at"))
