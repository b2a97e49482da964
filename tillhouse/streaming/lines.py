"""Streaming jobs for the order line change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tillhouse.operators import quality
from tillhouse.operators.joins import matched, anti_join
from tillhouse.operators.merge import fetch_by_keys, upsert_latest, replace_groups
from tillhouse.plans.retail import CHANGE_ID, UPDATED_AT, get_change_feed
from tillhouse.session import run_concurrently
from tillhouse.sources.key_ranges import prune_by_key_range
from tillhouse.sources.scratch import staged
from tillhouse.sources.sieve import prefilter_by_keys
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.landing import Landing

# A line that fails any of these checks is quarantined. Failures are reported in this order.
LINE_CHECKS = (
    quality.not_null("order_item_id", "null_key"),
    quality.not_null("order_id", "null_order"),
    quality.not_null(UPDATED_AT, "null_time"),
    quality.RowCheck("bad_quantity", "quantity", "quantity > 0"),
)


class UniqueLineChanges(StreamJob):
    """Deduplicate changes across batches and append new ones to the `changes` table.

    The output table doubles as deduplication state. Only change IDs within the batch's key ranges
    are read, so older files are skipped as long as IDs increase over time.
    """

    name = "unique_line_changes"

    def source(self, landing: Landing) -> DataFrame:
        return landing.stream("order_items")

    def apply(self, batch_df: DataFrame, position: str) -> None:
        output_table = self.table("changes")
        new_df = batch_df.distinct()
        if output_table.exists():
            new_df = anti_join(
                new_df,
                prune_by_key_range(
                    output_table.read().select(CHANGE_ID), batch_df.select(CHANGE_ID)
                ),
                CHANGE_ID,
            )
        output_table.append(new_df)


class ValidatedLines(StreamJob):
    """Append valid changes to `accepted` and invalid ones to `quarantine`, with their failed checks in `faults`."""

    name = "validated_lines"

    def source(self, landing: Landing) -> DataFrame:
        return landing.stream("order_items").withColumn(
            "faults", quality.faults(LINE_CHECKS)
        )

    def apply(self, batch_df: DataFrame, position: str) -> None:
        outputs = {
            "accepted": batch_df.where(isnull("faults")).drop("faults"),
            "quarantine": batch_df.where(isnotnull("faults")),
        }
        pending_outputs = [
            name for name in outputs if self.table(name).position() != position
        ]
        run_concurrently(
            self.warehouse.spark,
            lambda name: self.table(name).append(outputs[name], position),
            pending_outputs,
        )


class MatchedLines(StreamJob):
    """Maintain the join of current lines and current orders in the `matched` table, regardless of arrival order.

    Spark's stream-stream join cannot retract or update rows, so the latest records of both sides
    are persisted, and each batch rejoins the lines affected by a change on either side.
    """

    name = "matched_lines"
    _COLUMNS = {
        "order_items": (
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
            "line_amount",
        ),
        "orders": (
            "order_id",
            "store_id",
            "customer_id",
            "order_timestamp",
            "order_status",
        ),
    }

    def source(self, landing: Landing) -> DataFrame:
        lines_df, orders_df = (
            get_change_feed(name)
            .keyed(landing.stream(name))
            .select(lit(name).alias("side"), *columns, UPDATED_AT, CHANGE_ID)
            for name, columns in self._COLUMNS.items()
        )
        return lines_df.unionByName(orders_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, position: str) -> None:
        changes_by_source = {
            name: batch_df.where(col("side") == name).select(
                *columns, UPDATED_AT, CHANGE_ID
            )
            for name, columns in self._COLUMNS.items()
        }
        run_concurrently(
            batch_df.sparkSession,
            lambda name: upsert_latest(
                self.table(name), changes_by_source[name], get_change_feed(name)
            ),
            changes_by_source,
        )

        lines_df = self._current("order_items", "line_change_id")
        orders_df = self._current("orders", "order_change_id")
        output_table = self.table("matched")
        if not output_table.exists():
            # The initial load joins every line, so there is no need to look up the affected ones.
            replace_groups(
                output_table,
                lines_df.select("order_item_id"),
                self._beside(lines_df, orders_df),
            )
            return

        line_keys_df = changes_by_source["order_items"].select("order_item_id")
        order_keys_df = changes_by_source["orders"].select("order_id").distinct()
        line_only_changes_df = anti_join(
            fetch_by_keys(lines_df, line_keys_df), order_keys_df, "order_id"
        )
        with staged(
            fetch_by_keys(lines_df, order_keys_df).unionByName(line_only_changes_df)
        ) as affected_lines_df:
            join_keys_df = affected_lines_df.select("order_id")
            candidate_orders_df = prefilter_by_keys(
                prune_by_key_range(orders_df, join_keys_df), join_keys_df
            )
            replace_groups(
                output_table,
                affected_lines_df.select("order_item_id"),
                self._beside(affected_lines_df, candidate_orders_df),
            )

    @staticmethod
    def _beside(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        joined_df = matched(lines_df, orders_df, "order_id")
        return joined_df.select(
            sorted(joined_df.columns, key=lambda name: name.endswith(CHANGE_ID))
        )

    def _current(self, name: str, change_id_alias: str) -> DataFrame:
        return (
            self.table(name)
            .read()
            .select(*self._COLUMNS[name], col(CHANGE_ID).alias(change_id_alias))
        )
