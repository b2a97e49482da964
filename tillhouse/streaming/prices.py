"""Streaming job for the product change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.merge import fetch_by_keys, upsert_latest, replace_groups
from tillhouse.operators.ordered import (
    add_window_measures,
    find_value_changes,
    next_non_null,
)
from tillhouse.plans.retail import CHANGE_ID, UPDATED_AT, get_change_feed
from tillhouse.sources.scratch import staged
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.landing import Landing

_PRICE_CHANGES_FEED = get_change_feed("products").per_moment


class PriceHistory(StreamJob):
    """Maintain each product's SCD Type 2 price history in the `periods` table.

    A late change can split, extend or merge periods in ways that cannot be derived from the periods alone. The
    `quotes` table therefore stores every timestamped price, and each batch rebuilds the affected products' history.
    """

    name = "price_history"

    def source(self, landing: Landing) -> DataFrame:
        return _PRICE_CHANGES_FEED.keyed(landing.stream("products")).select(
            "product_id", UPDATED_AT, CHANGE_ID, "price"
        )

    def apply(self, batch_df: DataFrame, position: str) -> None:
        quotes_table = self.table("quotes")
        batch_keys_df = batch_df.select("product_id").distinct()
        upsert_latest(quotes_table, batch_df, _PRICE_CHANGES_FEED)
        price_changes_df = find_value_changes(
            fetch_by_keys(quotes_table.read(), batch_keys_df),
            ["product_id"],
            [UPDATED_AT],
            "price",
        )
        with staged(
            price_changes_df.selectExpr(
                "product_id", "price", f"{UPDATED_AT} AS valid_from"
            )
        ) as period_starts_df:
            periods_df = add_window_measures(
                period_starts_df,
                ["product_id"],
                ["valid_from"],
                valid_to=next_non_null("valid_from"),
            )
            replace_groups(self.table("periods"), batch_keys_df, periods_df)
