"""Test each model against a simple baseline on held-out rows, and check for leakage of future data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.comparison import run_sql
from tests.support import assert_rows, day
from tillhouse.functions.clock import timestamp_or_now
from tillhouse.learning import queries
from tillhouse.learning.segments import segment_customers
from tillhouse.plans.dataset import JUNE, MAY

PURCHASES_SQL = """
    WITH bought AS (
        SELECT DISTINCT customer_id, product_id, order_timestamp < DATE '2026-05-01' AS past
        FROM sold_lines WHERE customer_id NOTNULL AND product_id NOTNULL AND order_timestamp NOTNULL
    ), chart AS (
        SELECT product_id, count(*) AS buyers FROM bought WHERE past GROUP BY product_id
    ), best_sellers AS (
        SELECT customer_id, unnest(min_by(product_id, (-buyers, product_id), 10)) AS product_id
        FROM (SELECT DISTINCT customer_id FROM bought WHERE past) CROSS JOIN chart
        ANTI JOIN (FROM bought WHERE past) USING (customer_id, product_id)
        GROUP BY customer_id
    )
"""


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_cancellation_model_auc_is_comparable_to_payment_method_baseline(
    spark, trading_data
):
    sql = """
        WITH labelled AS (
            SELECT *, lower(trim(order_status)) IS NOT DISTINCT FROM 'cancelled' AS truth,
                   if(order_timestamp < DATE '2026-05-01', truth::INT, NULL) AS taught,
                   coalesce(avg(taught) OVER (PARTITION BY payment_method), avg(taught) OVER ()) AS rate
            FROM current_orders WHERE order_timestamp NOTNULL
        )
        SELECT truth, rate, cancelled, cancel_probability
        FROM (FROM labelled WHERE taught IS NULL) FULL JOIN result USING (order_id)
    """
    scored = run_sql(
        trading_data,
        sql,
        result=queries.order_cancellation_model(spark, trading_data).toArrow(),
    )
    assert (scored.cancelled == scored.truth).all()
    assert scored.cancel_probability.between(0, 1).all()
    baseline_auc = area_under_curve(scored.truth, scored.rate)
    assert (
        area_under_curve(scored.truth, scored.cancel_probability) >= baseline_auc - 0.03
    )


def test_customer_return_model_auc_is_at_least_recency_baseline(spark, trading_data):
    sql = """
        SELECT *
        FROM (
            SELECT customer_id, count(*) FILTER (age > 0) AS orders, min(age) FILTER (age > 0) AS days,
                   bool_or(age BETWEEN -60 AND 0) AS truth
            FROM (SELECT *, DATE '2026-05-01' - order_timestamp::DATE AS age FROM current_orders)
            WHERE customer_id NOTNULL GROUP BY customer_id HAVING orders > 0
        ) FULL JOIN result USING (customer_id)
    """
    scored = run_sql(
        trading_data,
        sql,
        result=queries.customer_return_model(spark, trading_data).toArrow(),
    )
    for actual_col, expected_col in {
        "past_orders": "orders",
        "recency_days": "days",
        "ordered_again": "truth",
    }.items():
        assert (scored[actual_col] == scored[expected_col]).all()
    assert scored.return_probability.between(0, 1).all()
    assert area_under_curve(
        scored.truth, scored.return_probability
    ) >= area_under_curve(scored.truth, -scored.days)


def test_forecast_mse_is_no_worse_than_four_week_average_baseline(spark, trading_data):
    sql = """
        WITH sales AS (
            SELECT store_id, category, quantity, floor((order_timestamp::DATE - DATE '2026-06-01') / 7) AS week
            FROM sold_lines LEFT JOIN current_products USING (product_id) WHERE store_id NOTNULL
        ), series AS (
            SELECT store_id, category, DATE '2026-06-01' + 7 * ahead::INT AS week_start,
                   coalesce(sum(quantity) FILTER (week = ahead), 0)::BIGINT AS truth,
                   coalesce(sum(quantity) FILTER (week BETWEEN -4 AND -1), 0) / 4 AS recent
            FROM sales, range(4) AS t(ahead) GROUP BY store_id, category, ahead HAVING min(week) < 0
        )
        SELECT truth, recent, actual_units, forecast_units
        FROM series s FULL JOIN result r
          ON r.store_id = s.store_id AND r.category IS NOT DISTINCT FROM s.category AND r.week_start = s.week_start
    """
    weeks = run_sql(
        trading_data, sql, result=queries.demand_forecast(spark, trading_data).toArrow()
    )
    assert (weeks.actual_units == weeks.truth).all()
    assert (weeks.forecast_units >= 0).all()
    assert ((weeks.forecast_units - weeks.truth) ** 2).mean() <= (
        (weeks.recent - weeks.truth) ** 2
    ).mean()


def test_segments_have_lower_inertia_than_spend_quintiles(spark, trading_data):
    customers = (
        queries.customer_segments(spark, trading_data)
        .orderBy("spend", "customer_id")
        .toPandas()
    )
    sql = """
        SELECT customer_id, max(max(order_timestamp::DATE)) OVER () - max(order_timestamp::DATE) AS recency_days,
               count(*) AS order_count, coalesce(sum(total_amount), 0) AS spend
        FROM current_orders WHERE customer_id NOTNULL AND order_timestamp NOTNULL
        GROUP BY customer_id ORDER BY spend, customer_id
    """
    pd.testing.assert_frame_equal(
        customers.drop(columns="segment"), run_sql(trading_data, sql), check_dtype=False
    )
    features = np.log1p(
        customers[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == customers.segment).mean() >= 0.95
    assert compute_inertia(customers.segment) <= 0.8 * compute_inertia(
        customers.index * 5 // len(customers)
    )


def test_identical_customers_share_one_segment(spark):
    orders = spark.range(8).selectExpr("id AS customer_id", "5 AS total_amount")
    assert_rows(
        segment_customers(
            orders.withColumn("order_timestamp", timestamp_or_now(day(1)))
        ).select("segment"),
        [(1,)] * 8,
    )


def test_category_model_beats_majority_class_baseline(spark, trading_data):
    products = queries.product_category_fill(spark, trading_data).toPandas()
    unseen_products_sql = """
        SELECT product_id, nullif(lower(trim(category)), '') AS known_category FROM current_products
        WHERE known_category IS NULL OR NOT coalesce(created_timestamp < DATE '2026-01-01', false) ORDER BY product_id
    """
    actual = products.sort_values("product_id", ignore_index=True).drop(
        columns="predicted_category"
    )
    pd.testing.assert_frame_equal(actual, run_sql(trading_data, unseen_products_sql))
    labelled = products.dropna(subset="known_category")
    errors = (labelled.predicted_category != labelled.known_category).sum()
    assert products.predicted_category.notna().all()
    assert errors <= (len(labelled) - labelled.known_category.value_counts().max()) / 3


def test_forecast_counts_bulk_orders_and_returns_in_full(spark, tmp_path):
    quantities = [*[1] * 200, 10_000, -200]
    sales = [
        (JUNE.at - timedelta(weeks=week), units)
        for week in range(1, 9)
        for units in quantities
    ]
    rows = [
        {
            "order_timestamp": timestamp,
            "quantity": units,
            "store_id": 1,
            "load_date": JUNE.day,
        }
        | dict.fromkeys(["order_id", "order_item_id", "change_id"], row_id)
        for row_id, (timestamp, units) in enumerate(sales)
    ]
    data_dir = made_up.write_dataset(
        tmp_path, {"bronze_orders": rows, "bronze_order_items": rows}
    )
    assert list(
        queries.demand_forecast(spark, data_dir).toPandas().forecast_units
    ) == pytest.approx([sum(quantities)] * 4)


OTHER_ORDERS = {
    "customer_id": 100,
    "store_id": 1,
    "total_amount": 1,
    "order_timestamp": datetime(2026, 6, 2),
}


@pytest.mark.parametrize(
    ("query", "outcome", "cutoff", "other_future"),
    [
        (queries.demand_forecast, "actual_units", JUNE.day, OTHER_ORDERS),
        (queries.customer_return_model, "ordered_again", MAY.day, OTHER_ORDERS),
        (
            queries.order_cancellation_model,
            "cancelled",
            MAY.day,
            {"order_status": "Cancelled"},
        ),
        (
            queries.product_category_fill,
            "known_category",
            queries.CATALOGUE_CUTOFF,
            {"category": "Toys"},
        ),
    ],
)
def test_data_on_or_after_cutoff_does_not_leak_into_predictions(
    spark, tmp_path, query, outcome, cutoff, other_future
):
    tables = made_up.generate_sales_tables()
    data_dirs = [made_up.write_dataset(tmp_path / "one", tables)]
    name, time_col = (
        ("products", "created_timestamp")
        if "category" in other_future
        else ("orders", "order_timestamp")
    )
    for row in tables[f"bronze_{name}"]:
        if row[time_col] and row[time_col].date() >= cutoff:
            row.update(other_future)
    data_dirs.append(made_up.write_dataset(tmp_path / "other", tables))
    predictions = [query(spark, data_dir).drop(outcome) for data_dir in data_dirs]
    pd.testing.assert_frame_equal(
        *(df.orderBy(df.columns).toPandas() for df in predictions)
    )
