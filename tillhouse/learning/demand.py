"""Top-down forecasting of weekly unit sales per store and category.

An individual series is too noisy to estimate a level or trend, but the chain-wide total is not,
and each series' share of it changes slowly. The forecast is therefore the chain's recent weekly
volume times the series' share over a longer lookback window. Several window lengths are backtested
on the most recent weeks, and their forecasts are weighted by inverse squared error (Bates and Granger, 1969).
"""

from __future__ import annotations

from datetime import date
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
)

from tillhouse.functions.clock import day_of
from tillhouse.functions.totals import total
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.gold.facts import sold_lines
from tillhouse.plans.retail import Tables
from tillhouse.sources.scratch import materialize

LEVEL_WEEKS = 4
SHARE_WEEKS = (4, 8, 13, 26, 52)

_SERIES_KEYS = ["store_id", "category"]


def forecast(silver: Tables, start_date: date, horizon_weeks: int = 4) -> DataFrame:
    """Return forecasts and actuals for `horizon_weeks` weeks from `start_date`, for each series with prior sales."""
    sales = (
        lookup_join(
            sold_lines(silver),
            silver["products"].select("product_id", "category"),
            "product_id",
        )
        .dropna(subset=["store_id", "order_timestamp"])
        .withColumn(
            "week", floor(datediff(day_of("order_timestamp"), lit(start_date)) / 7)
        )
    )

    def sum_units(start: int, end: int) -> Column:
        return expr(
            f"coalesce(sum(quantity) FILTER (WHERE week >= {start} AND week < {end}), 0)"
        )

    def sum_lookback_windows(end: int) -> Column:
        return array(*(sum_units(end - length, end) for length in SHARE_WEEKS))

    series = materialize(
        sales.groupBy(*_SERIES_KEYS)
        .agg(
            F.min("week").alias("first_sale"),
            sum_lookback_windows(0).alias("past"),
            sum_lookback_windows(-horizon_weeks).alias("trial_past"),
            (sum_units(-horizon_weeks, 0) / horizon_weeks).alias("trial_truth"),
            array(*(sum_units(week, week + 1) for week in range(horizon_weeks))).alias(
                "actuals"
            ),
        )
        .where("first_sale < 0")
    )
    squared_errors = (
        (pred - col("trial_truth")) ** 2
        for pred in _candidate_forecasts(series, "trial_past")
    )
    weights = [
        1 / (error + 1e-9) for error in series.agg(*map(total, squared_errors)).first()
    ]
    weighted_forecast = sum(
        map(mul, weights, _candidate_forecasts(series, "past"))
    ) / sum(weights)
    return series.select(
        "*", posexplode("actuals").alias("ahead", "actual_units")
    ).select(
        *_SERIES_KEYS,
        date_add(lit(start_date), 7 * col("ahead")).alias("week_start"),
        "actual_units",
        weighted_forecast.alias("forecast_units"),
    )


def _candidate_forecasts(series: DataFrame, lookback_col: str) -> list[Column]:
    """Return one weekly forecast per `SHARE_WEEKS` window, given each series' unit totals in `lookback_col`."""
    series_totals = [col(lookback_col)[i] for i in range(len(SHARE_WEEKS))]
    chain_totals = series.agg(*map(total, series_totals)).first()
    level = chain_totals[SHARE_WEEKS.index(LEVEL_WEEKS)] / LEVEL_WEEKS
    forecasts = (
        units * (level / chain_units if chain_units > 0 else 0.0)
        for units, chain_units in zip(series_totals, chain_totals, strict=True)
    )
    # Clip at zero: returns can exceed a series' sales, but planned demand cannot be negative.
    return [greatest(units, lit(0.0)) for units in forecasts]
