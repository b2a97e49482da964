"""Null-safe sums for reports: nulls are ignored, and empty input sums to 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TYPE = "decimal(38,2)"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the exact decimal type used in reports, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column as `MONEY_TYPE`, defaulting to 0."""
    return to_money(F.sum(amount))


def total(quantity: Column | str) -> Column:
    """Sum a numeric column, defaulting to 0."""
    return coalesce(F.sum(quantity), lit(0))
