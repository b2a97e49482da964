"""Named queries for the daily job. Each replays a dataset's changes run by run and refreshes a new warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import END_OF_TIME, timestamp_or_now
from tillhouse.functions.totals import MONEY_TYPE, sum_money
from tillhouse.operators.columns import union_all
from tillhouse.plans.daily.exports import load_to_gold
from tillhouse.plans.dataset import (
    JUNE,
    RUNS,
    Dataset,
    Run,
    restore_scratch_deliveries,
    create_scratch_landing,
    create_scratch_warehouse,
)
from tillhouse.plans.gold import facts, wide
from tillhouse.plans.gold.dimensions import DIMENSIONS
from tillhouse.plans.retail import SOURCES, get_silver_name
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources import archive as archives

_TABLE_KEYS = {
    **{get_silver_name(name): spec.key for name, spec in SOURCES.items()},
    **{name: dimension.key for name, dimension in DIMENSIONS.items()},
    wide.NAME: "order_id",
    facts.NAME: "order_id",
}
_TABLE_SUMMARY_SCHEMA = f"table_name string, row_count bigint, key_count bigint, closed_count bigint, amount {MONEY_TYPE}"
