"""Named queries for the streaming jobs.

Each query writes a dataset's feeds to the landing zone in two batches. Between batches, the job
stops and then resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.totals import sum_money
from tillhouse.operators.columns import union_with_label
from tillhouse.plans.dataset import (
    JULY,
    JUNE,
    Dataset,
    create_scratch_landing,
    create_scratch_warehouse,
)
from tillhouse.plans.retail import CHANGE_ID, LOAD_DATE, SOURCES, UPDATED_AT
from tillhouse.streaming import ingest, lines, orders, prices
