"""Helpers shared by the tests."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from types import SimpleNamespace
from unittest import mock

from pyspark.sql import DataFrame, SparkSession
from tillhouse.operators.skew import SLICE_ROWS_SETTING
from tillhouse.session import LOCAL_SETTINGS, build_local_session, apply_skew_settings
from tillhouse.sources import files
from tillhouse.sources.key_ranges import FILE_BYTES_SETTING

# Lower the thresholds so that keys with a dozen rows are split as skewed, and every stored file
# is large enough to be searched and retained.
STRESS_SETTINGS = {SLICE_ROWS_SETTING: "4", FILE_BYTES_SETTING: "1500"}

# Disable automatic broadcast joins.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def start_session() -> SparkSession:
    """Start a local session without the JVM's optimising compiler, whose overhead isn't worth it for short jobs."""
    java_options_key = "spark.driver.extraJavaOptions"
    settings = {
        java_options_key: f"{LOCAL_SETTINGS[java_options_key]} -XX:TieredStopAtLevel=1",
        "spark.sql.shuffle.partitions": "3",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    spark = build_local_session(8, "8g", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session that shares the SparkContext but has its own configuration."""
    session = apply_skew_settings(spark.newSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def day(day_of_month: float) -> datetime:
    """Return the start of the given day in January 2026."""
    return datetime(2026, 1, 1) + timedelta(days=day_of_month - 1)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert Counter(map(tuple, df.collect())) == Counter(map(tuple, expected))


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield shuffle write metrics for jobs run in the block. `rows` and `bytes` are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    totals = SimpleNamespace(rows=0, bytes=0)
    first_stage_id = context.dagScheduler().nextStageId()
    yield totals
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            metrics = context.statusStore().lastStageAttempt(stage_id)
            totals.rows += metrics.shuffleWriteRecords()
            totals.bytes += metrics.shuffleWriteBytes()


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


@contextmanager
def stopping(after: int) -> Iterator[None]:
    """Allow `after` table writes to commit, then raise SimulatedCrash just before each later commit."""
    write_text = files.write_text
    write_counter = count()

    def write_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if next(write_counter) >= after:
            raise SimulatedCrash(f"stopped before {path}")
        write_text(spark, path, text)

    with mock.patch.object(files, "write_text", write_or_crash):
        yield
