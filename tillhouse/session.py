"""Helpers for creating, configuring and sharing a Spark session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Retail join keys are skewed (e.g. the walk-in customer, a best seller, the online store). These settings
# make adaptive query execution split skewed partitions at lower thresholds, even if that adds a shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# In local mode, planning overhead dominates most jobs. These settings share the codegen cache across
# jobs and streams, keep generated code for wide rows small enough to compile quickly, skip Python
# stack inspection on DataFrame calls, omit unused plan descriptions and Parquet size statistics,
# and tune the JVM for throughput. Streaming queries rename local checkpoint files directly, because
# Hadoop's default implementation spawns several processes per file.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:CICompilerCount=8 -XX:ReservedCodeCacheSize=512m"
        " -XX:MetaspaceSize=400m"
    ),
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.maxFields": "50",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.parquet.size.statistics.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.buffer.pageSize": "4m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session for the warehouse jobs. The master comes from spark-submit unless `settings` overrides it."""
    return apply_skew_settings(
        SparkSession.builder.appName("tillhouse")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


def build_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session that runs in local mode."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **resource_settings, **(settings or {})})


def apply_skew_settings(spark: SparkSession) -> SparkSession:
    """Apply `SKEW_SETTINGS` without overriding values already set on the session."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, task: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `task` on each item as concurrent Spark jobs, so that large tables don't block small ones.

    Every task runs to completion even if another fails; the first exception in item order is then raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a local relation from a few configuration or report rows, so Spark has size statistics for it."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
