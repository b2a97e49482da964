"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import TempFolder, writer_without_success_file

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions may run without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TempFolder:
    """Create an empty temporary folder under the checkpoint directory. It is removed when Spark exits."""
    return TempFolder(spark, get_shared_folder(spark))


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back, so they are computed only once.

    This truncates lineage like a checkpoint. It also enables column pruning downstream and gives
    the optimizer accurate size statistics for choosing broadcast joins.
    """
    return _write_and_read(
        rows, create_scratch_folder(rows.sparkSession), rows.sparkSession, compression
    )


@contextmanager
def staged(
    rows: DataFrame, reader: SparkSession | None = None, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits. `reader` is the session used to read them."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read(rows, folder, reader or rows.sparkSession, compression)
    finally:
        folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files as each query finishes instead of waiting for garbage collection.

    Has no effect if the setting is already explicitly configured on the session.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _write_and_read(
    rows: DataFrame, folder: TempFolder, reader: SparkSession, compression: str | None
) -> DataFrame:
    path = f"{folder.path}/rows"
    writer_without_success_file(rows).parquet(path, compression=compression)
    return reader.read.schema(rows.schema).parquet(path)
