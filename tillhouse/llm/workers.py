"""Set up the Python workers that run the corpus operators' tasks."""

from __future__ import annotations

import io
import threading
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_folder

# Smaller than Spark's 64 MB default, because the executor and each of its workers hold several copies of a batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on workers, and reduce the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship the library's sources once per application. Skip if imported from an archive, which is already shipped."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = f"{create_scratch_folder(spark).path}/{_PACKAGE_DIR.name}-sources.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
