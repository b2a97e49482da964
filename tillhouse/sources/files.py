"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each path that matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or ()
    }


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's inputs before pruning. Does not trigger a Spark job."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a DataFrame's estimated size is within the broadcast threshold. Does not trigger a Spark job."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def writer_without_success_file(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that omits the _SUCCESS marker, for directories whose readers don't need it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


class TempFolder:
    """A uniquely named temporary directory, created under `parent` and deleted when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/tillhouse-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory now instead of at exit."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_part(self, path: str) -> None:
        """Recursively delete a path inside the directory. Raises `ValueError` for any other path."""
        if not path.startswith(f"{self.path}/") or ".." in path.removeprefix(self.path):
            raise ValueError(f"{path} is not inside {self.path}")
        self._system.delete(self._location.suffix(path.removeprefix(self.path)), True)
