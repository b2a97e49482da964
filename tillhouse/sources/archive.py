"""Restore CSV deliveries from an archive table with one row per record of each file.

The archive's columns are `delivery_date`, `source_table`, `file_name`, `record_no` (0 is the
header) and `record_text`. Each file is restored as a directory of chunks in Spark's partitioned layout:

    <root>/delivery_date=<day>/source_table=<table>/file_name=<name>.csv/piece=<n>/part-*

The archive preserves record boundaries, but a file with invalid quoting loses them: an unclosed
quote and a later stray quote would parse as one valid record. When restoring for loading, malformed
records containing a quote or line feed are therefore hex-encoded, one per line, in <name>.csv.malformed.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    lit,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from tillhouse.session import create_local_dataframe
from tillhouse.sources import files
from tillhouse.sources.csv_rules import is_unquoted_line, build_record_pattern
from tillhouse.sources.deliveries import Delivery
from tillhouse.sources.schema import TableSpec

# Each chunk is written by a single task, so this caps the records per task for very large files.
PIECE_RECORDS = 250_000

MALFORMED_SUFFIX = ".malformed"

_FILE_KEYS = ["delivery_date", "source_table", "file_name"]


class RestoredDelivery(Delivery):
    """A delivery in the restored layout. Malformed records are flagged invalid and never merged with other records."""

    def records(
        self, spark: SparkSession, spec: TableSpec, multiline: bool
    ) -> DataFrame:
        malformed_df = self._malformed(spark, spec).select(
            "file", lit(False).alias("is_good")
        )
        return (
            super()
            .records(spark, spec, multiline)
            .unionByName(malformed_df, allowMissingColumns=True)
        )

    def texts(self, spark: SparkSession, spec: TableSpec, multiline: bool) -> DataFrame:
        return (
            super()
            .texts(spark, spec, multiline)
            .unionByName(self._malformed(spark, spec))
        )

    def name_of(self, path_column: str) -> Column:
        file_name = substring_index(
            substring_index(path_column, "/file_name=", -1), "/", 1
        )
        return regexp_replace(file_name, rf"\Q{MALFORMED_SUFFIX}\E\z", "")

    def _malformed(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        pattern = f"{self.folder}/source_table={spec.name}/*{MALFORMED_SUFFIX}"
        if not files.glob_exists(spark, pattern):
            return create_local_dataframe(spark, [], "file string, text string")
        lines_df = spark.read.text(pattern, recursiveFileLookup=True)
        return lines_df.selectExpr(
            "_metadata.file_path AS file", "string(unhex(value)) AS text"
        )


def delivery(root: str, delivery_date: date | str = "*") -> Delivery:
    """Return the restored delivery for one date, or for all dates by default.

    Archived records have no line terminator, so carriage returns are treated as data.
    """
    return RestoredDelivery(f"{root}/delivery_date={delivery_date}", crlf=False)


def list_delivery_dates(archive_df: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ascending order."""
    return sorted(
        delivery_date
        for (delivery_date,) in archive_df.select("delivery_date").distinct().collect()
    )


def extract_delivery_date(path_column: str) -> Column:
    """Extract the delivery date from a file path column."""
    return substring(substring_index(path_column, "/delivery_date=", -1), 1, 10).cast(
        "date"
    )


def restored_file_name() -> Column:
    """Return the restored name for `file_name`: unchanged if it is a path-safe .csv name, otherwise hashed."""
    return _sanitize_path_segment("file_name", ".csv")


def restore_verbatim(archive_df: DataFrame, root: str) -> None:
    """Write the records unchanged, so that each file's chunks add up to its original size."""
    _write_records(_split_into_chunks(archive_df), root)


def restore_for_loading(
    archive_df: DataFrame, root: str, specs: Iterable[TableSpec]
) -> None:
    """Write each chunk as a standalone CSV file with exactly one header line."""
    records_df = _split_into_chunks(archive_df)
    is_header = col("record_no") == 0
    record_text = col("record_text")
    header = coalesce(
        F.min(when(is_header, substring_index(record_text, "\n", 1))),
        lit("continued,file"),
    )
    headers_df = records_df.groupBy(*_FILE_KEYS, "piece").agg(
        lit(0).alias("record_no"), header.alias("record_text")
    )

    is_safe_to_parse = is_unquoted_line(record_text)
    for spec in specs:
        is_safe_to_parse |= (col("source_table") == spec.name) & record_text.rlike(
            rf"\A{build_record_pattern(len(spec.columns))}\z"
        )
    body_df = records_df.where(~is_header).withColumn("harmless", is_safe_to_parse)
    body_df = body_df.withColumns(
        {
            "file_name": expr(
                f"IF(harmless, file_name, file_name || '{MALFORMED_SUFFIX}')"
            ),
            "record_text": expr("IF(harmless, record_text, hex(record_text))"),
        }
    )
    _write_records(body_df.drop("harmless").unionByName(headers_df), root)


def _sanitize_path_segment(name: str, suffix: str = "") -> Column:
    is_valid = col(name).rlike(r"\A[\w.-]{1,200}\z") & col(name).endswith(suffix)
    return (
        when(is_valid, col(name))
        .otherwise(concat(sha2(name, 256), lit(suffix)))
        .alias(name)
    )


def _split_into_chunks(archive_df: DataFrame) -> DataFrame:
    chunk_id = floor(col("record_no") / PIECE_RECORDS).alias("piece")
    return archive_df.select(
        "delivery_date",
        _sanitize_path_segment("source_table"),
        restored_file_name(),
        chunk_id,
        "record_no",
        "record_text",
    )


def _write_records(records_df: DataFrame, root: str) -> None:
    partition_columns = [*_FILE_KEYS, "piece"]
    (
        records_df.repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, col("record_no") != 0, "record_no")
        .select(*partition_columns, "record_text")
        .write.partitionBy(*partition_columns)
        .text(root)
    )
