"""Read deliveries: directories containing a full CSV export of the source tables."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, replace, substring_index, url_decode

from tillhouse.operators.columns import union_all
from tillhouse.session import create_local_dataframe
from tillhouse.sources import files
from tillhouse.sources.csv_files import read_csv, read_raw_records
from tillhouse.sources.csv_rules import violations
from tillhouse.sources.schema import TableSpec


@dataclass(frozen=True)
class Delivery:
    """The CSV files in `folder`, which may be a glob. If `crlf` is false, only LF is treated as a line ending."""

    folder: str
    crlf: bool = True

    def missing_tables(self, spark: SparkSession, tables: Collection[str]) -> list[str]:
        """Return the names in `tables` that have no files in this delivery."""
        return [
            table
            for table in tables
            if not files.glob_exists(spark, self._pattern(table))
        ]

    def list_files(self, spark: SparkSession, tables: Collection[str]) -> DataFrame:
        """List the `source_table`, `path` and `length` of each file without reading its contents."""
        missing = self.missing_tables(spark, tables)
        listing_dfs = (
            spark.read.load(
                self._paths(spark, table), "binaryFile", recursiveFileLookup=True
            ).select(lit(table).alias("source_table"), "path", "length")
            for table in tables
            if table not in missing
        )
        return union_all(
            [
                create_local_dataframe(
                    spark, [], "source_table string, path string, length bigint"
                ),
                *listing_dfs,
            ]
        )

    def records(
        self, spark: SparkSession, spec: TableSpec, multiline: bool
    ) -> DataFrame:
        """Read a table's valid and invalid records using `read_csv`."""
        return read_csv(
            spark, self._paths(spark, spec.name), spec, multiline, self.crlf
        )

    def texts(self, spark: SparkSession, spec: TableSpec, multiline: bool) -> DataFrame:
        """Read a table's unparsed records as `file` and `text`."""
        return read_raw_records(
            spark, self._paths(spark, spec.name), spec, multiline, self.crlf
        )

    def faults(
        self, spark: SparkSession, spec: TableSpec, multiline: bool
    ) -> DataFrame:
        """Count a table's schema violations by `file_name`, `column_name`, `reason` and `raw_value`."""
        raw_records_df = self.texts(spark, spec, multiline).withColumn(
            "source_table", lit(spec.name)
        )
        violations_df = violations(
            raw_records_df, "source_table", "text", [spec], multiline
        )
        group_columns = [
            "source_table",
            self.name_of("file").alias("file_name"),
            "column_name",
            "reason",
            "raw_value",
        ]
        return violations_df.groupBy(group_columns).agg(
            count("*").alias("record_count")
        )

    def name_of(self, path_column: str) -> Column:
        """Extract the original file name from a path column. Spark reports paths URL-encoded."""
        return url_decode(
            replace(substring_index(path_column, "/", -1), lit("+"), lit("%2B"))
        )

    def _paths(self, spark: SparkSession, table: str) -> list[str]:
        """Return a table's file paths with glob metacharacters escaped, so Spark reads them literally."""
        return [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
            for path in files.glob_sizes(spark, self._pattern(table))
        ]

    def _pattern(self, table: str) -> str:
        """Build the glob for a table's files: <table>.csv, <table>_<number>.csv, or CSV files in its subdirectory."""
        return f"{self.folder}/{{{table}.csv,{table}_[0-9]*.csv,{table}/*.csv,source_table={table}/*.csv}}"
