"""Exact deduplication against a persistent index of text digests, using only DataFrame and SQL functions."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from tillhouse.llm.frames import select_docs_with_id
from tillhouse.operators.joins import matched
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

LAYOUT_FILE = "_layout.json"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text with ASCII whitespace removed. Null is treated as empty."""
    return unhex(
        sha2(regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]+", ""), 256)
    )


class DigestIndex:
    """An index from the `digest` of every text seen so far to its canonical document (`keep_id`).

    Stored as a Parquet table at `path`, bucketed and sorted by digest so that a join shuffles only
    the new batch, never the index. A new index gets `buckets` buckets, by default one per shuffle
    partition; an existing index keeps its bucket count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        layout_path = f"{path}/{LAYOUT_FILE}"
        if not files.glob_exists(spark, layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            files.write_text(spark, layout_path, json.dumps({"buckets": buckets}))
        self.buckets: int = json.loads(files.read_text(spark, layout_path))["buckets"]

        # Register the table, because Spark reads bucketing metadata only from the catalog.
        location = next(iter(files.glob_sizes(spark, layout_path))).removesuffix(
            f"/{LAYOUT_FILE}"
        )
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id long) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :location",
            {"location": location},
        )

    def entries(self) -> DataFrame:
        """Refresh and return the index table."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return self._merged(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index, and return the canonical document for each row.

        Texts of any length are duplicates if they match after removing whitespace; null is treated as
        empty. A text from an earlier batch keeps its canonical document. Otherwise the row with the most
        code points is kept, with ties broken by smallest id. The result has `doc_id`, `keep_id`,
        `group_size` (the number of rows in the batch with that text), `kept` and `digest`.

        Rows with a null id are dropped. Repeated rows each count towards their group and get the same
        result. Other columns are ignored, and an empty batch is a no-op. The operation is idempotent:
        retrying a batch, e.g. after a failure, appends only missing digests and returns the same result.
        """
        text = col("text")
        length = coalesce(F.length(text), lit(0))
        rows = materialize(
            select_docs_with_id(docs).select(
                "doc_id", text_digest(text).alias("digest"), length.alias("length")
            )
        )

        keep_id = F.min(struct(-col("length"), "doc_id"))["doc_id"]
        # Materialize so the optimizer cannot push the anti-join below this aggregate, where a digest can be a hot key.
        groups = materialize(
            rows.groupBy("digest").agg(
                keep_id.alias("keep_id"), count("*").alias("group_size")
            )
        )
        self.unseen(groups.drop("group_size")).write.insertInto(self._table)

        return matched(
            rows, self._merged(groups.drop("keep_id"), "inner"), "digest"
        ).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
        )

    def _merged(self, digests: DataFrame, how: str) -> DataFrame:
        """Sort-merge join a batch with the index.

        Repartitioning to match the buckets avoids shuffling the index, and an append writes one file per bucket.
        """
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )
