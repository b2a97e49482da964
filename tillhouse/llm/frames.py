"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, chunk_slices
from tillhouse.llm.workers import prepare_workers
from tillhouse.sources.scratch import staged

# Process text in chunks of this size so that NumPy's temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

SLICES_PER_PARTITION = 2


def map_texts(
    func: Callable[[Ragged], pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to the UTF-8 bytes of `text` in chunks of whole texts, producing a `return_type` column.

    Null texts are passed as empty texts.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = Ragged.from_binary(batch)
            for row_slice in chunk_slices(texts.lengths, chunk_bytes):
                yield func(texts[row_slice])

    prepare_workers(SparkSession.active())
    return arrow_udf(evaluate, return_type)(text())


def text() -> Column:
    """Return the `text` column cast to string, since an all-null column may be untyped."""
    return col("text").cast("string")


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from the rows with a non-null id."""
    return docs.select(col("doc_id").cast("long"), text()).where("doc_id IS NOT NULL")


def filter_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked `kept` in `decisions`, with all columns, deduplicated on `doc_id` and `text`."""
    kept_ids = decisions.where("kept").selectExpr("doc_id AS kept_id").distinct()
    return docs.join(
        kept_ids, docs["doc_id"] == kept_ids["kept_id"], "left_semi"
    ).dropDuplicates(["doc_id", "text"])


def sample_by_hash(df: DataFrame, key: str, total: int, limit: int) -> DataFrame:
    """Return a deterministic training sample of at most `limit` of the `total` rows, chosen by the hash of `key`."""
    key_hash = xxhash64(key)
    return (
        df.where(pmod(key_hash, lit(max(1, total // (2 * limit + 32)))) == 0)
        .orderBy(key_hash)
        .limit(limit)
    )


def sample_per_label(df: DataFrame, limit: int) -> DataFrame:
    """Return a stratified training sample: the lowest distinct hashes (`lot`) for each `label`.

    Each label gets an equal quota of `limit`, so rare labels are represented. The result is a local
    DataFrame that includes each label's `count` of distinct hashes in `df`.
    """
    spark = df.sparkSession
    with staged(df.select("label", "lot").distinct()) as distinct:
        label_counts = distinct.groupBy("label").count().limit(limit + 1).toArrow()
        if len(label_counts) > limit:
            raise ValueError("there are more labels than rows in the sample")
        quota = limit // max(len(label_counts), 1)
        with_counts = distinct.join(
            broadcast(spark.createDataFrame(label_counts)), "label"
        )
        # Downsample each label to about two to four times its quota before collecting.
        sample = with_counts.where(
            f"pmod(lot, greatest(1, count DIV {2 * quota + 32})) = 0"
        ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("lot", "ascending")])
    labels = sample["label"].to_numpy()
    return spark.createDataFrame(
        sample.filter(np.arange(len(sample)) - np.searchsorted(labels, labels) < quota)
    )


def with_preceding_total(
    df: DataFrame, keys: Sequence[str], sort_hash: Column, amount: Column
) -> DataFrame:
    """Return each row as the struct `row`, with `before`: the exclusive running total of `amount` for its key.

    Rows are ordered by `sort_hash`, which must be a 64-bit hash. Its leading bits split each key's rows
    into even slices, however skewed the key, and only one subtotal per slice is passed between tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_bits = (num_partitions * SLICES_PER_PARTITION).bit_length()
    sliced = df.select(
        struct("*").alias("row"),
        struct(*keys).alias("key"),
        shiftright(sort_hash, 64 - prefix_bits).alias("slice"),
        sort_hash.alias("lot"),
        amount.alias("amount"),
    )

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("amount")

    sums = sliced.groupBy("key", "slice").agg(F.sum("amount").alias("amount"))
    offsets = sums.select(
        "key",
        "slice",
        sum_preceding(Window.partitionBy("key").orderBy("slice")).alias("carried"),
    )
    sum_in_slice = sum_preceding(Window.partitionBy("key", "slice").orderBy("lot"))
    return sliced.join(offsets, ["key", "slice"]).select(
        "row", (col("carried") + sum_in_slice).alias("before")
    )
