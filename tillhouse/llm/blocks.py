"""Multi-pass text processing with corpus-wide fingerprint counts between passes.

The texts are shuffled once into blocks of bounded size, and Spark reuses that shuffle for every
pass. In a counting pass, each block emits partial counts for its distinct fingerprints and receives
the totals in the same order. Positions are never shuffled: the next pass recomputes the fingerprints.
Every step is deterministic, so failed tasks are safe to retry.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, pmod, xxhash64

from tillhouse.llm.arrays import Ragged, changes
from tillhouse.llm.frames import text
from tillhouse.llm.workers import prepare_workers

BLOCK_BYTES = 2 << 20
BLOCKS_PER_BUCKET = 2
MAX_COUNT = np.iinfo(np.uint32).max

# A fingerprint may occur in every block, so cap the number of blocks that one task aggregates.
TEAM_BLOCKS = 1 << 19

PARTIAL_COUNTS_SCHEMA = "block long, bucket long, keys binary, counts binary"
TOTAL_COUNTS_SCHEMA = "block long, bucket long, counts binary"


class Fingerprints(NamedTuple):
    """The fingerprints (`keys`) of the items at `positions` in a block.

    `routes` determine the bucket in which each key is counted. If they are a second, independent hash,
    a key can only collide with the few million others in its bucket, regardless of corpus size.
    """

    positions: np.ndarray
    keys: np.ndarray
    routes: np.ndarray


@dataclass(frozen=True)
class Block:
    """One block's texts, sorted by id with nulls first, and its side input (`notes`) from earlier passes."""

    number: int
    doc_ids: pa.Array
    texts: Ragged
    notes: pa.Table | None
    buckets: int

    def counts(self, pass_name: str, fingerprints: Fingerprints) -> np.ndarray:
        """Return the corpus-wide count of each fingerprint that this block emitted in the named counting pass."""
        totals = self.notes.filter(pc.equal(self.notes["census"], pass_name)).sort_by(
            "bucket"
        )
        _, _, inverse = _deduplicate_keys(fingerprints, self.buckets)
        return Ragged.from_binary(totals["counts"], np.uint32).values[inverse]


class BlockedCorpus:
    """A corpus's `doc_id` and `text`, hash-partitioned by id into blocks of about `block_bytes`. No text is split."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        prepare_workers(docs.sparkSession)
        texts = docs.select(
            col("doc_id").cast("long"),
            coalesce(text(), lit("")).cast("binary").alias("text"),
        )
        total_bytes = texts.agg(F.sum(length("text") + 8)).first()[0] or 1
        self._count = math.ceil(total_bytes / block_bytes)
        self._blocks = texts.withColumn("block", self.block_of("doc_id")).groupBy(
            "block"
        )

    def block_of(self, doc_id: str) -> Column:
        """Return the block number for a document id column."""
        return pmod(xxhash64(doc_id), lit(self._count))

    def apply(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each block, cogrouped with `side_input` on the `block` column if given."""
        buckets = math.ceil(self._count / BLOCKS_PER_BUCKET)

        def process_block(rows: pa.Table, side_rows: pa.Table | None) -> pa.Table:
            rows = rows.sort_by(
                [("doc_id", "ascending"), ("text", "ascending")],
                null_placement="at_start",
            )
            doc_ids = rows["doc_id"].combine_chunks()
            texts = Ragged.from_binary(rows["text"])
            return func(
                Block(rows["block"][0].as_py(), doc_ids, texts, side_rows, buckets)
            )

        if side_input is None:
            return self._blocks.applyInArrow(
                lambda rows: process_block(rows, None), schema
            )
        return self._blocks.cogroup(side_input.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def census(
        self,
        name: str,
        func: Callable[[Block], Fingerprints],
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Count the fingerprints that `func` extracts, across all blocks.

        Use the result as the side input of a later pass to look up totals with `Block.counts`.
        """
        partials = self.apply(
            lambda block: _compute_partial_counts(block, func(block)),
            PARTIAL_COUNTS_SCHEMA,
            side_input,
        )
        return _compute_total_counts(partials, self._count).withColumn(
            "census", lit(name)
        )


def _deduplicate_keys(
    fingerprints: Fingerprints, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys sorted by bucket and value, their bucket ids, and the inverse indices."""
    keys, inverse = np.unique(fingerprints.keys, return_inverse=True)
    bucket_ids = np.empty(len(keys), np.min_scalar_type(buckets))
    bucket_ids[inverse] = fingerprints.routes % np.uint64(buckets)
    order = np.argsort(bucket_ids, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return keys[order], bucket_ids[order], ranks[inverse]


def _compute_partial_counts(block: Block, fingerprints: Fingerprints) -> pa.Table:
    keys, bucket_ids, inverse = _deduplicate_keys(fingerprints, block.buckets)
    bucket_starts = np.flatnonzero(changes(bucket_ids))
    by_bucket = Ragged(keys, np.append(bucket_starts, len(keys)))
    return pa.table(
        {
            "block": np.full(len(bucket_starts), block.number),
            "bucket": bucket_ids[bucket_starts].astype(np.int64),
            "keys": by_bucket.to_binary(),
            "counts": by_bucket.holding(
                np.bincount(inverse).astype(np.uint32)
            ).to_binary(),
        }
    )


def _compute_total_counts(tallies: DataFrame, num_blocks: int) -> DataFrame:
    """Return the totals for each row of partial counts, using tree aggregation above `TEAM_BLOCKS` blocks."""
    if num_blocks <= TEAM_BLOCKS:
        return tallies.groupBy("bucket").applyInArrow(
            lambda rows: _lookup_total_counts(rows, None), TOTAL_COUNTS_SCHEMA
        )
    groups = tallies.withColumn("team", expr(f"block DIV {TEAM_BLOCKS}")).groupBy(
        "bucket", "team"
    )
    totals = _compute_total_counts(
        groups.applyInArrow(_merge_group_counts, PARTIAL_COUNTS_SCHEMA),
        math.ceil(num_blocks / TEAM_BLOCKS),
    )
    return groups.cogroup(totals.groupBy("bucket", "block")).applyInArrow(
        _lookup_total_counts, TOTAL_COUNTS_SCHEMA
    )


def _sum_counts_by_key(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Sum partial counts by key, returning the distinct keys, their totals, and the inverse indices."""
    counts = Ragged.from_binary(tallies["counts"], np.uint32)
    keys, inverse = np.unique(
        Ragged.from_binary(tallies["keys"], np.uint64).values, return_inverse=True
    )
    return (
        keys,
        np.minimum(np.bincount(inverse, counts.values), MAX_COUNT).astype(np.uint32),
        counts.holding(inverse),
    )


def _merge_group_counts(tallies: pa.Table) -> pa.Table:
    keys, counts, _ = _sum_counts_by_key(tallies)
    columns = [
        tallies["team"][:1],
        tallies["bucket"][:1],
        [keys.tobytes()],
        [counts.tobytes()],
    ]
    return pa.table(columns, ["block", "bucket", "keys", "counts"])


def _lookup_total_counts(tallies: pa.Table, team_totals: pa.Table | None) -> pa.Table:
    _, totals, inverse = _sum_counts_by_key(tallies)
    if team_totals is not None:
        totals = Ragged.from_binary(team_totals["counts"], np.uint32).values
    return tallies.select(["block", "bucket"]).append_column(
        "counts", inverse.holding(totals[inverse.values]).to_binary()
    )
