"""Pack documents into training sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Packing depends only on chunk lengths, and the number of distinct lengths is bounded by the sequence
capacity. The whole corpus is therefore solved as one bin packing problem over its length histogram.
Each chunk is then assigned a slot based on its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    collect_list,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, to_list_column, ragged_ranges
from tillhouse.llm.frames import with_preceding_total
from tillhouse.llm.tokens import Vocabulary
from tillhouse.session import create_local_dataframe
from tillhouse.sources.scratch import materialize

PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
SLOTS_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each text and split it into chunks of `capacity` tokens, with any remainder in the first chunk.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids`. A null or empty text yields one chunk containing the end token. Rows with a
    null or duplicate id are treated as ordinary documents. Other columns are ignored.
    """

    def split_into_chunks(token_ids: Ragged) -> pa.Array:
        chunk_indices = ragged_ranges(0, -(-token_ids.lengths // capacity))
        ends = (
            chunk_indices.spread((token_ids.lengths - 1) % capacity + 1)
            + chunk_indices.values * capacity
        )
        lengths = np.minimum(ends, capacity)
        fields = {
            "piece": chunk_indices.values.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": Ragged.of_lengths(token_ids.values, lengths).to_binary(),
        }
        return to_list_column(
            pa.record_batch(fields).to_struct_array(), chunk_indices.offsets
        )

    return docs.select(
        "doc_id", inline(vocabulary.per_document(split_into_chunks, PIECES_SCHEMA))
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset`, leaving no gaps within a sequence.

    `chunks` must have `doc_id`, `piece` and a `length` between 1 and `capacity`. Existing
    `sequence_id` and `offset` columns are replaced, and all others are preserved. Chunks of equal
    length are ranked by a hash of `doc_id` and `piece`, so packing is deterministic. Empty input
    produces an empty result.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), compression="zstd")
    histogram = dict(chunks.groupBy("length").count().limit(capacity + 1).collect())
    # Each packing pattern exhausts or nearly exhausts a length, so the slot count depends only on the capacity.
    slots = create_local_dataframe(
        chunks.sparkSession, _assign_slots(histogram, capacity), SLOTS_SCHEMA
    )
    ranked_df = with_preceding_total(
        chunks, ["length"], xxhash64("doc_id", "piece"), lit(1)
    )
    join_condition = expr(
        "row.length = length AND before >= first_rank AND before < end_rank"
    )
    return ranked_df.join(broadcast(slots), join_condition).selectExpr(
        "row.*",
        "first_sequence + (before - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (before - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per `sequence_id`, with their concatenated `ids`, `offsets` and `doc_ids`."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )


def pack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Fill bins greedily, yielding each pattern of chunk lengths and the number of bins that use it.

    Following Fleszar and Hindi (2002), each bin starts with the longest remaining chunk, so that long
    chunks are placed while short ones are still available to fill the slack. A pattern remains
    optimal while enough of its chunks remain, so all its repetitions are applied at once.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    remaining = +Counter(histogram)
    while remaining:
        longest = max(remaining)
        pattern = Counter([longest]) + find_best_subset(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        remaining -= Counter(
            {length: count * num_bins for length, count in pattern.items()}
        )
        yield pattern, num_bins


def find_best_subset(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Find the chunk lengths with the largest sum not exceeding `capacity`, preferring longer chunks.

    Solves subset sum with a bitset: bit s of `reachable` is set if some of the chunks seen so far sum to s.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        for _ in range(min(available[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break

    subset = Counter()
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining & 1:
            subset[length] += 1
            remaining -= length
    return subset


def _assign_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a `SLOTS_SCHEMA` row for each length in each pattern, with its range of chunk ranks and starting position."""
    sequence_id, next_rank = 0, Counter()
    for pattern, num_bins in pack_bins(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_bins, count, sequence_id, offset
            next_rank[length] += count * num_bins
            offset += length * count
        sequence_id += num_bins
