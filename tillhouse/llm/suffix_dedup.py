"""Exact substring deduplication using suffix arrays over bounded shards of the corpus.

A corpus is too large for one suffix array, so the text is sharded by content to co-locate identical
windows. A window's anchor is its minimizer: the substring, about a third of its length, with the
lowest hash. Consecutive windows that share an anchor form a piece.

1. Count anchors across the corpus. A piece with a unique anchor has no duplicates and is not shuffled.
2. Shuffle the remaining pieces by anchor. In each shard's suffix array, adjacent suffixes whose common
   prefix covers a full window are matches, and all but the earliest are duplicates.
3. Salt hot anchors across several shards. Each shard's first occurrence of a window goes to a
   second suffix array, sharded by the full window. Boilerplate is often adjacent to unique text, so
   these windows are also counted up front, and the unique ones are not shuffled.

Hashes only determine where bytes are compared. Every removal is verified byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    Ragged,
    changes,
    spans_to_mask,
    gather_slices,
    overlapping,
    chunk_slices,
    ragged_ranges,
    mask_to_span_column,
)
from tillhouse.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Fingerprints
from tillhouse.llm.hashing import GOLDEN, MIX_1, mix, sequence_hashes
from tillhouse.llm.suffix_array import find_repeated_windows

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# A run of consecutive windows at an offset in the document's block. Null `bytes` marks confirmed duplicates.
PIECES_SCHEMA = (
    "shard long, doc_id long, start long, windows long, split boolean, bytes binary"
)

HOT_KEY_THRESHOLD = 1024
SUFFIX_ARRAY_BYTES = 1 << 18

# Anchors are computed for this many windows at a time, so that a position fits in 16 bits.
SCAN_WINDOWS = 1 << 15
MAX_WIDTH = 512

BYTE_HASHES = mix(np.arange(256))


def remove_repeated_bytes(
    docs: DataFrame,
    width: int = 100,
    crowd: int = HOT_KEY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a `width`-byte substring that also occurs earlier in the corpus.

    Earlier means a smaller `doc_id`, or a smaller offset in the same text. Substrings may overlap, never
    span documents, and are matched against the original input. The result has one row per input row:
    `doc_id`, `n_bytes`, the maximal `removed` runs as half-open spans, and the `kept` bytes, which may be
    cut inside a UTF-8 character. A hot anchor is salted into one shard per `crowd` occurrences.

    Null text is treated as empty, and long texts are never truncated. Null ids sort first, and rows
    that share an id are treated as separate documents, ordered by text. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(f"width must be from 1 to {MAX_WIDTH}")
    search = _SuffixSearch(width, crowd)
    corpus = BlockedCorpus(docs, block_bytes)
    anchor_counts = corpus.census(
        "anchors", lambda block: search.anchors(block.texts)[0]
    )
    window_counts = corpus.census("windows", search.crowded_windows, anchor_counts)
    pieces_df = corpus.apply(
        search.pieces, PIECES_SCHEMA, anchor_counts.unionByName(window_counts)
    )
    for _ in ("by anchor", "by window"):
        sharded_df = pieces_df.repartition("shard").sortWithinPartitions(
            "shard", "doc_id", "start"
        )
        pieces_df = sharded_df.mapInArrow(search.compare, PIECES_SCHEMA)
    return corpus.apply(
        search.cut,
        RESULT_SCHEMA,
        pieces_df.select(corpus.block_of("doc_id").alias("block"), "start", "windows"),
    )


@dataclass(frozen=True)
class _SuffixSearch:
    width: int
    crowd: int

    def anchors(self, texts: Ragged) -> tuple[Fingerprints, np.ndarray]:
        """Return the start offset, anchor hash and window count of each run of windows sharing an anchor."""
        change_points = [np.zeros(1, np.int64)]
        keys = [np.zeros(1, np.uint64)]
        for scan_start in range(0, len(texts.values) - self.width + 1, SCAN_WINDOWS):
            positions, hashes = _find_minimizers(
                texts.values[scan_start : scan_start + SCAN_WINDOWS + self.width - 1],
                self.width,
            )
            change_points.append(scan_start + positions)
            keys.append(hashes)
        change_points = np.concatenate(change_points)
        keys = mix(np.concatenate(keys))

        boundaries = np.sort(np.concatenate([change_points, texts.offsets]))
        starts = boundaries[changes(boundaries)][:-1]
        limits = texts.offsets[texts.row_at(starts) + 1] - self.width + 1
        n_windows = np.minimum(
            np.diff(starts, append=len(texts.values)), limits - starts
        )
        starts = starts[n_windows > 0]
        n_windows = n_windows[n_windows > 0]
        keys = keys[np.searchsorted(change_points, starts, side="right") - 1]
        return Fingerprints(starts, keys, keys), n_windows

    def crowded_windows(self, block: Block) -> Fingerprints:
        """Fingerprint the windows whose anchor exceeds the hot key threshold."""
        anchors, n_windows = self.anchors(block.texts)
        is_hot = block.counts("anchors", anchors) > self.crowd
        return self._whole_windows(
            block.texts.values, anchors.positions[is_hot], n_windows[is_hot]
        )

    def pieces(self, block: Block) -> pa.Table:
        """Split candidate duplicates into pieces of at most `width` windows, each with its bytes and shard key."""
        data = block.texts.values
        anchors, n_windows = self.anchors(block.texts)
        counts = block.counts("anchors", anchors).astype(np.int64)
        is_shared = counts > 1
        is_hot = counts > self.crowd
        is_candidate = spans_to_mask(
            len(data),
            anchors.positions[is_shared],
            (anchors.positions + n_windows)[is_shared],
        )
        hot_windows = self._whole_windows(
            data, anchors.positions[is_hot], n_windows[is_hot]
        )
        is_candidate[
            hot_windows.positions[block.counts("windows", hot_windows) == 1]
        ] = False

        boundaries = np.concatenate(
            [[0], anchors.positions[changes(anchors.keys)], [len(data)]]
        )
        run_starts, run_ends = Ragged(is_candidate, boundaries).runs()
        piece_indices = ragged_ranges(0, -((run_starts - run_ends) // self.width))
        starts = piece_indices.spread(run_starts) + piece_indices.values * self.width
        sizes = np.minimum(piece_indices.spread(run_ends) - starts, self.width)

        anchor_indices = np.searchsorted(anchors.positions, starts, side="right") - 1
        n_shards = -(-counts[anchor_indices] // self.crowd)
        salts = mix(starts + (block.number << 32)) % n_shards.view(np.uint64)
        doc_ids = block.doc_ids.take(block.texts.row_at(starts))
        content = gather_slices(data, starts, sizes + self.width - 1)
        return pa.table(
            _build_piece_batch(
                anchors.keys[anchor_indices] + salts,
                doc_ids,
                starts,
                sizes,
                n_shards > 1,
                content,
            )
        )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield confirmed duplicates and unresolved single windows from pieces sorted by shard and position.

        When a shard continues into the next suffix array, its pieces that contain a first occurrence are carried over.
        """
        carryover = []
        for batch in batches:
            yield batch.filter(batch["bytes"].is_null())
            batch = batch.filter(batch["bytes"].is_valid())
            for chunk in chunk_slices(
                batch["windows"].to_numpy() + self.width, SUFFIX_ARRAY_BYTES
            ):
                pieces = pa.concat_batches(
                    [*(prev_pieces for prev_pieces, _ in carryover), batch[chunk]]
                )
                last_shard = pieces["shard"][-1].as_py()
                # Two shards of the same anchor may share a suffix array, so sort all its pieces into corpus order.
                pieces = pieces.sort_by(
                    [("doc_id", "ascending"), ("start", "ascending")],
                    null_placement="at_start",
                )
                is_duplicate = find_repeated_windows(
                    Ragged.from_binary(pieces["bytes"]), self.width
                )
                carry_mask = (pieces["shard"].to_numpy() == last_shard) & (
                    is_duplicate.sums(np.int64) < is_duplicate.lengths
                )
                carryover = [(pieces.filter(carry_mask), is_duplicate.take(carry_mask))]
                yield from self._findings(
                    pieces.filter(~carry_mask), is_duplicate.take(~carry_mask)
                )
        for pieces, is_duplicate in carryover:
            yield from self._findings(pieces, is_duplicate)

    def cut(self, block: Block) -> pa.Table:
        """Remove the duplicate spans listed in `block.notes` from the block's texts."""
        starts = block.notes["start"].to_numpy()
        n_windows = block.notes["windows"].to_numpy()
        is_removed = spans_to_mask(
            len(block.texts.values), starts, starts + n_windows + self.width - 1
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": block.texts.lengths,
                "removed": mask_to_span_column(block.texts.holding(is_removed)),
                "kept": block.texts.where(~is_removed).to_binary(),
            }
        )

    def _whole_windows(
        self, data: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
    ) -> Fingerprints:
        """Fingerprint every window in the given ascending runs. Adjacent runs are merged before hashing."""
        run_starts, run_ends = Ragged(
            spans_to_mask(len(data), starts, starts + n_windows),
            np.array([0, len(data)]),
        ).runs()
        content = gather_slices(
            data, run_starts, run_ends - run_starts + self.width - 1
        )
        keys = sequence_hashes(
            BYTE_HASHES[content.values],
            ragged_ranges(content.starts, run_ends - run_starts).values,
            self.width,
        )
        return Fingerprints(
            ragged_ranges(run_starts, run_ends - run_starts).values, keys, keys
        )

    def _findings(
        self, pieces: pa.RecordBatch, is_duplicate: Ragged
    ) -> Iterator[pa.RecordBatch]:
        positions = ragged_ranges(
            pieces["start"].to_numpy(), is_duplicate.lengths
        ).values
        run_starts, run_ends = is_duplicate.runs()
        run_keys = pieces.select(["shard", "doc_id"]).take(
            is_duplicate.row_at(run_starts)
        )
        yield _build_piece_batch(
            run_keys["shard"].to_numpy(),
            run_keys["doc_id"],
            positions[run_starts],
            run_ends - run_starts,
        )

        unresolved = np.flatnonzero(
            is_duplicate.spread(np.asarray(pieces["split"])) & ~is_duplicate.values
        )
        content = Ragged.from_binary(pieces["bytes"])
        rows = is_duplicate.row_at(unresolved)
        starts = content.starts[rows] + unresolved - is_duplicate.starts[rows]
        ones = np.ones_like(unresolved)
        shard_keys = self._whole_windows(content.values, starts, ones).keys
        window_bytes = gather_slices(content.values, starts, ones * self.width)
        yield _build_piece_batch(
            shard_keys,
            pieces["doc_id"].take(rows),
            positions[unresolved],
            ones,
            content=window_bytes,
        )


def _build_piece_batch(
    shard_keys: np.ndarray,
    doc_ids: pa.Array,
    starts: np.ndarray,
    n_windows: np.ndarray,
    is_salted: np.ndarray | bool = False,
    content: Ragged | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": shard_keys.view(np.int64),
            "doc_id": doc_ids,
            "start": starts,
            "windows": n_windows,
            "split": np.full(len(starts), is_salted),
            "bytes": (
                pa.nulls(len(starts), pa.binary())
                if content is None
                else content.to_binary()
            ),
        }
    )


def _find_minimizers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets where the minimizer changes, and its hashes. Hashes and sliding minima double their span per step."""
    anchor_length = 1 << (max(width // 3, 1).bit_length() - 1)
    span = min(anchor_length, 8)
    hashes = overlapping(data, f"<u{span}")[: len(data) - span + 1].astype(np.uint64)
    while span < anchor_length:
        left = hashes[:-span] * MIX_1
        left ^= left >> np.uint64(29)
        hashes, span = left + hashes[span:], 2 * span
    hashes *= GOLDEN

    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    minima = (hashes >> np.uint64(48)).astype(np.uint32) << 16 | np.arange(
        len(hashes), dtype=np.uint32
    )
    span, n_candidates = 1, width - anchor_length + 1
    while step := min(span, n_candidates - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    change_points = np.flatnonzero(changes(minima))
    return change_points, hashes[minima[change_points] & 0xFFFF]
