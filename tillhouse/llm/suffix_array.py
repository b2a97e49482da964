"""Suffix array over a set of short byte strings, built by two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import Ragged, changes, overlapping, ragged_ranges


class SuffixArray:
    """Suffix array over `chunks`. Each chunk is zero-padded so comparisons never run into the next one.

    `order` lists the suffixes in byte order by their offset in `text`, where chunk i starts at i * `stride`.
    """

    def __init__(self, chunks: Ragged):
        self._longest = int(chunks.lengths.max())
        self.stride = 2 * self._longest
        chunk_starts = np.arange(len(chunks)) * self.stride
        suffixes = ragged_ranges(chunk_starts, chunks.lengths).values
        self.text = np.zeros(len(chunks) * self.stride, np.uint8)
        self.text[suffixes] = chunks.values

        is_l_type = self._larger_than_successor()
        self.order = self._induce(
            self._sort_directly(suffixes[~is_l_type[suffixes]]),
            is_l_type,
            chunk_starts + chunks.lengths,
        )

    def common_prefixes(self, suffixes: np.ndarray, limit: int) -> np.ndarray:
        """Return each suffix's longest common prefix (LCP) length with the previous one, up to `limit`; 0 for the first."""
        prefixes = sliding_window_view(self.text, limit + 1)[suffixes]
        mismatches = np.ones(prefixes.shape, bool)
        np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:])
        mismatches[:, limit] = True
        return mismatches.argmax(axis=1)

    def _larger_than_successor(self) -> np.ndarray:
        """Mark L-type suffixes, which sort after the suffix one byte later, by comparing the first two unequal bytes."""
        run_ends = np.flatnonzero(self.text[:-1] != self.text[1:])
        is_descending = np.append((self.text[:-1] > self.text[1:])[run_ends], False)
        return np.repeat(
            is_descending, np.diff(run_ends, prepend=-1, append=len(self.text) - 1)
        )

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Stage one: sort suffixes by direct comparison. Presorting on the first eight bytes makes the full sort cheap."""
        suffixes = suffixes[
            np.argsort(overlapping(self.text, "<u8")[suffixes].byteswap())
        ]
        sort_keys = overlapping(self.text, f"V{self._longest}")[suffixes]
        return suffixes[np.argsort(sort_keys, kind="stable")]

    def _induce(
        self, sorted_s_type: np.ndarray, is_l_type: np.ndarray, chunk_ends: np.ndarray
    ) -> np.ndarray:
        """Stage two (induced sort): scan first-byte buckets in order, queueing each L-type predecessor in its bucket.

        Within a bucket, L-type suffixes come first, in the order of their successors.
        """
        queues, order = defaultdict(list), []

        def enqueue_predecessors(suffixes: np.ndarray) -> np.ndarray:
            predecessors = suffixes - 1
            for byte, bucket in self._buckets(
                predecessors[is_l_type[predecessors]]
            ).items():
                queues[byte].append(bucket)
            return suffixes

        enqueue_predecessors(chunk_ends)
        sorted_buckets = self._buckets(sorted_s_type)
        for byte in range(256):
            while byte in queues:
                order.append(enqueue_predecessors(np.concatenate(queues.pop(byte))))
            if byte in sorted_buckets:
                order.append(enqueue_predecessors(sorted_buckets[byte]))
        return np.concatenate(order)

    def _buckets(self, suffixes: np.ndarray) -> dict[int, np.ndarray]:
        """Bucket suffixes by their first byte, preserving their order within each bucket."""
        first_bytes = self.text[suffixes]
        order = np.argsort(first_bytes, kind="stable")
        suffixes, first_bytes = suffixes[order], first_bytes[order]
        bucket_starts = np.flatnonzero(changes(first_bytes))
        bounds = pairwise([*bucket_starts.tolist(), len(suffixes)])
        return {
            byte: suffixes[start:end]
            for byte, (start, end) in zip(first_bytes[bucket_starts].tolist(), bounds)
        }


def find_repeated_windows(chunks: Ragged, width: int) -> Ragged:
    """Return a mask per chunk of the `width`-byte windows that already occurred in that chunk or an earlier one."""
    index = SuffixArray(chunks)
    windows = ragged_ranges(
        np.arange(len(chunks)) * index.stride, chunks.lengths - width + 1
    )
    mask = np.zeros(len(index.text), bool)
    mask[windows.values] = True
    sorted_windows = index.order[mask[index.order]]
    group_starts = np.flatnonzero(index.common_prefixes(sorted_windows, width) < width)
    mask[np.minimum.reduceat(sorted_windows, group_starts)] = False
    return windows.holding(mask[windows.values])
