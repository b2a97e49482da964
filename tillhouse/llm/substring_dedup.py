"""Word-level substring deduplication using difference-cover anchors.

A difference cover modulo v is a set of residues such that any two positions, shifted by some common
offset below v, both fall in the set. Two copies of a w-word window, wherever they start, therefore
share an anchor of w - v + 1 words that starts at a cover position in both. Only those anchors are
hashed and counted: 5 positions in 21 by default. Each repeated anchor is then extended left and
right to the v full windows that contain it, and duplicate windows are found by counting their
fingerprints. Occurrences are never compared pairwise, so a passage may be in any number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    Ragged,
    spans_to_mask,
    ragged_ranges,
    mask_to_span_column,
)
from tillhouse.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Fingerprints
from tillhouse.llm.hashing import MIX_2, sequence_hashes, word_bounds, word_hashes

RESULT_SCHEMA = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string"

# Periods of the form q^2 + q + 1, which have covers of only q + 1 residues.
PERFECT_PERIODS = (1, 3, 7, 13, 21, 31)


def remove_repeated_words(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    All occurrences are removed, including the first, and duplicates are detected on the original input.
    Words are split on ASCII whitespace and compared without normalisation. The result has one row per
    input row: `doc_id`, `n_words`, the `removed` word ranges as half-open spans, and the remaining
    words joined by spaces as `text`.

    Null text is treated as empty, and texts are never truncated. Rows with null or duplicate ids are
    processed like any other. Other columns are ignored, and empty input returns an empty result. Windows
    are compared by two 64-bit hashes, with a false positive rate below 1 in 10^12 at any corpus size.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    # Anchors must span at least a third of the window, because short ones repeat by chance.
    period = max(period for period in PERFECT_PERIODS if period <= window - window // 3)
    search = _SubstringSearch(window, period, difference_cover(period))
    blocks = BlockedCorpus(docs, block_bytes)
    anchor_counts = blocks.census(
        "anchors", lambda block: search.anchors(_hash_block_words(block))
    )
    window_counts = blocks.census(
        "windows",
        lambda block: search.extensions(block, _hash_block_words(block)),
        anchor_counts,
    )
    return blocks.apply(
        search.cut, RESULT_SCHEMA, anchor_counts.unionByName(window_counts)
    )


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose pairwise differences cover every value modulo `period`."""
    candidates = (
        (0, *residues)
        for size in range(period)
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _hash_block_words(block: Block) -> Ragged:
    return word_hashes(block.texts, *word_bounds(block.texts))


@dataclass(frozen=True)
class _SubstringSearch:
    window: int
    period: int
    cover: tuple[int, ...]

    def anchors(self, words: Ragged) -> Fingerprints:
        """Fingerprint the anchors at each text's cover positions, skipping texts shorter than a window."""
        anchor_length = self.window - self.period + 1
        n_starts = np.where(
            words.lengths >= self.window, words.lengths - anchor_length + 1, 0
        )
        periods = ragged_ranges(0, -(-n_starts // self.period))
        offsets = periods.values[:, None] * self.period + self.cover
        positions = (offsets + periods.spread(words.starts)[:, None])[
            offsets < periods.spread(n_starts)[:, None]
        ]
        keys = sequence_hashes(words.values, positions, anchor_length)
        return Fingerprints(positions, keys, keys)

    def extensions(self, block: Block, words: Ragged) -> Fingerprints:
        """Fingerprint every full window that contains a repeated anchor."""
        anchors = self.anchors(words)
        repeated_starts = anchors.positions[block.counts("anchors", anchors) > 1]
        rows = words.row_at(repeated_starts)
        min_starts = np.maximum(repeated_starts - self.period + 1, words.offsets[rows])
        max_starts = np.minimum(repeated_starts, words.offsets[rows + 1] - self.window)
        starts = np.flatnonzero(
            spans_to_mask(len(words.values), min_starts, max_starts + 1)
        )
        keys = sequence_hashes(words.values, starts, self.window)
        return Fingerprints(
            starts, keys, sequence_hashes(words.values, starts, self.window, MIX_2)
        )

    def cut(self, block: Block) -> pa.Table:
        """Remove repeated windows from the block's texts."""
        starts, ends = word_bounds(block.texts)
        words = word_hashes(block.texts, starts, ends)
        windows = self.extensions(block, words)
        repeated_starts = windows.positions[block.counts("windows", windows) > 1]
        is_removed = spans_to_mask(
            len(words.values), repeated_starts, repeated_starts + self.window
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_words": words.lengths,
                "removed": mask_to_span_column(words.holding(is_removed)),
                "text": _join_words(block.texts, starts[~is_removed], ends[~is_removed])
                .to_binary()
                .view(pa.string()),
            }
        )


def _join_words(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Join the given words of each text, replacing the byte after every word but the last with a space."""
    has_next_word = np.diff(texts.row_at(starts), append=-1) == 0
    buffer = texts.values.copy()
    buffer[ends[has_next_word]] = ord(" ")
    return texts.holding(buffer).where(
        spans_to_mask(len(buffer), starts, ends + has_next_word)
    )
