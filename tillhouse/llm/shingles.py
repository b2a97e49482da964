"""Word shingling and exact Jaccard similarity matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, struct

from tillhouse.llm.arrays import Ragged, changes, chunk_slices, ragged_ranges
from tillhouse.llm.blocks import Block, BlockedCorpus, Fingerprints
from tillhouse.llm.frames import CHUNK_BYTES
from tillhouse.llm.hashing import lower_case, sequence_hashes, word_bounds, word_hashes
from tillhouse.operators.joins import matched
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their `words`-word shingle sets have a Jaccard similarity of at least `percent` %.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `words` words is a
    single shingle, and a text with no words matches nothing. Shingles are identified by a 64-bit hash.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be above 0 and at most 100"
            )

    def sets(self, texts: Ragged) -> Ragged:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = word_hashes(lower_case(texts), *word_bounds(texts))
        widths = np.minimum(words.lengths, self.words)
        starts = ragged_ranges(words.starts, words.lengths - widths + (widths > 0))
        shingles = starts.holding(
            sequence_hashes(words.values, starts.values, starts.spread(widths))
        )
        for row in shingles:
            row.sort()
        is_distinct = changes(shingles.values)
        is_distinct[shingles.starts[shingles.lengths > 0]] = True
        return shingles.where(is_distinct)

    def confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Keep the (`one`, `other`) pairs whose full shingle sets are similar. A document may be in any number of pairs."""
        for side in ("one", "other"):
            pairs = matched(
                pairs,
                texts.selectExpr(f"doc_id AS {side}", f"text AS {side}_text"),
                side,
            )
        return pairs.mapInArrow(self._alike, "one long, other long")

    def possible_pairs(self, docs: DataFrame) -> DataFrame:
        """Generate candidate pairs across different values of `group`, with no false negatives.

        Uses prefix and positional filtering (Xiao et al., 2008): similar sets share one of their rarest
        shingles, with enough shingles remaining after it. Boilerplate is frequent, so it generates no pairs.
        For each shingle, the largest group is only paired with other groups, so a large cluster of
        already connected near-duplicates adds no pairs of its own.
        """
        blocks = BlockedCorpus(docs)
        counts = blocks.census(
            "shingles", lambda block: _to_fingerprints(self.sets(block.texts))
        )
        prefix_shingles = blocks.apply(
            self._rarest, "doc_id long, shingle long, size long, rest long", counts
        )
        postings = materialize(
            matched(
                prefix_shingles, docs.select("doc_id", "group").distinct(), "doc_id"
            )
        )

        groups_by_shingle = (
            postings.groupBy("shingle", "group").count().groupBy("shingle")
        )
        shingle_stats = groups_by_shingle.agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            count("*").alias("groups"),
        )
        minority_postings = matched(
            postings, shingle_stats.where("groups > 1"), "shingle"
        ).where("group != largest")
        candidates = matched(
            minority_postings,
            postings.select("shingle", struct("*").alias("other")),
            "shingle",
        )
        max_overlap = least("rest", "other.rest")
        can_meet_threshold = 100 * max_overlap >= self.percent * (
            col("size") + col("other.size") - max_overlap
        )
        is_canonical_order = expr("other.group = largest OR other.group > group")
        return candidates.where(is_canonical_order & can_meet_threshold).selectExpr(
            "doc_id AS one", "other.doc_id AS other"
        )

    def _alike(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_texts = Ragged.from_binary(batch["one_text"])
            right_texts = Ragged.from_binary(batch["other_text"])
            for rows in chunk_slices(
                left_texts.lengths + right_texts.lengths, CHUNK_BYTES
            ):
                left, right = self.sets(left_texts[rows]), self.sets(right_texts[rows])
                overlap = np.array(
                    [
                        len(np.intersect1d(*set_pair, assume_unique=True))
                        for set_pair in zip(left, right)
                    ]
                )
                is_similar = (overlap > 0) & (
                    100 * overlap
                    >= self.percent * (left.lengths + right.lengths - overlap)
                )
                yield batch.select(["one", "other"])[rows].filter(is_similar)

    def _rarest(self, block: Block) -> pa.Table:
        """Return each text's prefix shingles: those that could be the rarest one it shares with a similar text."""
        shingle_sets = self.sets(block.texts)
        counts = block.counts("shingles", _to_fingerprints(shingle_sets))
        rows = shingle_sets.spread(np.arange(len(shingle_sets)))
        order = np.lexsort((counts, rows))
        sizes = shingle_sets.lengths[rows]
        remaining = shingle_sets.offsets[rows + 1] - np.arange(len(rows))
        is_candidate = (100 * remaining >= self.percent * sizes) & (counts[order] > 1)
        return pa.table(
            {
                "doc_id": block.doc_ids.take(rows[is_candidate]),
                "shingle": shingle_sets.values[order[is_candidate]].view(np.int64),
                "size": sizes[is_candidate],
                "rest": remaining[is_candidate],
            }
        )


def _to_fingerprints(shingle_sets: Ragged) -> Fingerprints:
    return Fingerprints(
        np.arange(len(shingle_sets.values)), shingle_sets.values, shingle_sets.values
    )
