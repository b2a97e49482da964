"""Near-duplicate detection using an LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a separate signature. Documents whose first `PREFIX_DEPTH` symbols
match share a bucket (the `stem` column). A document's region is its shortest prefix of at least that
length shared by at most `region_size` documents, so tree depth adapts to the density of the data.

Identical shingle sets are deduplicated before indexing. Candidate pairs are then generated in three
passes and verified against their full sets. Each pass skips pairs that are already connected.

1. Pair each document with its longest-prefix neighbour in any tree and the centre of its oversized buckets.
2. Pair documents that share a region.
3. For oversized buckets that still span several components, take all pairs that pass an exact filter.

Similar documents that share a bucket in any tree therefore always end up in the same component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    first,
    inline,
    struct,
)

from tillhouse.llm.arrays import Ragged, matrix_to_column
from tillhouse.llm.frames import select_docs_with_id, map_texts
from tillhouse.llm.graph import find_connected_components
from tillhouse.llm.hashing import LOW_BYTE_MASKS, mix
from tillhouse.llm.shingles import Similarity
from tillhouse.operators.joins import semi_join, lookup_join, matched
from tillhouse.sources.scratch import freeing_shuffles, materialize, staged
from tillhouse.sources.sieve import prefilter_by_keys

# A signature is a prefix (`stem`) that hashes the first MinHash values, and a suffix (`tail`) with one byte per later value.
PREFIX_DEPTH = 5
SUFFIX_DEPTH = 8

SKETCH_SCHEMA = (
    "struct<n_shingles: long, digest: binary, stems: array<long>, tails: array<long>>"
)
FOREST_SCHEMA = (
    "doc_id long, stem long, size long, region long, neighbour long, common long"
)


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    miss_rate: float = 1e-5,
    region_size: int = 8,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    component) and `kept` (whether `doc_id` equals `component_id`). The number of trees is chosen so
    that a pair exactly at the similarity threshold shares no bucket with probability at most
    `miss_rate`. Every match is verified, so there are no false positives.

    Null and blank texts form singleton components, and texts are never truncated. Rows with a null
    id are dropped. Rows with a duplicate id are each returned, and a match on any of their texts
    applies to that id. Other columns are ignored. Empty input produces an empty result.
    """
    collision_prob = (similarity.percent / 100) ** PREFIX_DEPTH
    trees = (
        math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
        if collision_prob < 1
        else 1
    )
    texts = select_docs_with_id(docs)
    sketch_df = texts.select(
        "doc_id",
        map_texts(partial(_compute_sketches, similarity, trees), SKETCH_SCHEMA).alias(
            "sketch"
        ),
    )
    with freeing_shuffles(docs.sparkSession), staged(
        sketch_df.select("doc_id", "sketch.*")
    ) as sketches:
        by_digest = sketches.where("n_shingles > 0").groupBy("digest")
        signatures = (first(name).alias(name) for name in ("stems", "tails"))
        forest = _build_lsh_forest(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *signatures), region_size
        )
        candidate_ids = forest.select("doc_id").distinct()
        with staged(
            semi_join(prefilter_by_keys(texts, candidate_ids), candidate_ids, "doc_id")
        ) as candidate_texts:
            components = _link_similar_docs(
                forest, candidate_texts, similarity, region_size
            )

        nodes = lookup_join(
            sketches, by_digest.agg(F.min("doc_id").alias("node")), "digest"
        )
        component_id = coalesce("root", "node", "doc_id")
        columns = [
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        ]
        return materialize(
            lookup_join(nodes, components, "node").select(
                "doc_id", "n_shingles", *columns
            )
        )


def _compute_sketches(similarity: Similarity, trees: int, texts: Ragged) -> pa.Array:
    shingle_sets = similarity.sets(texts)
    non_empty = shingle_sets.lengths > 0
    # Multiplying by an odd number permutes the odd 32-bit integers.
    values = shingle_sets.values.astype(np.uint32) | 1
    starts = shingle_sets.starts[non_empty]
    multipliers = (
        mix(np.arange(trees * (PREFIX_DEPTH + SUFFIX_DEPTH))).astype(np.uint32) | 1
    )
    minhashes = np.zeros((len(shingle_sets), len(multipliers)), np.int64)
    permuted = np.empty_like(values)
    minima = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    minhashes[non_empty] = np.transpose(minima)

    symbols = mix(minhashes + (np.arange(len(multipliers)) << 32)).reshape(
        len(shingle_sets), trees, -1
    )
    digests = np.column_stack(
        [shingle_sets.sums(), shingle_sets.holding(mix(shingle_sets.values)).sums()]
    )
    fields = {
        "n_shingles": shingle_sets.lengths,
        "digest": Ragged.of_matrix(digests).to_binary(),
        "stems": matrix_to_column(
            symbols[:, :, :PREFIX_DEPTH].sum(axis=2).view(np.int64)
        ),
        "tails": matrix_to_column(
            symbols[:, :, PREFIX_DEPTH:].astype(np.uint8).view("<i8")[:, :, 0]
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _build_lsh_forest(sketches: DataFrame, region_size: int) -> DataFrame:
    """Build the forest entries for buckets with `size` above 1. Range partitioning splits large buckets to avoid skew."""
    entries = sketches.select(
        "doc_id", inline(arrays_zip("stems", "tails")).alias("stem", "tail")
    )
    bucket_sizes = (
        entries.groupBy("stem").agg(count("*").alias("size")).where("size > 1")
    )
    with staged(matched(entries, bucket_sizes, "stem")) as colliding_entries:
        sort_keys = ["stem", "tail", "doc_id"]
        sorted_entries = colliding_entries.repartitionByRange(
            *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return materialize(
            sorted_entries.mapInArrow(
                partial(_assign_regions, region_size), FOREST_SCHEMA
            )
        )


def _assign_regions(
    region_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each sorted entry its `region` and the adjacent `neighbour` with the longer `common` prefix.

    The region is null if more than `region_size` entries share the full signature. A batch boundary
    inside an oversized bucket may change its regions, but this only moves pairs between passes.
    """
    for batch in batches:
        prefixes, suffixes = (
            batch[name].to_numpy().view(np.uint64) for name in ("stem", "tail")
        )
        adjacent_lengths = _common_prefix_lengths(prefixes, suffixes, 1)
        common_lengths = np.maximum(adjacent_lengths[:-1], adjacent_lengths[1:])
        neighbours = np.arange(len(batch)) + np.where(
            adjacent_lengths[1:] > adjacent_lengths[:-1], 1, -1
        )

        # A prefix is too frequent for a region if the first and last of region_size + 1 consecutive entries share it.
        oversized_depths = sliding_window_view(
            _common_prefix_lengths(prefixes, suffixes, region_size), region_size + 1
        ).max(axis=1)
        depths = np.maximum(oversized_depths[: len(batch)] + 1 - PREFIX_DEPTH, 0)
        masked_suffixes = (
            suffixes & ~LOW_BYTE_MASKS[np.maximum(SUFFIX_DEPTH - depths, 0)]
        )
        regions = prefixes + mix(masked_suffixes ^ mix(depths))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "stem", "size")},
                "region": pa.array(regions.view(np.int64), mask=depths > SUFFIX_DEPTH),
                "neighbour": batch["doc_id"].take(
                    pa.array(neighbours, mask=common_lengths == 0)
                ),
                "common": common_lengths,
            }
        )


def _common_prefix_lengths(
    prefixes: np.ndarray, suffixes: np.ndarray, offset: int
) -> np.ndarray:
    """Return the common prefix lengths of entries `offset` positions apart, padded with `offset` zeros at each end."""
    differences = suffixes[:-offset] ^ suffixes[offset:]
    lengths = PREFIX_DEPTH + SUFFIX_DEPTH - np.searchsorted(LOW_BYTE_MASKS, differences)
    return np.pad(lengths * (prefixes[:-offset] == prefixes[offset:]), offset)


def _link_similar_docs(
    forest: DataFrame, texts: DataFrame, similarity: Similarity, region_size: int
) -> DataFrame:
    """Run the three candidate passes and return each linked document (`node`) with its component's `root`."""

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        canonical_pairs = pairs.where("one != other").selectExpr(
            "greatest(one, other) AS one", "least(one, other) AS other"
        )
        return similarity.confirm(canonical_pairs.distinct(), texts)

    oversized_buckets = forest.where(col("size") > region_size)
    components = find_connected_components(
        verify_pairs(
            _nearest_neighbour_pairs(forest).union(_centre_pairs(oversized_buckets))
        )
    )
    components = find_connected_components(
        verify_pairs(_same_region_pairs(_assign_groups(forest, components))).union(
            components
        )
    )

    oversized_buckets = _assign_groups(oversized_buckets, components)
    unresolved_buckets = (
        oversized_buckets.groupBy("stem")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .where("mixed")
    )
    unresolved_docs = (
        semi_join(oversized_buckets, unresolved_buckets, "stem")
        .select("doc_id", "group")
        .distinct()
    )
    with staged(matched(texts, unresolved_docs, "doc_id")) as unresolved_texts:
        return (
            components
            if unresolved_texts.isEmpty()
            else find_connected_components(
                verify_pairs(similarity.possible_pairs(unresolved_texts)).union(
                    components
                )
            )
        )


def _assign_groups(entries: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(entries, components, {"doc_id": "node"}).withColumn(
        "group", coalesce("root", "doc_id")
    )


def _nearest_neighbour_pairs(forest: DataFrame) -> DataFrame:
    nearest_neighbour = F.min(struct(-col("common"), "neighbour"))["neighbour"]
    return forest.groupBy(col("doc_id").alias("one")).agg(
        nearest_neighbour.alias("other")
    )


def _centre_pairs(oversized_buckets: DataFrame) -> DataFrame:
    """Pair each document with the most central document in its buckets, ranked by total bucket size.

    Edited copies are more similar to their original than to each other, so the original is the centre.
    """
    centrality_key = struct(-F.sum("size"), "doc_id").alias("centre")
    scored_entries = matched(
        oversized_buckets,
        oversized_buckets.groupBy("doc_id").agg(centrality_key),
        "doc_id",
    )
    centres = scored_entries.groupBy("stem").agg(F.min("centre").alias("centre"))
    centres_by_doc = matched(oversized_buckets, centres, "stem").groupBy(
        col("doc_id").alias("one")
    )
    return centres_by_doc.agg(F.min("centre")["doc_id"].alias("other"))


def _same_region_pairs(entries: DataFrame) -> DataFrame:
    left_df = entries.selectExpr("region", "doc_id AS one", "group AS one_group")
    right_df = entries.selectExpr("region", "doc_id AS other", "group AS other_group")
    return (
        left_df.join(right_df, "region")
        .where("one_group < other_group")
        .select("one", "other")
    )
