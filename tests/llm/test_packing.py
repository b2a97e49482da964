"""Tests for minimum bin slack packing against exhaustive search, and for round-tripping packed documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    generate_text,
    token_ids,
)
from tillhouse.llm import packing
from tillhouse.llm.tokens import TOKEN_ID_DTYPE, Vocabulary

FILE = "byte_bpe_50k.json"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_best_subset_matches_exhaustive_search(lengths, capacity):
    best_subset = packing.find_best_subset(Counter(lengths), capacity)
    sums = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    }
    assert best_subset <= Counter(lengths) and sum(best_subset.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_bins_are_filled_where_first_fit_decreasing_leaves_gaps():
    assert list(packing.pack_bins({4: 1000, 3: 2000}, 10)) == [({4: 1, 3: 2}, 1000)]
    assert (
        sum(
            num_bins
            for _, num_bins in packing.pack_bins({51: 6, 27: 6, 26: 6, 23: 12}, 100)
        )
        == 9
    )


def test_large_corpus_packs_with_few_patterns_and_minimal_slack():
    histogram = {
        length: int(1e9 * math.exp(-((math.log(length) - 5.5) ** 2))) + 1
        for length in range(1, 1025)
    }
    plan = list(packing.pack_bins(histogram, 1024))
    packed_counts = sum(
        (
            Counter({length: n * num_bins for length, n in pattern.items()})
            for pattern, num_bins in plan
        ),
        Counter(),
    )
    assert packed_counts == histogram and len(plan) < 4 * 1024
    assert 1024 * sum(num_bins for _, num_bins in plan) < 1.005 * sum(
        length * n for length, n in histogram.items()
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng, capacity = random.Random(1), 64
    boundary_texts = [" a" * count for count in (62, 63, 64, 127, 128)]
    short_texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(150)]
    texts = [
        *short_texts,
        *["same"] * 80,
        generate_text(rng, 9000),
        *boundary_texts,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *assign_random_ids(rng, texts),
        (9000, boundary_texts[3]),
        (9000, boundary_texts[3]),
        (None, "nameless"),
    ]
    packed = packing.pack(
        packing.tokenize_and_split(
            documents(spark, rows), Vocabulary(spark, FILE, 2), capacity
        ),
        capacity,
    )
    chunks = packed.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = token_ids(FILE, text)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            expected[
                doc_id,
                chunk_index,
                start,
                end - start,
                np.array(ids[start:end], TOKEN_ID_DTYPE).tobytes(),
            ] += 1
    assert Counter(chunk[:5] for chunk in chunks) == expected

    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    sequences = packing.assemble_sequences(packed).collect()
    assert (
        sorted(chunks_by_sequence)
        == sorted(row.sequence_id for row in sequences)
        == list(range(len(chunks_by_sequence)))
    )
    assert (
        len(chunks_by_sequence)
        <= math.ceil(sum(chunk.length for chunk in chunks) / capacity) + 2
    )
    for row in sequences:
        sequence_chunks = chunks_by_sequence[row.sequence_id]
        assert row.offsets == list(
            accumulate((chunk.length for chunk in sequence_chunks[:-1]), initial=0)
        )
        assert (
            row.ids == b"".join(chunk.ids for chunk in sequence_chunks)
            and len(row.ids) <= capacity * TOKEN_ID_DTYPE.itemsize
        )


def test_empty_input_produces_no_sequences(spark):
    chunks = packing.tokenize_and_split(
        documents(spark, []), Vocabulary(spark, FILE, 2), 8
    )
    assert packing.assemble_sequences(packing.pack(chunks, 8)).isEmpty()


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )
