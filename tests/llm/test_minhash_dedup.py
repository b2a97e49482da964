"""Tests for the MinHash LSH forest against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_random_ids,
    generate_text,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows,
    create_session_with_settings,
    shuffled,
)
from tillhouse.llm import graph, minhash_dedup
from tillhouse.llm.arrays import Ragged, column_to_matrix
from tillhouse.llm.minhash_dedup import near_duplicates
from tillhouse.llm.shingles import Similarity
from tillhouse.sources.scratch import materialize


def sequence(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.fixture(scope="module")
def rows():
    """Generate a dense cluster, a transitive chain, boilerplate-heavy texts, pairs at the threshold, and edge cases."""
    rng = random.Random(3)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 100, "bb")
    long_text = generate_text(rng, 40_000, "cc")
    chain = [generate_text(rng, 200, "dd")]
    while len(chain) < 12:
        chain.append(replace_random_words(rng, chain[-1], 3))
    boilerplate_texts = [
        f"{boilerplate} {generate_text(rng, rng.randint(6, 30))}" for _ in range(60)
    ]
    texts = [
        *(
            original,
            original.upper(),
            original.replace(" ", "\n"),
            long_text,
            replace_random_words(rng, long_text, 300),
            long_text[:100_000],
        ),
        *(replace_random_words(rng, original, rng.randint(2, 6)) for _ in range(100)),
        *chain,
        *boilerplate_texts,
        *(f"{text} {generate_text(rng, 12)}" for text in boilerplate_texts[:10]),
        *(sequence("p", 102), sequence("p", 87), sequence("q", 102), sequence("q", 86)),
        *(sequence("r", 104), sequence("r", 84), sequence("s", 104), sequence("s", 83)),
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(60)),
        *("Two words", "two  WORDS", "É a", "é a", "la " * 9, "la " * 30),
        *EDGE_CASE_TEXTS,
    ]
    rows = assign_random_ids(rng, texts)
    return [*rows, rows[7]]


@pytest.mark.parametrize("words, percent, region_size", [(3, 85, 8), (5, 80, 2)])
def test_clusters_match_brute_force(spark, rows, words, percent, region_size):
    docs = documents(spark, [*rows, (None, rows[0][1])])
    result = near_duplicates(docs, Similarity(words, percent), region_size=region_size)
    assert_rows(result, brute_force.near_duplicates(rows, words, percent))


def test_dense_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    original_confirm = Similarity.confirm
    original = generate_text(rng, 200)
    texts = [*(replace_random_words(rng, original, 4) for _ in range(600)), original]

    def spy_confirm(self, pairs, texts):
        pair_counts.append(pairs.count())
        return original_confirm(self, pairs, texts)

    monkeypatch.setattr(Similarity, "confirm", spy_confirm)
    result = near_duplicates(documents(spark, enumerate(texts)))
    assert_rows(result.select("component_id").distinct(), [(0,)])
    assert sum(pair_counts) <= 3 * len(texts)


def test_candidate_pairs_include_all_similar_cross_group_pairs(spark, rows):
    docs = documents(spark, rows[:-1]).select(
        "doc_id", "text", pmod("doc_id", lit(7)).alias("group")
    )
    candidates = set(
        map(frozenset, Similarity(3, 85).possible_pairs(docs).distinct().collect())
    )
    expected = {
        frozenset((a, b))
        for a, b in brute_force.find_similar_pairs(rows[:-1], 3, 85)
        if a % 7 != b % 7
    }
    assert len(expected) > 100 and expected <= candidates
    assert all(a % 7 != b % 7 for a, b in candidates)


def test_prefix_collision_rate_matches_jaccard_prediction():
    texts = [sequence(f"{pair}.", count) for pair in range(300) for count in (104, 84)]
    sketches = minhash_dedup._compute_sketches(
        Similarity(), 30, Ragged.from_binary(pa.array(texts))
    )
    prefixes = column_to_matrix(sketches.field("stems"))
    assert np.mean(prefixes[::2] == prefixes[1::2]) == pytest.approx(
        0.8**minhash_dedup.PREFIX_DEPTH, abs=0.02
    )


def test_regions_use_shortest_prefix_within_size_limit():
    signatures = ["5aa", "5ab", "5ba", "5ba", "5bb", "5c", "5c", "5c", "6a", "6b"]
    prefixes = [int(signature[0]) for signature in signatures]
    suffixes = [
        int.from_bytes(signature[1:].ljust(8).encode(), "big")
        for signature in signatures
    ]
    entries = pa.record_batch(
        {"doc_id": range(10), "stem": prefixes, "size": [0] * 10, "tail": suffixes}
    )
    (result,) = minhash_dedup._assign_regions(2, iter([entries]))
    regions = result["region"].to_pylist()
    assert regions[5:8] == [None] * 3 and list(Counter(regions).values()) == [
        2,
        2,
        1,
        3,
        2,
    ]
    assert result["neighbour"].to_pylist() == [1, 0, 3, 2, 3, 6, 5, 6, 9, 8]


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 40)
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    expected = [
        pair
        for pair in brute_force.connected_components(range(300), edges).items()
        if pair[0] != pair[1]
    ]
    assert_rows(
        graph.find_connected_components(
            spark.createDataFrame(edges, "one long, other long")
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert_rows(
        near_duplicates(documents(spark, rows)),
        [(doc_id, 0, doc_id, True) for doc_id, _ in rows],
    )


def test_texts_without_prefix_collisions_are_not_shuffled(spark):
    session = create_session_with_settings(spark, NO_BROADCAST_SETTINGS)
    # Synthetic texts of 1,000 MD5 digests each. The last duplicates the first, with one extra word.
    words_expr = "transform(sequence(0, 999 + int(id = 200)), place -> md5(concat(id % 200, ' ', place)))"
    docs = materialize(
        session.range(201).selectExpr(
            "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
        )
    )
    with shuffled(session) as shuffle_metrics:
        clusters = near_duplicates(docs)
    assert shuffle_metrics.bytes < docs.agg(F.sum(length("text"))).first()[0] / 4
    assert_rows(clusters.where("NOT kept").select("doc_id", "component_id"), [(200, 0)])
