"""Tests for the product-quantised index against brute-force cosine similarity."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows
from tillhouse.llm import embedding_dedup
from tillhouse.llm.embedding_dedup import near_duplicate_vectors
from tillhouse.llm.quantizer import Quantizer, nearest_centroids
from tillhouse.session import create_local_dataframe


def units(rng, count, dim=64):
    vectors = rng.standard_normal((count, dim))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def rotate_vectors(rng, vectors, cosines):
    orthogonal = units(rng, *vectors.shape)
    orthogonal -= vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return (cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal).astype(np.float32)


def table(spark, rows, element_type="float"):
    return add_conflicting_columns(
        create_local_dataframe(
            spark, rows, f"vec_id long, embedding array<{element_type}>"
        )
    )


def test_finds_pairs_at_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base = units(rng, 2000)
    vectors = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:1000], 0.9001),
            rotate_vectors(rng, base[1000:], 0.8999),
        ]
    )
    result = near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), sample_rows=1500
    ).toArrow()
    link_counts = result.sort_by("vec_id")["n_links"].to_numpy()
    expected = np.array(
        [
            row[1]
            for row in brute_force.near_duplicate_vectors(range(4000), vectors, 0.9)
        ]
    )
    assert expected.sum() == 2000 and np.all(link_counts <= expected)
    assert link_counts.sum() >= 0.99 * expected.sum()


@pytest.mark.parametrize("width, tile_members", [(64, 2048), (10, 8)])
def test_dense_clusters_and_duplicates_are_counted_once_for_any_tile_size(
    spark, width, tile_members
):
    rng = np.random.default_rng(2)
    base = units(rng, 300, width)
    cluster = rotate_vectors(
        rng, np.repeat(base[:1], 200, axis=0), rng.uniform(0.92, 1, (200, 1))
    )
    vectors = np.vstack(
        [base, cluster, np.repeat(cluster[:2], 30, axis=0), 3 * base[:20]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    result = near_duplicate_vectors(
        table(spark, zip(ids, vectors.tolist())), recall=1, tile_members=tile_members
    )
    assert_rows(result, brute_force.near_duplicate_vectors(ids, vectors, 0.9))


def test_large_near_duplicate_clusters_skip_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    tile_row_counts = []
    original_tiles = embedding_dedup._tiles
    base = units(rng, 1800)
    centres = np.vstack([base[:1], rotate_vectors(rng, base[:1], 0.91)])
    clusters = rotate_vectors(rng, np.repeat(centres, [1100, 300], axis=0), 0.995)
    border_vectors = rotate_vectors(
        rng, np.repeat(base[:1], 100, axis=0), rng.uniform(0.85, 0.98, (100, 1))
    )
    vectors = np.vstack([base, clusters, border_vectors, clusters[:9]])

    def spy_tiles(index, tile_members):
        tile_row_counts.append(
            original_tiles(index, tile_members)
            .where("crowd > 0 AND codes IS NOT NULL")
            .count()
        )
        same_cluster_probes = (
            original_tiles(index, tile_members)
            .where("crowd > 0 AND codes IS NULL")
            .join(index, ["vec_id", "crowd"])
        )
        assert same_cluster_probes.isEmpty()
        return original_tiles(index, tile_members)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    result = near_duplicate_vectors(table(spark, enumerate(vectors.tolist())), recall=1)
    assert tile_row_counts[0] >= 1400
    assert_rows(
        result, brute_force.near_duplicate_vectors(range(len(vectors)), vectors, 0.9)
    )


def test_quantised_distances_bound_true_distances_and_prune_most_pairs():
    vectors = units(np.random.default_rng(3), 3000)
    quantizer = Quantizer.fit(vectors, 50)
    assert quantizer.sufficient_probes(vectors, 0.9, 0.999) < 20

    members = vectors[nearest_centroids(vectors, quantizer.centroids)[:, 0] == 7]
    codes, errors = quantizer.encode(members, np.full(len(members), 7))
    estimates = quantizer.distances(codes, 7, vectors)
    assert codes.shape[1] == 16
    assert np.all(
        np.abs(estimates - np.linalg.norm(members[:, None] - vectors, axis=2))
        <= errors[:, None] + 1e-3
    )
    assert np.mean(estimates - errors[:, None] <= 0.2**0.5) < 0.01


def test_invalid_vectors_never_match_and_similarity_is_scale_invariant(spark):
    invalid = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [1.0, nan, 0.0, 0.0],
        [-inf, 0.0, 0.0, 0.0],
        [1.0, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid),
        *[
            (20, [1.0, 0.0, 0.0, 0.0]),
            (21, [9.0, 3.0, 3.0, 1.0]),
            (22, [-1.0, 0.0, 0.0, 0.0]),
        ],
        *[(23, [0.0, 1e300, 0.0, 1e300]), (24, [0.0, 1e-300, 0.0, 1e-300])],
        *[
            (25, [0.0, 0.0, 1.0, 0.0]),
            (25, [0.0, 0.0, 1.0, -0.0]),
            (None, [1.0, 0.0, 0.0, 0.0]),
        ],
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), 22]),
        *[(20, 1, 20, True), (21, 1, 20, False), (23, 1, 23, True), (24, 1, 23, False)],
        *[(25, 1, 25, True)] * 2,
    ]
    assert_rows(near_duplicate_vectors(table(spark, rows, "double")), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert_rows(
        near_duplicate_vectors(table(spark, rows)), [(1, 0, 1, True)] * len(rows)
    )
