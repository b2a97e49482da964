"""Dense clusters of vectors whose members are all linked, so pairwise comparison can be skipped.

By the triangle inequality, two vectors within half the threshold angle of a centroid are within the
threshold of each other. A vector more than 1.5 times the threshold from the centroid is linked to neither.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import Ragged

NO_CLUSTER = 0

MAX_SAMPLE_ROWS = 4096
MIN_SAMPLE_HITS = 4

# Allows for rounding error in angles, which are computed in single precision.
TOLERANCE = 1e-2


@dataclass(frozen=True)
class DenseClusters:
    """The cluster centroids (`centres`) and the threshold `angle` for a link. Cluster ids start at 1."""

    centres: np.ndarray
    angle: float

    @classmethod
    def find(
        cls, sample: np.ndarray, cosine: float, min_fraction: float
    ) -> DenseClusters:
        """Find clusters containing at least `min_fraction` of a sample of unit vectors.

        Missing a cluster only affects performance.
        """
        subset = sample[:MAX_SAMPLE_ROWS]
        angle = math.acos(cosine)
        is_close = np.vstack(
            [
                chunk @ subset.T >= math.cos(angle / 2)
                for chunk in np.array_split(subset, 16)
            ]
        )
        centroids = []
        unassigned = np.ones(len(subset), bool)
        for seed_idx in np.argsort(-is_close.sum(axis=1), kind="stable"):
            members = is_close[seed_idx] & unassigned
            if members.sum() >= max(MIN_SAMPLE_HITS, min_fraction * len(subset)):
                centroids.append(subset[members].sum(axis=0))
                unassigned &= ~members
        centroids = np.reshape(centroids, (-1, sample.shape[1]))
        return cls(centroids / np.linalg.norm(centroids, axis=1, keepdims=True), angle)

    def place(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return each vector's cluster id and the other clusters to search, which always include `NO_CLUSTER`."""
        angles = np.arccos(np.clip(unit_vectors @ self.centres.T, -1, 1))
        cluster_ids = np.pad(
            angles <= self.angle / 2 - TOLERANCE, ((0, 0), (1, 0))
        ).argmax(axis=1)
        nearby = np.pad(angles <= 1.5 * self.angle + TOLERANCE, ((0, 0), (1, 0)))
        nearby[np.arange(len(unit_vectors)), cluster_ids] = False
        nearby[:, NO_CLUSTER] = True
        return cluster_ids, Ragged.of_lengths(
            np.flatnonzero(nearby) % nearby.shape[1], nearby.sum(axis=1)
        )
