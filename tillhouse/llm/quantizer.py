"""Product quantisation of unit vectors, with coarse inverted lists (Jegou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256

KMEANS_STEPS = 8
ROWS_PER_CENTROID = 32
CALIBRATION_PAIRS = 8192

# Distances to centroids are computed in batches of this many matrix cells.
MAX_MATRIX_CELLS = 1 << 18


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantiser with one centroid per inverted list and one residual codebook per subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantizer:
        """Train the centroids and codebooks with k-means. `sample` must hold unit vectors in random order."""
        centroids = _kmeans(sample, lists)
        residuals = _split_subspaces(
            sample - centroids[nearest_centroids(sample, centroids)[:, 0]]
        )
        return cls(
            centroids,
            np.stack([_kmeans(subvectors, CODEWORDS) for subvectors in residuals]),
        )

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate how many lists each vector must probe to reach `recall` for pairs at exactly `cosine` similarity.

        Pairs are built by rotating sample vectors by that angle, half in random directions and half towards
        other vectors. A pair is found if either vector probes the other's list.
        """
        rng = np.random.default_rng(0)
        vectors, directions = sample[
            rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))
        ]
        directions[::2] = rng.standard_normal(directions[::2].shape)
        orthogonal = directions - vectors * np.sum(
            directions * vectors, axis=1, keepdims=True
        )
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6
        )
        rotated = cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
        required_probes = np.minimum(
            self._visits_until_home(vectors, rotated),
            self._visits_until_home(rotated, vectors),
        )
        return int(np.quantile(required_probes, recall, method="higher"))

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each vector's residual from its list's centroid. Return the codes and L2 reconstruction errors."""
        residuals = _split_subspaces(unit_vectors - self.centroids[list_ids])
        codes = np.stack(
            [
                nearest_centroids(subvectors, codebook)[:, 0]
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt(np.square(errors).sum(axis=(0, 2)))

    def distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from a list's encoded vectors (rows) to exact queries (columns) by table lookup."""
        residuals = queries - self.centroids[list_id]
        squared_distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = -2 * codebook @ subvectors.T
            lookup_table += np.square(codebook).sum(axis=1, keepdims=True)
            squared_distances += lookup_table.take(subspace_codes, axis=0)
        return np.sqrt(np.maximum(squared_distances, 0))

    def _visits_until_home(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        target_lists = nearest_centroids(targets, self.centroids)
        probe_counts = []
        for rows in _row_slices(len(queries), len(self.centroids)):
            distances = _relative_squared_distances(queries[rows], self.centroids)
            probe_counts.append(
                (
                    distances
                    <= np.take_along_axis(distances, target_lists[rows], axis=1)
                ).sum(axis=1)
            )
        return np.concatenate(probe_counts)


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's `k` nearest centroids, nearest first."""
    distance_batches = (
        _relative_squared_distances(points[rows], centroids)
        for rows in _row_slices(len(points), len(centroids))
    )
    if k == 1:
        return np.concatenate(
            [batch.argmin(axis=1, keepdims=True) for batch in distance_batches]
        )
    return np.concatenate(
        [batch.argsort(axis=1)[:, :k].copy() for batch in distance_batches]
    )


def _row_slices(n_rows: int, n_columns: int) -> list[slice]:
    batch_size = max(MAX_MATRIX_CELLS // n_columns, 1)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return points @ (-2 * centroids.T) + np.square(centroids).sum(axis=1)


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    points, centroids = (
        points[: n_clusters * ROWS_PER_CENTROID],
        points[:n_clusters].copy(),
    )
    for _ in range(KMEANS_STEPS):
        assignments = nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [
                np.bincount(assignments, coordinates, len(centroids))
                for coordinates in points.T
            ]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into one matrix per subspace, zero-padding the last."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH)))
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )
