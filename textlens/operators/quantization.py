"""K-means clustering of sampled vectors, and product quantisation (Jégou et al., 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 5
_DIMENSIONS_PER_BYTE = 4
_CODEBOOK_SIZE = 256
_SAMPLE_PER_CODE = 16
_POINT_BATCH_SIZE = 1024


def unit_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero vectors are left unchanged."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    half_squared_norms = np.square(centres).sum(axis=1) / 2
    chunks = np.split(points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE))
    return np.concatenate(
        [(chunk @ centres.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def fit_centroids(points: np.ndarray, k: int, *, spherical: bool) -> np.ndarray:
    """Fit up to ``k`` k-means centroids, normalized if ``spherical``. The points must be in random order."""
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS if len(centroids) else 0):
        assignments = nearest(points, centroids)
        order = np.argsort(assignments, kind="stable")
        cluster_ids, starts, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        means = np.add.reduceat(points[order], starts) / sizes[:, None]
        centroids[cluster_ids] = unit_rows(means)[0] if spherical else means
    return centroids


@dataclass(frozen=True)
class ProductQuantizer:
    """Encodes each four-dimensional subvector as one byte: the index of its nearest codebook entry."""

    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray) -> ProductQuantizer:
        """Train the codebooks on the first few thousand vectors of a randomly ordered sample."""
        subvectors = _split_subvectors(sample[: _CODEBOOK_SIZE * _SAMPLE_PER_CODE])
        return cls(
            [
                fit_centroids(part, _CODEBOOK_SIZE, spherical=False)
                for part in subvectors
            ]
        )

    @classmethod
    def from_matrix(cls, stacked_codebooks: np.ndarray) -> ProductQuantizer:
        return cls(_split_subvectors(stacked_codebooks))

    def to_matrix(self) -> np.ndarray:
        return np.hstack(self.codebooks)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            list(map(nearest, _split_subvectors(vectors), self.codebooks))
        ).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                codebook[column]
                for codebook, column in zip(self.codebooks, codes.T, strict=True)
            ]
        )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    split_indices = range(_DIMENSIONS_PER_BYTE, vectors.shape[1], _DIMENSIONS_PER_BYTE)
    return [
        part.astype(np.float32, order="C")
        for part in np.split(vectors, split_indices, axis=1)
    ]
