"""An inverted-list index of unit vectors with product-quantised residuals.

See Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011). A vector is stored as the id
of its nearest list plus one byte per subspace of its residual. The reconstruction error is stored too, so by the
triangle inequality a table lookup can prune candidate pairs without false negatives.

Each list corresponds to a pair of coarse centroids, one for each half of the vector, as in Babenko and Lempitsky, "The
inverted multi-index" (CVPR 2012). A thousand centroids per half give a million lists, so a small training sample is
enough for any corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_SUBSPACE_WIDTH = 4
_NUM_CODEWORDS = 256
_KMEANS_ITERATIONS = 8
_BLOCK_ROWS = 512
_CALIBRATION_PAIRS = 4_000
_ROUNDING_TOLERANCE = 1e-4


class QuantizedVectors(NamedTuple):
    """Quantised vectors: list ids, byte codes, and the squared norm and error of each reconstruction."""

    homes: np.ndarray
    codewords: np.ndarray
    squares: np.ndarray
    errors: np.ndarray


@dataclass(frozen=True)
class ProductQuantizer:
    """A product quantiser with coarse ``centroids`` for each vector half and a residual codebook per subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "ProductQuantizer":
        """Fit the coarse centroids and residual codebooks with k-means, rounding ``lists`` up to a perfect square.

        The dimension of ``sample`` must come from :func:`padded_dimension`.
        """
        halves = np.hsplit(sample, 2)
        centroids = np.array(
            [_fit_kmeans(half, math.ceil(math.sqrt(lists))) for half in halves]
        )
        residuals = sample - np.hstack(
            [
                half_centroids[_find_nearest_centroids(half, half_centroids)]
                for half, half_centroids in zip(halves, centroids)
            ]
        )
        return cls(
            centroids,
            np.array(
                [
                    _fit_kmeans(subvectors, _NUM_CODEWORDS)
                    for subvectors in _split_subspaces(residuals)
                ]
            ),
        )

    @property
    def width(self) -> int:
        """The dimension of the indexed vectors."""
        return 2 * self.centroids.shape[2]

    def centres(self, lists: np.ndarray) -> np.ndarray:
        """Return the centroid of each given inverted list."""
        left_centroids, right_centroids = self.centroids
        return np.hstack(
            [
                left_centroids[lists // len(right_centroids)],
                right_centroids[lists % len(right_centroids)],
            ]
        )

    def nearest_lists(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ids of the ``n_probes`` nearest lists for each vector, nearest first.

        Pairing the i-th and j-th nearest centroids leaves i * j pairs at least as near, so only pairs with
        ``i * j <= n_probes`` need to be checked.
        """
        centroids_per_half = self.centroids.shape[1]
        ranks = np.arange(1, min(n_probes, centroids_per_half) + 1)
        left_ranks, right_ranks = np.nonzero(np.outer(ranks, ranks) <= n_probes)
        nearest = []
        for left_distances, right_distances in self._half_distances(vectors):
            left_ids = np.argsort(left_distances)[:, left_ranks]
            right_ids = np.argsort(right_distances)[:, right_ranks]
            distances = np.take_along_axis(
                left_distances, left_ids, axis=1
            ) + np.take_along_axis(right_distances, right_ids, axis=1)
            nearest.append(
                np.take_along_axis(
                    left_ids * centroids_per_half + right_ids,
                    np.argsort(distances)[:, :n_probes],
                    axis=1,
                )
            )
        return np.concatenate(nearest)

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate how many lists to probe to reach ``recall`` for pairs whose similarity is exactly ``cosine``.

        A pair is found if either vector probes the list that the other is assigned to.
        """
        rng = np.random.default_rng(0)
        vectors = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
        orthogonal = rng.normal(size=vectors.shape).astype(np.float32)
        orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
        neighbours = cosine * vectors + (
            1 - cosine**2
        ) ** 0.5 * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
        blocks = zip(self._half_distances(vectors), self._half_distances(neighbours))
        ranks = [
            np.minimum(
                _rank_partner_centroids(distances, neighbour_distances),
                _rank_partner_centroids(neighbour_distances, distances),
            )
            for distances, neighbour_distances in blocks
        ]
        return int(np.quantile(np.concatenate(ranks), recall, method="higher")) + 1

    def encode(self, vectors: np.ndarray, list_ids: np.ndarray) -> QuantizedVectors:
        """Quantise the vectors relative to the centroids of their assigned lists."""
        centroids = self.centres(list_ids)
        codewords = [
            _find_nearest_centroids(subvectors, codebook)
            for subvectors, codebook in zip(
                _split_subspaces(vectors - centroids), self.codebooks
            )
        ]
        reconstructed = centroids + np.hstack(
            [codebook[indices] for codebook, indices in zip(self.codebooks, codewords)]
        )
        errors = np.linalg.norm(vectors - reconstructed, axis=1)
        return QuantizedVectors(
            list_ids,
            np.column_stack(codewords).astype(np.uint8),
            (reconstructed**2).sum(axis=1),
            errors,
        )

    def may_reach(
        self, codes: QuantizedVectors, vectors: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return a mask of the (code, exact vector) pairs that may reach ``min_cosine``, by asymmetric distance."""
        list_ids, inverse_indices = np.unique(codes.homes, return_inverse=True)
        dot_products = (self.centres(list_ids) @ vectors.T)[inverse_indices]
        for codebook, subvectors, indices in zip(
            self.codebooks, _split_subspaces(vectors), codes.codewords.T
        ):
            dot_products += (codebook @ subvectors.T)[indices]
        squared_distances = (
            codes.squares[:, None] - 2 * dot_products + (vectors**2).sum(axis=1)
        )
        return (
            squared_distances
            <= ((2 - 2 * min_cosine) ** 0.5 + codes.errors[:, None]) ** 2
            + _ROUNDING_TOLERANCE
        )

    def _half_distances(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the distances from each half of the vectors to its coarse centroids, one block at a time."""
        for half_blocks in zip(
            *map(_iter_distance_blocks, np.hsplit(vectors, 2), self.centroids)
        ):
            yield np.array(half_blocks, np.float64)


def padded_dimension(dimensions: int) -> int:
    """Round ``dimensions`` up to a multiple of the subspace width."""
    return -(-dimensions // _SUBSPACE_WIDTH) * _SUBSPACE_WIDTH


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(vectors, vectors.shape[1] // _SUBSPACE_WIDTH)


def _iter_distance_blocks(points: np.ndarray, centres: np.ndarray):
    """Yield squared distances to the centroids in blocks of bounded size, omitting each point's constant term."""
    squared_norms = (centres**2).sum(axis=1)
    scaled_centroids = -2 * centres.T
    for start in range(0, len(points), _BLOCK_ROWS):
        yield points[start : start + _BLOCK_ROWS] @ scaled_centroids + squared_norms


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [block.argmin(axis=1) for block in _iter_distance_blocks(points, centres)]
    )


def _rank_partner_centroids(
    distances: np.ndarray, neighbour_distances: np.ndarray
) -> list[int]:
    """Count, for each vector, the lists that are nearer to it than its paired neighbour's nearest list."""
    relative_distances = distances - np.take_along_axis(
        distances, neighbour_distances.argmin(axis=2, keepdims=True), axis=2
    )
    return [
        np.searchsorted(np.sort(right), -left).sum()
        for left, right in zip(*relative_distances)
    ]


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids, initialised from the first points. Assumes ``points`` is in random order."""
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [
                np.bincount(assignments, component, len(centroids))
                for component in points.T
            ]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
