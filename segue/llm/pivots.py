"""Partition the unit sphere into Voronoi cells around pivots, with enough overlap for a range join.

Unit vectors with cosine similarity of at least t lie within ``radius`` = sqrt(2 - 2t) of each
other, so both lie within radius / 2 of their midpoint. The midpoint belongs to the cell of its
nearest pivot. Replicating each vector to every cell within radius / 2 of it therefore guarantees
that every linked pair shares at least one cell.

By the triangle inequality, the cell of pivot q can be pruned for a vector x with nearest pivot p
if d(x, q) - d(x, p) > radius. In Euclidean space the same argument gives the tighter bound used
here: x must be within radius / 2 of the hyperplane that bisects p and q.
"""

import math
from dataclasses import dataclass

import numpy as np

# Safety margin on every bound, so that floating-point error can't cause missed or false links.
_TOLERANCE = 1e-7
_CHUNK_ROWS = 512


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two so that squaring can't overflow.

    Scaling by a power of two is exact.
    """
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Pivots:
    """Unit vectors more than two radii apart, ordered by descending neighborhood density."""

    points: np.ndarray
    radius: float

    @classmethod
    def choose(cls, sample: np.ndarray, max_pivots: int, threshold: float) -> "Pivots":
        """Select up to ``max_pivots`` pivots from the sampled vectors' neighborhood centroids."""
        sample = l2_normalize(sample)
        radius = math.sqrt(2 - 2 * threshold)
        centroids = np.empty_like(sample)
        density = np.empty(len(sample))
        for start in range(0, len(sample), _CHUNK_ROWS):
            neighbor_mask = (
                sample[start : start + _CHUNK_ROWS] @ sample.T >= threshold - _TOLERANCE
            )
            centroids[start : start + _CHUNK_ROWS] = l2_normalize(
                neighbor_mask @ sample
            )
            density[start : start + _CHUNK_ROWS] = neighbor_mask.sum(axis=1)
        pivots = []
        while len(pivots) < max_pivots and density.any():
            pivots.append(centroids[density.argmax()])
            density[
                centroids @ pivots[-1] >= _distance_to_cosine(2 * radius) - _TOLERANCE
            ] = 0
        return cls(np.array(pivots), radius)

    def place(
        self, vectors: np.ndarray, pivot_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell membership mask, and whether the vector is in a core.

        Vector ``i`` is assigned only among the first ``pivot_counts[i]`` cells. A core is the ball
        of half a radius around a pivot. All of its vectors are linked to each other, and because
        pivots are far apart, none of them is replicated to another cell.
        """
        chunks = [
            slice(start, start + _CHUNK_ROWS)
            for start in range(0, len(vectors), _CHUNK_ROWS)
        ]
        cell_masks, core_masks = zip(
            *(self._place(vectors[chunk], pivot_counts[chunk]) for chunk in chunks)
        )
        return np.concatenate(cell_masks), np.concatenate(core_masks)

    def _place(
        self, vectors: np.ndarray, pivot_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cosines = l2_normalize(vectors) @ self.points.T
        cosines[np.arange(len(self.points)) >= pivot_counts[:, None]] = -np.inf
        max_cosines = cosines.max(axis=1, keepdims=True)
        pivot_cosines = self.points[cosines.argmax(axis=1)] @ self.points.T
        margin = np.sqrt(np.maximum(2 - 2 * pivot_cosines, 0)) * self.radius / 2
        in_core = max_cosines[:, 0] >= _distance_to_cosine(self.radius / 2) + _TOLERANCE
        return (
            max_cosines - cosines <= np.where(in_core[:, None], 0, margin + _TOLERANCE),
            in_core,
        )


def _distance_to_cosine(distance: float) -> float:
    return 1 - distance**2 / 2
