"""Low-dimensional stable random projections, and the chi-square test for early termination of a search.

See Sun, Wang, Qin, Zhang and Lin, "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean
Space with a Tiny Index" (2014). Under m Gaussian projections, the squared projected distance of two points divided by
their squared true distance is chi-square distributed with m degrees of freedom.
"""

import math
from dataclasses import dataclass

import numpy as np

# Floating-point tolerance so that a point tied with the current worst neighbor is not pruned.
_DISTANCE_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""

    def cdf(value: float) -> float:
        half = value / 2
        shapes = (
            degrees_of_freedom / 2 + term for term in range(200 + math.ceil(value))
        )
        return sum(
            math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class Projection:
    """Projects vectors into a space where a larger inner product tends to give a smaller distance.

    Rows are divided by the maximum norm (``longest``) and mapped onto the unit sphere with an extra coordinate, which
    is 0 for queries. The squared distance on that sphere is 2 - 2 * inner product / (query norm * ``longest``).
    """

    directions: np.ndarray
    longest: float
    stretch: float

    @classmethod
    def draw(
        cls, width: int, max_norm: float, dimensions: int, confidence: float, seed: int
    ) -> "Projection":
        """Sample a Gaussian random projection for vectors of up to ``width`` components."""
        directions = np.random.default_rng(seed).standard_normal(
            (width + 1, dimensions)
        )
        return cls(directions, max_norm, chi_square_quantile(confidence, dimensions))

    @property
    def width(self) -> int:
        """The input dimension that vectors are padded to."""
        return len(self.directions) - 1

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Project indexed vectors."""
        scaled = vectors / self.longest
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
            )
            @ self.directions
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and project query vectors."""
        return (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ self.directions[:-1]
        )

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any row."""
        return np.linalg.norm(queries, axis=1) * self.longest

    def reach(self, min_scores: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space for rows that score at least ``min_scores``.

        Each such row falls outside the radius with probability at most 1 - confidence.
        """
        return (
            self.stretch * np.maximum(2 - 2 * min_scores / max_scores, 0)
            + _DISTANCE_TOLERANCE
        )
