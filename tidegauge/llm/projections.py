"""Gaussian random projections and the chi-square early termination test for nearest neighbour search.

Vectors are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate, and queries are
normalized to unit length. A larger inner product then corresponds to a smaller distance (Neyshabur and Srebro, 2015).
The normal distribution is 2-stable, so a squared projected distance is the true squared distance times a chi-square
variable.
"""

import math

import numpy as np

# Lower bound on the squared search radius, so rounding errors cannot exclude an exact duplicate of the query.
ROUNDING_TOLERANCE = 1e-12


class RandomProjection:
    """A random projection for vectors with `width` components and an L2 norm of at most `max_norm`."""

    def __init__(
        self, width: int, max_norm: float, dimensions: int, confidence: float, seed: int
    ):
        self.longest = max_norm
        self._matrix = np.random.default_rng(seed).standard_normal(
            (width + 1, dimensions)
        )
        self._quantile = chi_square_quantile(confidence, dimensions)

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Scale, lift and project indexed vectors."""
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        return np.einsum(
            "ij,jk->ik", np.column_stack([scaled, extra_coordinate]), self._matrix
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and project query vectors."""
        return np.einsum(
            "ij,jk->ik", vectors / stable_norms(vectors)[:, None], self._matrix[:-1]
        )

    def reach(self, min_score: np.ndarray, query_norm: np.ndarray) -> np.ndarray:
        """Return the squared projected radius containing a vector scoring at least `min_score`, at the configured confidence."""
        return self._quantile * np.fmax(
            2 - 2 * (min_score / query_norm / self.longest), ROUNDING_TOLERANCE
        )


def stable_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of a vector, or of each matrix row, without intermediate overflow or underflow."""
    return np.hypot.reduce(np.abs(vectors), axis=-1)


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF at `x` using the recurrence over the degrees of freedom `dof`."""
    cdf = math.erf(math.sqrt(x / 2)) if dof % 2 else 1.0
    for half_dof in np.arange(dof % 2, dof, 2) / 2:
        cdf -= math.exp(half_dof * math.log(x / 2) - x / 2 - math.lgamma(half_dof + 1))
    return cdf


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high
