"""Matrix-free solver for the largest eigenpairs of a symmetric positive semi-definite matrix.

Implements block Jacobi-Davidson (Sleijpen and van der Vorst, 1996) with MINRES (Paige and Saunders, 1975) as the
inner solver. A matrix product costs one pass over the data regardless of its column count, so all requested pairs
are iterated together. Matrices held in memory have only a few times as many columns as there are requested pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Multiplies the matrix by each column of its argument.
MatMulFunction = Callable[[np.ndarray], np.ndarray]

EPSILON = np.finfo(float).eps

# A smaller block could converge to an eigenvalue that is not the largest.
MIN_BLOCK_SIZE = 4


@dataclass(frozen=True)
class SolverConfig:
    """Solver settings. An eigenpair is locked once its residual is at most `tolerance` times the largest eigenvalue.

    Each correction runs up to `inner_steps` MINRES iterations. The search space is halved at `max_blocks` blocks.
    """

    tolerance: float = 100 * EPSILON
    inner_steps: int = 6
    max_blocks: int = 6
    max_iterations: int = 500


DEFAULT_SOLVER_CONFIG = SolverConfig()


def largest_eigenpairs(
    matmul: MatMulFunction,
    dimension: int,
    count: int,
    config: SolverConfig = DEFAULT_SOLVER_CONFIG,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Raises `ArithmeticError` if any of them fails to converge. Partial results are not returned.
    """
    count, block_size = min(count, dimension), min(
        max(count, MIN_BLOCK_SIZE), dimension
    )
    rng = np.random.default_rng(0)
    locked_values = np.zeros(0)
    locked = basis = products = corrections = np.zeros((dimension, 0))

    for _ in range(config.max_iterations):
        subspace = np.hstack([locked, basis])
        new_vectors = _orthonormalize_against(corrections, subspace)
        if not new_vectors.size:
            new_vectors = _orthonormalize_against(
                rng.standard_normal((dimension, block_size)), subspace
            )
        if new_vectors.size:
            basis = np.hstack([basis, new_vectors])
            products = np.hstack([products, matmul(new_vectors)])
        values, basis, products = _rayleigh_ritz(basis, products)

        residuals = _project_out(products - basis * values, locked)
        is_converged = np.linalg.norm(residuals, axis=0) <= config.tolerance * max(
            [*locked_values, abs(values[0])]
        )
        n_converged = np.cumprod(is_converged).sum()
        locked = np.hstack([locked, basis[:, :n_converged]])
        locked_values = np.append(locked_values, values[:n_converged])
        if len(locked_values) >= count:
            order = np.argsort(-locked_values, kind="stable")[:count]
            return locked_values[order], locked[:, order]

        needs_restart = len(values) - n_converged >= config.max_blocks * block_size
        active = slice(
            n_converged,
            (
                n_converged + config.max_blocks * block_size // 2
                if needs_restart
                else None
            ),
        )
        values = values[active]
        basis = basis[:, active]
        products = products[:, active]
        residuals = residuals[:, active]
        deflation_basis = np.hstack([locked, basis[:, :block_size]])
        corrections = _solve_corrections(
            matmul,
            deflation_basis,
            values[:block_size],
            residuals[:, :block_size],
            config.inner_steps,
        )
    raise ArithmeticError(f"Only {len(locked_values)} of {count} eigenpairs converged.")


def minres(matmul: MatMulFunction, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Return the minimum-residual solution for each column of `rhs` in a Krylov subspace of dimension `steps`.

    Each column may use a different symmetric matrix, which can be indefinite.
    """
    residual = np.linalg.norm(rhs, axis=0)
    tolerance = np.sqrt(EPSILON) * residual
    v = _safe_divide(rhs, residual)
    solution = prev_v = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(residual)
    cosine = prev_cosine = np.ones_like(residual)

    for _ in range(steps):
        unconverged = np.abs(residual) > tolerance
        if not unconverged.any():
            break
        next_v = matmul(v) - beta * prev_v
        alpha = (v * next_v).sum(axis=0)
        next_v -= alpha * v
        next_beta = np.linalg.norm(next_v, axis=0)

        # Apply the last two Givens rotations to the new Lanczos column, then a third to zero its subdiagonal entry.
        superdiag2 = prev_sine * beta
        superdiag1 = cosine * prev_cosine * beta + sine * alpha
        diagonal = cosine * alpha - sine * prev_cosine * beta
        pivot = np.hypot(diagonal, next_beta) * unconverged
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(diagonal, pivot)
        sine = _safe_divide(next_beta, pivot)

        prev_direction, direction = direction, _safe_divide(
            v - superdiag1 * direction - superdiag2 * prev_direction, pivot
        )
        solution = solution + cosine * residual * direction
        residual = -sine * residual
        prev_v = v
        v = _safe_divide(next_v, next_beta)
        beta = next_beta
    return solution


def _solve_corrections(
    matmul: MatMulFunction,
    deflation_basis: np.ndarray,
    values: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Solve the correction equation P (A - value) P t = -residual for each pair. P projects out `deflation_basis`."""

    def shifted_matmul(vectors: np.ndarray) -> np.ndarray:
        projected = _project_out(vectors, deflation_basis)
        return _project_out(matmul(projected) - projected * values, deflation_basis)

    return minres(shifted_matmul, -_project_out(residuals, deflation_basis), steps)


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the subspace's Ritz values in descending order, the Ritz vectors, and the matrix times those vectors."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _orthonormalize_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize the candidates against an orthonormal basis, dropping linearly dependent directions."""
    candidates = _safe_divide(candidates, np.linalg.norm(candidates, axis=0))
    # Reorthogonalize in a second pass to remove rounding error from the first.
    for _ in range(2):
        directions, singular_values, _ = np.linalg.svd(
            _project_out(candidates, basis), full_matrices=False
        )
        candidates = directions[:, singular_values > np.sqrt(EPSILON)]
    return candidates


def _project_out(vectors: np.ndarray, orthonormal_basis: np.ndarray) -> np.ndarray:
    return vectors - orthonormal_basis @ (orthonormal_basis.T @ vectors)


def _safe_divide(numbers: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    return np.divide(numbers, divisors, out=np.zeros_like(numbers), where=divisors != 0)
