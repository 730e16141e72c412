"""Matrix-free block eigensolver for the leading eigenpairs of a positive semi-definite matrix.

Implements Sleijpen and van der Vorst, "A Jacobi-Davidson iteration method for linear eigenvalue
problems". Vectors are processed in blocks because each matrix product costs one pass over the data,
regardless of the number of vectors.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

type Product = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(float).eps
# Refine extra eigenpairs so that a small spectral gap does not slow convergence of the last requested one.
_EXTRA_EIGENPAIRS = 8
# When the search subspace reaches this many blocks, restart with the leading half of its Ritz vectors.
_MAX_SUBSPACE_BLOCKS = 8


class NotConvergedError(ArithmeticError):
    """Raised when the residuals do not reach double precision within the iteration limit."""


class Eigenpairs(NamedTuple):
    """Descending ``values``, their unit ``vectors`` as columns, and residual norms relative to the largest value."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def precision(size: int) -> float:
    """Return the relative residual tolerance: the rounding error of an exact eigenpair times a safety factor."""
    return 8 * np.sqrt(size) * _EPSILON


def compute_top_eigenpairs(
    matmul: Product, size: int, k: int, inner_steps: int = 4, most_iterations: int = 500
) -> Eigenpairs:
    """Compute the ``k`` largest eigenpairs of the ``size`` by ``size`` matrix that ``matmul`` applies to columns.

    Each iteration extracts Ritz pairs from the search subspace (Rayleigh-Ritz) and locks the leading
    ones that have converged to :func:`precision`. For the rest, it runs ``inner_steps`` of MINRES on the
    correction equation and expands the subspace with the result. Repeated eigenvalues get an arbitrary
    orthonormal basis of eigenvectors.
    """
    rng = np.random.default_rng(0)
    block_size = min(size, k + _EXTRA_EIGENPAIRS)
    tolerance = precision(size)
    locked = basis = products = np.empty((size, 0))
    locked_values = np.empty(0)
    new_vectors = rng.standard_normal((size, block_size))
    for _ in range(most_iterations):
        new_vectors = _orthonormalize(new_vectors, np.hstack([locked, basis]))
        # Recompute the products for the whole basis in the same pass so that rounding errors do not accumulate.
        basis = _orthonormalize(np.hstack([basis, new_vectors]), locked)
        values, basis, products = _rayleigh_ritz(
            basis, _project_out(matmul(basis), locked)
        )
        residuals = products - basis * values
        residual_norms = np.linalg.norm(residuals, axis=0)
        max_value = max([values[0], *locked_values])

        num_converged = min(
            int(np.cumprod(residual_norms <= tolerance * max_value).sum()),
            k - len(locked_values),
        )
        locked = np.hstack([locked, basis[:, :num_converged]])
        locked_values = np.append(locked_values, values[:num_converged])
        if len(locked_values) == k:
            values, vectors, products = _rayleigh_ritz(locked, matmul(locked))
            return Eigenpairs(
                values,
                vectors,
                np.linalg.norm(products - vectors * values, axis=0) / (max_value or 1),
            )

        active = num_converged + np.flatnonzero(
            residual_norms[num_converged : num_converged + block_size]
            > tolerance * max_value
        )
        # Shift by the Ritz value plus its residual norm to bias convergence towards the largest eigenvalues.
        operator = _build_projected_operator(
            matmul, locked, basis[:, active], values[active] + residual_norms[active]
        )
        corrections = minres(operator, -residuals[:, active], inner_steps)
        # Include the residuals to avoid stagnation when a correction already lies in the subspace.
        new_vectors = np.hstack([corrections, residuals[:, active]])
        num_retained = (
            _MAX_SUBSPACE_BLOCKS * block_size // 2
            if basis.shape[1] >= _MAX_SUBSPACE_BLOCKS * block_size
            else size
        )
        basis = basis[:, num_converged : num_converged + num_retained]
    raise NotConvergedError(
        f"{len(locked_values)} of {k} eigenpairs converged in {most_iterations} iterations."
    )


def minres(operator: Product, rhs: np.ndarray, num_steps: int) -> np.ndarray:
    """Return the MINRES solution for each column of ``rhs`` after ``num_steps`` steps (Paige and Saunders, 1975).

    ``operator`` multiplies each column by its own symmetric matrix, which may be indefinite or singular.
    """

    def safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
        return dividend / np.where(divisor > 0, divisor, np.inf)

    signed_residual = np.linalg.norm(rhs, axis=0)
    vector = safe_divide(rhs, signed_residual)
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(signed_residual)
    cosine = prev_cosine = np.ones_like(signed_residual)
    for _ in range(num_steps):
        # Lanczos step: compute the next column of the tridiagonal matrix.
        product = operator(vector)
        alpha = (vector * product).sum(axis=0)
        next_vector = product - vector * alpha - prev_vector * beta
        next_beta = np.linalg.norm(next_vector, axis=0)
        next_beta[
            next_beta <= precision(len(vector)) * np.linalg.norm(product, axis=0)
        ] = 0

        # QR update: apply the previous two Givens rotations and a new one to make the column upper triangular.
        pivot = cosine * alpha - prev_cosine * sine * beta
        delta = sine * alpha + prev_cosine * cosine * beta
        epsilon = prev_sine * beta
        gamma = np.hypot(pivot, next_beta)
        prev_cosine = cosine
        prev_sine = sine
        cosine = safe_divide(pivot, gamma)
        sine = safe_divide(next_beta, gamma)
        prev_direction, direction = direction, safe_divide(
            vector - direction * delta - prev_direction * epsilon, gamma
        )
        solution = solution + direction * cosine * signed_residual
        signed_residual = -sine * signed_residual
        prev_vector = vector
        vector = safe_divide(next_vector, next_beta)
        beta = next_beta
    return solution


def _build_projected_operator(
    matmul: Product, locked: np.ndarray, vectors: np.ndarray, shifts: np.ndarray
) -> Product:
    """Build the shifted operator for each column, projecting out that column's Ritz vector and the locked vectors."""

    def project(columns: np.ndarray) -> np.ndarray:
        return _project_out(columns - vectors * (vectors * columns).sum(axis=0), locked)

    def apply(columns: np.ndarray) -> np.ndarray:
        columns = project(columns)
        return project(matmul(columns) - columns * shifts)

    return apply


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _project_out(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return columns - basis @ (basis.T @ columns)


def _orthonormalize(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``columns`` against ``basis``. Linearly dependent columns yield arbitrary new directions."""
    return np.linalg.qr(np.hstack([basis, columns])).Q[:, basis.shape[1] :]
