"""Truncated singular value decomposition of a distributed sparse matrix.

MLlib's ``computeSVD`` scans the matrix once per matrix-vector product: two hundred times or more
for a hundred concepts. Here each Spark job multiplies a whole block of vectors (block Lanczos; Golub
and Underwood, 1977), which reaches the same precision in about twenty passes. Between passes the driver
only processes term-concept arrays, whose size does not depend on the number of documents.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from textlens.operators.sparse import SparseMatrix

log = logging.getLogger(__name__)

# Singular values up to this fraction of the largest are treated as numerical noise.
RANK_CUTOFF = 1e-6

# Maximum relative residual ||A.T @ A @ v - s^2 v|| / s^2. At 0.1, each s is within 5% of a true singular value.
EXACT_TOLERANCE = 1e-10
ROUGH_TOLERANCE = 0.1
UPDATE_TOLERANCE = 0.01

# The rounding error of a pass, relative to the largest eigenvalue.
_NOISE_FLOOR = 1e-14

_MIN_BLOCK = 16
_OVERSAMPLING = 10
_MAX_PASSES = 1000
_MAX_REORTHOGONALIZATIONS = 20

# When the basis reaches either limit, restart with the leading half of its Ritz vectors.
_MAX_BASIS_BLOCKS = 24
_MAX_BASIS_BYTES = 2 << 30


class SVDFactors(NamedTuple):
    """Singular values in descending order, and the right singular vectors ``V`` as columns."""

    sigmas: np.ndarray
    directions: np.ndarray


def truncated_svd(matrix: SparseMatrix, k: int) -> SVDFactors:
    """Compute the top ``k`` singular values and vectors, or fewer if the matrix has lower rank."""
    block_size = max(_MIN_BLOCK, -(-k // 3))
    factors = _block_krylov_svd(
        matrix.gram_times, matrix.width, k, block_size, EXACT_TOLERANCE
    )
    # At most block_size copies of a repeated singular value can be found, so retry with k if that limit is hit.
    if (
        block_size < k
        and np.isclose(
            factors.sigmas[block_size - 1 :],
            factors.sigmas[: 1 - block_size],
            rtol=1e-8,
            atol=0,
        ).any()
    ):
        factors = _block_krylov_svd(
            matrix.gram_times, matrix.width, k, k, EXACT_TOLERANCE
        )
    return factors


def approximate_svd(matrix: SparseMatrix, k: int) -> SVDFactors:
    """Approximate the top ``k`` factors in about four large-block passes. Each sigma is exactly ``||A @ v||``."""
    return _block_krylov_svd(
        matrix.gram_times, matrix.width, k, k + _OVERSAMPLING, ROUGH_TOLERANCE
    )


def update_svd(factors: SVDFactors, new_rows: SparseMatrix, k: int) -> SVDFactors:
    """Update ``factors`` with appended rows, approximating the original rows by ``S @ V.T``."""
    scaled_directions = factors.directions * factors.sigmas

    def gram_times(dense: np.ndarray) -> np.ndarray:
        return new_rows.gram_times(dense) + scaled_directions @ (
            scaled_directions.T @ dense
        )

    return _block_krylov_svd(
        gram_times, new_rows.width, k, k + _OVERSAMPLING, UPDATE_TOLERANCE
    )


def _block_krylov_svd(
    gram_times: Callable[[np.ndarray], np.ndarray],
    width: int,
    k: int,
    block_size: int,
    tolerance: float,
) -> SVDFactors:
    """Extend an orthonormal Krylov basis by one block per pass until the top ``k`` singular vectors converge."""
    if k < 1:
        raise ValueError("the number of concepts must be at least 1")
    if width == 0:
        return SVDFactors(np.zeros(0), np.zeros((0, 0)))
    rng = np.random.default_rng(0)
    capacity = max(
        2 * (k + block_size),
        min(_MAX_BASIS_BLOCKS * block_size, _MAX_BASIS_BYTES // (8 * width)),
    )
    basis = np.empty((width, min(width, capacity)), order="F")
    block = _orthonormalize(
        rng.standard_normal((width, min(block_size, width))), basis[:, :0]
    )
    # A.T @ A projected onto the basis. Its eigenvectors are the coefficients of the current Ritz vectors.
    projected = np.zeros((0, 0))

    for num_passes in range(1, _MAX_PASSES + 1):
        basis_size = len(projected)
        block_width = block.shape[1]
        basis[:, basis_size : basis_size + block_width] = block
        active_basis = basis[:, : basis_size + block_width]
        gram_product = gram_times(block)
        coefficients = active_basis.T @ gram_product
        projected = np.block([[projected, coefficients[:basis_size]], [coefficients.T]])
        eigvals, eigvecs = np.linalg.eigh(projected)
        eigvals = eigvals[::-1].clip(min=0)
        eigvecs = np.ascontiguousarray(eigvecs[:, ::-1])

        residual = gram_product - active_basis @ coefficients
        residual_norms = np.linalg.norm(residual @ eigvecs[basis_size:, :k], axis=0)
        converged = (
            len(eigvals) >= k
            and (
                residual_norms <= tolerance * eigvals[:k] + _NOISE_FLOOR * eigvals[0]
            ).all()
        )
        if converged or len(eigvals) == width or not eigvals.any():
            log.info("decomposed in %d passes", num_passes)
            return _canonicalize_factors(
                np.sqrt(eigvals[:k]), active_basis @ eigvecs[:, :k]
            )

        # Add a small perturbation so that a rank-deficient residual yields new random directions.
        residual += rng.uniform(-1, 1, residual.shape) * (
            _NOISE_FLOOR * eigvals[0] / width**0.5 / 10
        )
        remaining_dims = width - len(eigvals)
        block = _orthonormalize(
            (
                residual
                if remaining_dims > block_width
                else rng.standard_normal((width, remaining_dims))
            ),
            active_basis,
        )
        if len(eigvals) + block.shape[1] > basis.shape[1]:
            restart_size = basis.shape[1] // 2
            basis[:, :restart_size] = active_basis @ eigvecs[:, :restart_size]
            projected = np.diag(eigvals[:restart_size])
    raise RuntimeError(f"the decomposition did not converge in {_MAX_PASSES} passes")


def _orthonormalize(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal columns spanning the component of ``block`` orthogonal to ``basis``.

    Normalization amplifies rounding errors, so it alternates with reorthogonalization until the block is well conditioned.
    """
    for iteration in range(_MAX_REORTHOGONALIZATIONS):
        eigvals, eigvecs = np.linalg.eigh(block.T @ block)
        block = block @ (
            eigvecs / np.sqrt(eigvals.clip(min=_NOISE_FLOOR * eigvals[-1]))
        )
        if iteration and 0.25 < eigvals[0] and eigvals[-1] < 4:
            return block
        block -= basis @ (basis.T @ block)
    raise ArithmeticError("the matrix holds entries that are not finite")


def _canonicalize_factors(sigmas: np.ndarray, directions: np.ndarray) -> SVDFactors:
    """Drop numerical noise and flip signs so that each vector's first largest-magnitude entry is positive."""
    is_significant = sigmas > RANK_CUTOFF * sigmas[0]
    sigmas = sigmas[is_significant]
    directions = directions[:, is_significant]
    magnitudes = np.abs(directions)
    pivot_rows = (magnitudes >= magnitudes.max(axis=0) * (1 - 1e-9)).argmax(axis=0)
    directions = directions * np.sign(directions[pivot_rows, np.arange(len(sigmas))])
    directions[magnitudes.max(axis=1, initial=0) < EXACT_TOLERANCE] = 0
    return SVDFactors(sigmas, directions)
