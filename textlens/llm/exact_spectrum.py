"""Eigendecomposition of an integer scatter matrix using its exact characteristic polynomial.

1. Tasks reduce the matrix to Hessenberg form modulo different primes and compute the polynomial modulo each.
2. The Chinese remainder theorem reconstructs the integer coefficients.
3. All roots are real, so Descartes' rule of signs counts them exactly, and bisection isolates the largest.
4. Tasks compute the null space at each root by inverse iteration, with at least 100 digits of decimal precision.

No rounding occurs before step 3, so the rank is exact, repeated eigenvalues are detected, and small
eigenvalues stay accurate even when others are much larger. The cost depends on the matrix dimension and
the number of digits in its entries, not on the number of rows aggregated into it.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# The product of two residues must fit in 63 bits.
_PRIME_LIMIT = 1 << 31
# Root precision in bits. Roots that are equal at this precision are treated as one repeated root.
_ROOT_BITS = 128
_DECIMAL_PRECISION = 100
_NUM_ITERATIONS = 3


class Root(NamedTuple):
    value: Fraction
    multiplicity: int


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to ``count`` positive eigenvalues, largest first, and their unit eigenvectors as rows.

    ``matrix`` must be symmetric, positive semi-definite and contain Python integers. Eigenvectors of a repeated
    eigenvalue are orthogonal. Signs are normalized so each vector's first largest-magnitude entry is positive.
    """
    roots = largest_roots(characteristic_polynomial(spark, matrix), count)
    eigenvalues = [root.value for root in roots for _ in range(root.multiplicity)][
        :count
    ]
    root_counts = [(root.value, eigenvalues.count(root.value)) for root in roots]
    eigenspaces = _map_on_executors(
        spark,
        matrix,
        root_counts,
        lambda mat, root_count: null_space(mat, *root_count).ravel(),
        "double",
    )
    return eigenvalues, np.array(
        [entry for basis in eigenspaces for entry in basis]
    ).reshape(len(eigenvalues), len(matrix))


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(x·I − matrix)``, highest degree first."""
    size = len(matrix)
    # By Maclaurin's inequality no coefficient exceeds (1 + the mean eigenvalue) ** size.
    primes = _select_primes(2 * (2 + matrix.trace() // size) ** size)
    return combine_residues(
        _map_on_executors(spark, matrix, primes, polynomial_modulo, "bigint"), primes
    )


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo ``prime`` by recurrence on the Hessenberg form's leading minors."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    minors = np.zeros((size + 1, size + 1), np.int64)
    minors[0, 0] = 1
    # For each earlier row, the product of the subdiagonal entries between it and the current row.
    subdiagonal_products = np.ones(size, np.int64)
    for k in range(size):
        subdiagonal_products[:k] = (
            subdiagonal_products[:k] * hessenberg[k, k - 1] % prime
        )
        cofactors = subdiagonal_products[: k + 1] * hessenberg[: k + 1, k] % prime
        lower_terms = (cofactors[:, None] * minors[: k + 1] % prime).sum(axis=0)
        minors[k + 1] = (np.roll(minors[k], 1) - lower_terms) % prime
    return minors[size, ::-1]


def combine_residues(
    residues: Sequence[Sequence[int]], primes: Sequence[int]
) -> list[int]:
    """Reconstruct the smallest-magnitude integers from one row of ``residues`` per prime (Chinese remainder theorem)."""
    combined, modulus = np.zeros(len(residues[0]), object), 1
    for row, prime in zip(residues, primes, strict=True):
        combined += modulus * (
            (np.array(row, object) - combined) * pow(modulus, -1, prime) % prime
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in combined]


def largest_roots(polynomial: Sequence[int], count: int) -> list[Root]:
    """Find up to ``count`` of the largest positive roots of a monic polynomial with only real, non-negative roots."""
    roots: list[Root] = []
    lower_bound = Fraction(0)
    upper_bound = Fraction(1 << abs(polynomial[1]).bit_length())
    # Stack of (low, high] intervals, highest on top, with the number of roots above each endpoint.
    intervals = [
        (lower_bound, _count_roots_above(polynomial, lower_bound), upper_bound, 0)
    ]
    while intervals:
        low, above_low, high, above_high = intervals.pop()
        num_roots = above_low - above_high
        if not num_roots or above_high >= count:
            continue
        if (high - low) * 2**_ROOT_BITS <= low:
            roots.append(Root(high, num_roots))
            continue
        middle = (low + high) / 2
        if num_roots == 1:
            # The sign flips at each root, so for an isolated root a sign test replaces the much costlier root count.
            above_middle = above_high + (
                _evaluate_scaled(polynomial, middle) * (-1) ** above_high < 0
            )
        else:
            above_middle = _count_roots_above(polynomial, middle)
        intervals += [
            (low, above_low, middle, above_middle),
            (middle, above_middle, high, above_high),
        ]
    return roots


def null_space(matrix: np.ndarray, root: Fraction, dimensions: int) -> np.ndarray:
    """Return orthonormal row vectors in the null space of ``matrix − root·I``."""
    size = len(matrix)
    with decimal.localcontext(
        prec=_DECIMAL_PRECISION + math.ceil(math.log10(matrix.trace() / root))
    ):
        # Shift slightly off the root so the system is nonsingular and the null space dominates each solve.
        shift = (
            Decimal(root.numerator)
            / root.denominator
            * (1 + Decimal(2) ** -_ROOT_BITS / 3)
        )
        factors, permutation = _lu_factorize(
            matrix * Decimal(1) - np.identity(size, object) * shift
        )
        basis = np.random.default_rng(0).integers(
            1, 1 << 62, (size, dimensions)
        ).astype(object) * Decimal(1)
        for _ in range(_NUM_ITERATIONS):
            basis = _orthonormalize(_lu_solve(factors, basis[permutation]))
    vectors = basis.T.astype(float)
    return (
        vectors
        * np.sign(vectors[np.arange(dimensions), np.abs(vectors).argmax(axis=1)])[
            :, None
        ]
    )


def _map_on_executors(
    spark: SparkSession,
    matrix: np.ndarray,
    items: Sequence,
    func: Callable,
    element_type: str,
) -> list[list]:
    """Run ``func(matrix, item)`` on the executors for each item and collect the ``element_type`` arrays in order."""
    sc = spark.sparkContext
    broadcast_matrix = sc.broadcast(matrix)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                func(broadcast_matrix.value, items[i]) for i in batch["id"].tolist()
            ]
            yield batch.append_column("result", pa.array(results))

    item_ids = spark.range(
        len(items), numPartitions=max(1, min(len(items), sc.defaultParallelism))
    )
    return [
        result
        for _, result in sorted(
            item_ids.mapInArrow(
                process_partition, f"id bigint, result array<{element_type}>"
            ).collect()
        )
    ]


def _select_primes(bound: int) -> list[int]:
    """Select the largest primes below ``_PRIME_LIMIT`` until their product exceeds ``bound``."""
    divisors = np.arange(3, math.isqrt(_PRIME_LIMIT) + 1, 2)
    candidates = (
        odd for odd in range(_PRIME_LIMIT - 1, 0, -2) if (odd % divisors).all()
    )
    primes, product = [], 1
    while product <= bound:
        primes.append(next(candidates))
        product *= primes[-1]
    return primes


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Zero all entries below the subdiagonal in place, using similarity transforms to preserve the eigenvalues."""
    for pivot in range(1, len(matrix) - 1):
        candidates = pivot + np.flatnonzero(matrix[pivot:, pivot - 1])
        if not len(candidates):
            continue
        swap = [pivot, candidates[0]]
        below = slice(pivot + 1, None)
        matrix[swap] = matrix[swap[::-1]]
        matrix[:, swap] = matrix[:, swap[::-1]]
        multipliers = (
            matrix[below, pivot - 1]
            * pow(int(matrix[pivot, pivot - 1]), -1, prime)
            % prime
        )
        matrix[below] = (matrix[below] - np.outer(multipliers, matrix[pivot])) % prime
        matrix[:, pivot] = (
            matrix[:, pivot] + (matrix[:, below] * multipliers % prime).sum(axis=1)
        ) % prime
    return matrix


def _stretched(polynomial: Sequence[int], point: Fraction) -> list[int]:
    """Return the polynomial with its roots scaled by the denominator of ``point``, which must be a power of two."""
    bits = point.denominator.bit_length() - 1
    return [coefficient << bits * i for i, coefficient in enumerate(polynomial)]


def _evaluate_scaled(polynomial: Sequence[int], point: Fraction) -> int:
    """Evaluate the polynomial at ``point`` with Horner's method, up to a positive scale factor."""
    value = 0
    for coefficient in _stretched(polynomial, point):
        value = value * point.numerator + coefficient
    return value


def _count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count the roots greater than ``point`` using a Taylor shift and Descartes' rule of signs."""
    shifted = _stretched(polynomial, point)
    offset = point.numerator
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += offset * shifted[i - 1]
    return sum(
        sign != next_sign
        for sign, next_sign in pairwise(
            coefficient > 0 for coefficient in shifted if coefficient
        )
    )


def _lu_factorize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute an in-place LU factorization with partial pivoting and return the factors and row permutation."""
    permutation = np.arange(len(matrix))
    for pivot in range(len(matrix) - 1):
        swap = [pivot, pivot + np.abs(matrix[pivot:, pivot]).argmax()]
        trailing = slice(pivot + 1, None)
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[trailing, pivot] /= matrix[pivot, pivot]
        matrix[trailing, trailing] -= np.outer(
            matrix[trailing, pivot], matrix[pivot, trailing]
        )
    return matrix, permutation


def _lu_solve(factors: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    for row in range(len(factors)):
        rhs[row + 1 :] -= np.outer(factors[row + 1 :, row], rhs[row])
    for row in reversed(range(len(factors))):
        rhs[row] /= factors[row, row]
        rhs[:row] -= np.outer(factors[:row, row], rhs[row])
    return rhs


def _orthonormalize(basis: np.ndarray) -> np.ndarray:
    for i in range(basis.shape[1]):
        column = basis[:, i]
        column /= (column @ column).sqrt()
        basis[:, i + 1 :] -= np.outer(column, column @ basis[:, i + 1 :])
    return basis
