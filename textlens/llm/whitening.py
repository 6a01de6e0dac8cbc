"""PCA whitening: centre embeddings, project them onto their principal components, and scale to unit variance.

Vectors are first quantised to integers. Their sums and products can then be aggregated exactly, in any order
and over any number of rows, and the components are derived from the exact characteristic polynomial of the
scatter matrix. The same vectors therefore produce a bit-identical model on any cluster.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, lit, struct

from textlens.llm.batches import map_batches, sliced_udf
from textlens.llm.columns import with_struct_fields
from textlens.llm.exact_spectrum import leading_eigenpairs
from textlens.llm.staging import workspace
from textlens.operators.dense import from_numpy, to_numpy

COMPONENTS = 16

# Differences between quantised values must fit in 64 bits.
_GRID_LIMIT = 2.0**61
# Limb width and row count for which float64 can multiply limbs and sum the products without rounding.
_LIMB_BITS = 21
_EXACT_ROWS = 1 << 53 - 2 * _LIMB_BITS
_EXACT = "decimal(38,0)"
_EXACT_IN_ARROW = pa.decimal128(38)


def quantize_embeddings(
    embeddings: DataFrame,
    column: str = "embedding",
    scale: int = 64,
    origin: int = 1_000_000,
) -> DataFrame:
    """Quantise each valid vector to an integer ``point``, ``floor(scale * x) + origin``, and drop invalid rows.

    A vector is invalid if it is null or empty, has an element that is null, non-finite or at least ``2**61`` in
    magnitude after scaling, or does not have the most common length among otherwise valid vectors (ties go to
    the greater length). An existing ``point`` column is overwritten; other columns are preserved.
    """
    scaled = F.transform(col(column).cast("array<double>"), lambda x: x * scale)
    valid_df = embeddings.filter(
        (F.size(column) > 0) & forall(scaled, lambda x: F.abs(x) < _GRID_LIMIT)
    )
    length_counts = valid_df.groupBy(F.size(column).alias("length")).count()
    dimension = length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0]
    point = F.transform(scaled, lambda x: floor(x) + origin)
    return valid_df.filter(F.size(column) == lit(dimension)).withColumn("point", point)


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted to ``n`` distinct points.

    :ivar sums: per-dimension sums of the points, as Python integers.
    :ivar components: unit eigenvectors of the covariance matrix, one per row.
    :ivar variances: the eigenvalues, in descending order.
    :ivar explained: the explained variance ratio of each component.
    :ivar identity_error: maximum absolute difference between the whitened points' measured covariance and the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @classmethod
    def fit(cls, points: DataFrame, components: int = COMPONENTS) -> Whitening:
        """Fit the model to the deduplicated ``point`` values from :func:`quantize_embeddings`.

        Zero-variance directions cannot be whitened, so there may be fewer components than requested, and
        there are none for fewer than two distinct points. Repeated eigenvalues get orthogonal components.
        """
        spark = points.sparkSession
        with workspace(spark, "whitening") as stage:
            distinct_points = stage(points.select("point").distinct())
            moments = _exact_moments(distinct_points)
            n, sums = moments[0, 0], moments[0, 1:]
            if n < 2:
                return cls(n, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
            # Equal to the covariance matrix multiplied by n**2.
            scatter = n * moments[1:, 1:] - np.outer(sums, sums)
            eigvals, eigvecs = leading_eigenpairs(spark, scatter, components)
            variances, explained = (
                np.array(eigvals, float) / float(divisor)
                for divisor in (n * n, scatter.trace())
            )
            error = cls(n, sums, eigvecs, variances, explained).measure_identity_error(
                distinct_points
            )
        return cls(n, sums, eigvecs, variances, explained, error)

    def transform(self, points: DataFrame) -> DataFrame:
        """Add the ``whitened`` vector of each ``point`` and its exact ``deviation``, ``sum((n * x - sums)**2)``.

        A deviation of more than 38 digits is null. Rows are processed independently, so duplicates, null ids and
        empty inputs need no special handling. Existing columns with an output name are overwritten; other
        columns are preserved.
        """

        def transform_batch(batch: pa.Array) -> pa.Array:
            quantized = to_numpy(batch)
            fields = [
                from_numpy(self._whitened(quantized)),
                self._deviations(quantized),
            ]
            return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

        transform_udf = sliced_udf(
            transform_batch, f"struct<whitened:array<double>,deviation:{_EXACT}>"
        )
        return with_struct_fields(points, transform_udf(col("point")))

    def measure_identity_error(self, points: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened points' covariance and the identity.

        Requires at least one point.
        """
        size = len(self.components) + 1

        def aggregate_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                _prepend_ones(self._whitened(to_numpy(batch["point"])))
                for batch in batches
            )
            total = sum((block.T @ block for block in blocks), np.zeros((size, size)))
            yield pa.record_batch(
                {"cell": np.arange(total.size), "total": total.ravel()}
            )

        totals = (
            map_batches(
                points.select("point"), aggregate_moments, "cell bigint, total double"
            )
            .groupBy("cell")
            .sum("total")
        )
        moments = np.reshape(
            [total for _, total in sorted(totals.collect())], (size, size)
        )
        moments /= moments[0, 0]
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.identity(size - 1)).max(initial=0))

    def _near_mean(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets ``points - floor(mean)`` and the remainder ``n * (mean - floor(mean))``."""
        return points - (self.sums // self.n).astype(np.int64), (
            self.sums % self.n
        ).astype(np.int64)

    def _whitened(self, points: np.ndarray) -> np.ndarray:
        offsets, remainder = self._near_mean(points)
        return (
            (offsets - remainder / self.n) @ self.components.T / np.sqrt(self.variances)
        )

    def _deviations(self, points: np.ndarray) -> pa.Array:
        offsets, remainder = self._near_mean(points)
        if (self.n * (int(np.abs(offsets).max()) + 1)) ** 2 * offsets.shape[
            1
        ] < 1 << 63:
            return pa.array(np.square(self.n * offsets - remainder).sum(axis=1)).cast(
                _EXACT_IN_ARROW
            )
        deviations = np.square(
            self.n * offsets.astype(object) - remainder.astype(object)
        ).sum(axis=1)
        return pa.array(
            [value if value < 10**38 else None for value in deviations], _EXACT_IN_ARROW
        )


def _exact_moments(points: DataFrame) -> np.ndarray:
    """Sum ``outer(y, y)`` for ``y = [1, *point]``, giving the count, sums and cross-products as Python integers."""

    def aggregate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals_by_power = Counter()
        for batch in batches:
            for start in range(0, len(batch), _EXACT_ROWS):
                limbs = _split_into_limbs(
                    _prepend_ones(to_numpy(batch["point"][start : start + _EXACT_ROWS]))
                )
                for (i, left), (j, right) in product(enumerate(limbs), repeat=2):
                    totals_by_power[i + j] += (
                        (left.T @ right).astype(np.int64).astype(object)
                    )
        for power, total in totals_by_power.items():
            rows, columns = np.triu_indices(len(total))
            indices = {
                "row": rows,
                "column": columns,
                "power": np.full(len(rows), power),
            }
            yield pa.record_batch(
                indices
                | {"total": pa.array(total[rows, columns].tolist(), _EXACT_IN_ARROW)}
            )

    partial_sums = map_batches(
        points,
        aggregate_moments,
        f"row bigint, column bigint, power bigint, total {_EXACT}",
    )
    totals = (
        partial_sums.groupBy("row", "column", "power")
        .sum("total")
        .toArrow()
        .to_pydict()
    )
    size = max(totals["row"], default=0) + 1
    upper = np.zeros((size, size), object)
    for row, column, power, total in zip(*totals.values()):
        upper[row, column] += int(total) << _LIMB_BITS * power
    return upper + np.triu(upper, 1).T


def _prepend_ones(vectors: np.ndarray) -> np.ndarray:
    return np.insert(vectors, 0, 1, axis=1)


def _split_into_limbs(integers: np.ndarray) -> list[np.ndarray]:
    """Split integers into base ``2**21`` limbs as doubles, least significant first. The last limb carries the sign."""
    num_limbs = -(-int(np.abs(integers).max()).bit_length() // _LIMB_BITS)
    *lower, highest = (integers >> _LIMB_BITS * i for i in range(num_limbs))
    return [
        limb.astype(float)
        for limb in (*(part & (1 << _LIMB_BITS) - 1 for part in lower), highest)
    ]
