"""Distributed sparse-dense matrix multiplication.

The sparse matrix is a DataFrame with parallel ``term_ids`` and ``weights`` arrays, one row per
document. When the dense matrix is small enough to broadcast, each task multiplies its Arrow batches
locally and the sparse matrix is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    lit,
    pmod,
    size,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from textlens.functions import vectors
from textlens.operators.dense import (
    extend_schema,
    from_numpy,
    pack_rows,
    to_numpy,
    unpack_rows,
)
from textlens.pieces import in_pieces, map_batches, small_batches
from textlens.runtime import (
    cached,
    materialize,
    get_shuffle_partitions,
    get_worker_broadcast_limit,
)

# Target cells per task when the dense matrix is a DataFrame. Each row counts as extra cells to cover its output.
STRIPE_CELLS = 500_000
_ROW_COST = 8

# Number of doubles a task gathers at a time, sized to roughly fit the CPU cache.
_GATHER_SIZE = 1 << 16

# Each task returns one value per term and column, so it needs a few cells per term to amortize that cost.
_MIN_CELLS_PER_TERM = 8
_MAX_CELLS_PER_TASK = 50_000_000

# Minimum byte budget per pass, so that a low broadcast limit does not cause too many full matrix scans.
_MIN_PASS_BYTES = 8 << 20

# Tree aggregation: executors merge partial sums with this fan-in until few enough remain to collect.
_SUMS_PER_TASK = 32
_MAX_COLLECTED_SUMS = 8


class CsrBlock(NamedTuple):
    """A block of matrix rows in compressed sparse row (CSR) format."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> CsrBlock:
        ids = batch["term_ids"]
        return cls(
            np.diff(ids.offsets.to_numpy()),
            ids.flatten().to_numpy(),
            batch["weights"].flatten().to_numpy(),
        )

    @classmethod
    def renumbered(cls, rows: pa.Table, term_ids: np.ndarray) -> CsrBlock:
        """Build a block with each term ID remapped to its index in ``term_ids``."""
        block = cls.of(pa.concat_batches(rows.to_batches()))
        order = np.argsort(term_ids)
        return block._replace(
            columns=order[np.searchsorted(term_ids, block.columns, sorter=order)]
        )

    def transposed(self, width: int) -> CsrBlock:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(width)), kind="stable"
        )
        row_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return CsrBlock(
            np.bincount(self.columns, minlength=width),
            row_indices[order],
            self.values[order],
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by ``dense``, zero-padding rows of similar length so they can be batched."""
        result = np.zeros((len(self.lengths), dense.shape[1]))
        if not result.size:
            return result
        offsets = np.cumsum(self.lengths) - self.lengths
        alignment = 1 << np.maximum(np.frexp(self.lengths)[1] - 3, 0)
        padded_lengths = -(-self.lengths // alignment) * alignment
        for length in np.unique(padded_lengths[padded_lengths > 0]).tolist():
            row_indices = np.flatnonzero(padded_lengths == length)
            mask = np.arange(length) < self.lengths[row_indices, None]
            cell_indices = (offsets[row_indices, None] + np.arange(length)) * mask
            columns = self.columns[cell_indices]
            values = (self.values[cell_indices] * mask)[:, None, :]
            chunk_size = max(1, _GATHER_SIZE // (length * dense.shape[1]))
            for start in range(0, len(row_indices), chunk_size):
                chunk = slice(start, start + chunk_size)
                result[row_indices[chunk]] = (
                    values[chunk] @ dense.take(columns[chunk], axis=0)
                )[:, 0]
        return result


class SparseMatrix:
    """A document-term matrix ``A`` for multi-pass algorithms.

    :ivar energy: the sum of squared entries (squared Frobenius norm).
    """

    def __init__(self, rows: DataFrame, width: int):
        num_cells, energy = _count_cells_and_energy(rows)
        self.spark = rows.sparkSession
        self.width = width
        self.energy = energy
        max_useful_tasks = math.ceil(num_cells / (max(width, 1) * _MIN_CELLS_PER_TERM))
        parallelism = self.spark.sparkContext.defaultParallelism
        self._tasks = max(
            2,
            min(max_useful_tasks, parallelism),
            math.ceil(num_cells / _MAX_CELLS_PER_TASK),
        )
        self._rows = rows.select("term_ids", "weights").coalesce(self._tasks)

    @classmethod
    @contextmanager
    def held(cls, rows: DataFrame, width: int) -> Iterator[SparseMatrix]:
        """Yield a matrix of materialized rows, cached on the executors until the context exits."""
        with cached(rows.select("term_ids", "weights")) as cached_rows:
            yield cls(cached_rows, width)

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ dense`` in one pass, or several if ``dense`` is too large to broadcast at once."""
        num_passes = min(
            math.ceil(
                dense.nbytes
                / max(get_worker_broadcast_limit(self.spark), _MIN_PASS_BYTES)
            ),
            dense.shape[1],
        )
        with small_batches(self.spark):
            return np.hstack(
                [
                    self._one_pass(chunk)
                    for chunk in np.array_split(dense, num_passes, axis=1)
                ]
            )

    def _one_pass(self, dense: np.ndarray) -> np.ndarray:
        dense_broadcast = self.spark.sparkContext.broadcast(np.ascontiguousarray(dense))
        width = self.width

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (CsrBlock.of(batch) for batch in in_pieces(batches))
            return _sum_to_batch(
                block.transposed(width).times(block.times(dense_broadcast.value))
                for block in blocks
            )

        try:
            partial_sums, num_tasks = (
                self._rows.mapInArrow(multiply, "total binary"),
                self._tasks,
            )
            while num_tasks > _MAX_COLLECTED_SUMS:
                num_tasks = math.ceil(num_tasks / _SUMS_PER_TASK)
                grouped = partial_sums.withColumn(
                    "origin", spark_partition_id()
                ).repartition(num_tasks, "origin")
                partial_sums = grouped.mapInArrow(
                    lambda batches: _sum_to_batch(_decode_partial_sums(batches)),
                    "total binary",
                )
            total = _sum_arrays(
                _decode_partial_sums(partial_sums.toArrow().to_batches())
            )
        finally:
            dense_broadcast.destroy()
        return np.zeros(dense.shape) if total is None else total.reshape(dense.shape)


def _sum_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray | None:
    total = None
    for array in arrays:
        total = (
            np.require(array, requirements="W")
            if total is None
            else np.add(total, array, out=total)
        )
    return total


def _sum_to_batch(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (total := _sum_arrays(arrays)) is not None:
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})


def _decode_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(memoryview(total.as_buffer()).toreadonly())
        for batch in batches
        for total in batch["total"]
    )


class StripedMatrix:
    """A sparse matrix ``A`` for multiplying by a dense DataFrame that is too large to broadcast.

    Rows are hash-partitioned into stripes of bounded size. Each stripe receives one dense row per distinct
    term it contains, so a term that occurs in every document does not become a hot key.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], width: int = 0):
        num_cells, self.energy = _count_cells_and_energy(rows, per_row=_ROW_COST)
        self.spark, self.width = rows.sparkSession, width
        self.stripes = max(
            math.ceil(num_cells / STRIPE_CELLS), get_shuffle_partitions(self.spark)
        )
        self._rows = rows.withColumn("_stripe", pmod(xxhash64(*key), lit(self.stripes)))
        self._needs = self._rows.select(
            "_stripe", explode("term_ids").alias("term_id")
        ).distinct()

    @classmethod
    @contextmanager
    def held(
        cls, rows: DataFrame, key: Sequence[str], width: int
    ) -> Iterator[StripedMatrix]:
        """Yield a matrix of materialized rows, repartitioned by stripe once and cached until the context exits."""
        matrix = cls(rows.select(*key, "term_ids", "weights"), key, width)
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        with cached(
            matrix._rows.drop(*key).repartition(num_partitions, "_stripe")
        ) as matrix._rows:
            yield matrix

    def head(self, width: int) -> AbstractContextManager[SparseMatrix]:
        """Return a context manager that yields the first ``width`` columns as a cached matrix."""
        cells = F.filter(
            arrays_zip("term_ids", "weights"), lambda cell: cell["term_ids"] < width
        ).alias("cells")
        return SparseMatrix.held(
            self._rows.select(cells).select("cells.term_ids", "cells.weights"), width
        )

    def height(self) -> int:
        """Return the number of rows."""
        return self._rows.count()

    def beside_own_terms(self) -> PandasCogroupedOps:
        """Cogroup the rows of each ``_stripe`` with the ``term_id`` values that occur only in that stripe."""
        cells = self._rows.select(
            col("_stripe").alias("holder"), explode("term_ids").alias("term_id")
        )
        stripe_ranges = cells.groupBy("term_id").agg(
            F.min("holder").alias("first"), F.max("holder").alias("last")
        )
        return self._rows.groupBy("_stripe").cogroup(
            stripe_ranges.where(col("first") == col("last")).groupBy("first")
        )

    def project(self, directions: DataFrame, concepts: int) -> DataFrame:
        """Project the rows as in :meth:`Basis.project`, using a DataFrame of ``term_id, direction``."""

        def multiply(rows: pa.Table, terms: pa.Table) -> pa.Table:
            dense = to_numpy(terms["direction"]).reshape(len(terms), concepts)
            product = CsrBlock.renumbered(rows, terms["term_id"].to_numpy()).times(
                dense
            )
            return _with_embedding(rows.drop_columns("_stripe"), product)

        return self._by_stripe(
            directions, multiply, _embedded_schema(self._rows.drop("_stripe"))
        )

    def _by_stripe(
        self,
        dense: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ):
        stripe_terms = self._needs.withColumnRenamed("_stripe", "_needed_by").join(
            dense.hint("merge"), "term_id"
        )
        return (
            self._rows.groupBy("_stripe")
            .cogroup(stripe_terms.groupBy("_needed_by"))
            .applyInArrow(func, schema)
        )


class Basis:
    """A dense term-concept matrix stored in driver memory."""

    def __init__(self, spark: SparkSession, matrix: np.ndarray):
        self.matrix = np.ascontiguousarray(matrix)
        self._spark = spark

    @cached_property
    def _shared(self):
        return self._spark.sparkContext.broadcast(self.matrix)

    def project(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Project rows onto the basis, replacing ``term_ids`` and ``weights`` with ``embedding`` and its ``norm``."""
        if self.matrix.nbytes > get_worker_broadcast_limit(self._spark):
            num_terms, num_concepts = self.matrix.shape
            table = pa.table(
                {
                    "term_id": np.arange(num_terms, dtype=np.int32),
                    "direction": from_numpy(self.matrix),
                }
            )
            return TableBasis(self._spark.createDataFrame(table), num_concepts).project(
                rows, key
            )
        basis_broadcast = self._shared

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_pieces(
                batches, added_per_row=basis_broadcast.value[:1].nbytes
            ):
                yield _with_embedding(
                    batch, CsrBlock.of(batch).times(basis_broadcast.value)
                )

        return map_batches(rows, multiply, _embedded_schema(rows))


class TableBasis:
    """A term-concept matrix of any size, stored as a DataFrame of ``term_id, direction``."""

    def __init__(self, directions: DataFrame, concepts: int):
        self._directions = directions.select("term_id", "direction")
        self._concepts = concepts

    def project(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Project rows as in :meth:`Basis.project`. The rows are computed once and shuffled once."""
        return StripedMatrix(materialize(rows), key).project(
            self._directions, self._concepts
        )


def _count_cells_and_energy(rows: DataFrame, per_row: int = 0) -> tuple[int, float]:
    squared_norm = vectors.total(vectors.multiply(col("weights"), col("weights")))
    return (
        rows.agg(F.sum(size("weights") + per_row), F.sum(squared_norm))
        .fillna(0)
        .first()
    )


def _with_embedding(
    rows: pa.RecordBatch | pa.Table, embeddings: np.ndarray
) -> pa.RecordBatch | pa.Table:
    with_embedding = rows.append_column("embedding", from_numpy(embeddings))
    with_norm = with_embedding.append_column(
        "norm", pa.array(np.linalg.norm(embeddings, axis=1))
    )
    return with_norm.drop_columns(["term_ids", "weights"])


def _embedded_schema(rows: DataFrame) -> StructType:
    return extend_schema(
        rows.drop("term_ids", "weights"), "embedding array<double>, norm double"
    )
