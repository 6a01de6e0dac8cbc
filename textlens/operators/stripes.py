"""Multiplication of a sparse matrix ``A`` with a dense DataFrame that has one row per document.

Each stripe of documents is packed into one row. Multiplying by ``A.T`` produces a partial sum per stripe and
term, and these are aggregated in *buckets* of terms. Most terms in a large vocabulary occur in only one
stripe, so their partial sums are already final and need no shuffle.

Dense DataFrames use :data:`ROW_SCHEMA`: a document's stripe, its index within the stripe, and its packed entries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from textlens.operators.dense import from_numpy, pack_rows, unpack_rows
from textlens.operators.sparse import CsrBlock, StripedMatrix
from textlens.runtime import cached, checkpoint, get_shuffle_partitions

ROW_SCHEMA = "stripe bigint, place int, entries binary"

# Maximum number of terms aggregated by one task.
BUCKET_TERMS = 65_536

_ARRAY_DTYPES = {
    "lengths": np.int32,
    "columns": np.int32,
    "values": np.float64,
    "term_ids": np.int32,
}


class Stripe(NamedTuple):
    """A row block whose columns index into ``term_ids``. The first ``shared`` terms also occur in other stripes."""

    number: int
    block: CsrBlock
    term_ids: np.ndarray
    shared: int

    @classmethod
    def of(cls, row: pa.Table) -> Stripe:
        *csr_arrays, term_ids = (
            np.frombuffer(row[name][0].as_buffer(), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        )
        return cls(
            row["_stripe"][0].as_py(),
            CsrBlock(*csr_arrays),
            term_ids,
            row["shared"][0].as_py(),
        )

    def shares(self, dense: np.ndarray) -> np.ndarray:
        return self.block.transposed(len(self.term_ids)).times(dense)

    def table(self, dense: np.ndarray) -> pa.Table:
        row_indices = np.arange(len(dense), dtype=np.int32)
        return pa.table(
            {
                "stripe": np.full(len(dense), self.number),
                "place": row_indices,
                "entries": pack_rows(dense),
            }
        )


class PackedStripes:
    """A :class:`~textlens.operators.sparse.StripedMatrix` packed into one row per stripe."""

    def __init__(self, packed: DataFrame, width: int, buckets: int):
        self._packed = packed
        self._width = width
        self._buckets = buckets

    @classmethod
    @contextmanager
    def held(cls, matrix: StripedMatrix) -> Iterator[PackedStripes]:
        """Yield packed stripes, cached until the context exits and checkpointed to keep row indices stable."""
        buckets = max(matrix.stripes, math.ceil(matrix.width / BUCKET_TERMS))

        def pack_stripe(rows: pa.Table, local_terms: pa.Table) -> pa.Table:
            block = CsrBlock.of(pa.concat_batches(rows.to_batches()))
            term_ids, columns = np.unique(block.columns, return_inverse=True)
            is_local = np.isin(term_ids, local_terms["term_id"].to_numpy())
            order = np.lexsort((term_ids % buckets, is_local))
            arrays = (
                block.lengths,
                np.argsort(order)[columns],
                block.values,
                term_ids[order],
            )
            packed = {
                name: [array.astype(dtype).tobytes()]
                for (name, dtype), array in zip(_ARRAY_DTYPES.items(), arrays)
            }
            return pa.table(
                {
                    "_stripe": rows["_stripe"][:1],
                    "shared": [np.count_nonzero(~is_local)],
                }
                | packed
            )

        schema = ", ".join(
            [
                "_stripe bigint, shared bigint",
                *(f"`{name}` binary" for name in _ARRAY_DTYPES),
            ]
        )
        checkpointed = checkpoint(
            matrix.beside_own_terms().applyInArrow(pack_stripe, schema), lasting=True
        )
        with cached(
            checkpointed.repartition(get_shuffle_partitions(matrix.spark), "_stripe")
        ) as packed:
            packed.count()
            yield cls(packed, matrix.width, buckets)

    def dense(self, func: Callable[[Stripe], np.ndarray]) -> DataFrame:
        """Build a dense DataFrame from the rows that ``func`` returns for each stripe."""

        def build_rows(packed: pa.Table) -> pa.Table:
            stripe = Stripe.of(packed)
            return stripe.table(func(stripe))

        return self._packed.groupBy("_stripe").applyInArrow(build_rows, ROW_SCHEMA)

    def with_images(
        self, dense: DataFrame, columns: slice, dense_slice: DataFrame
    ) -> DataFrame:
        """Append ``A @ A.T @ dense_slice`` as new columns of ``dense``. ``dense_slice`` must be ``dense[:, columns]``."""
        width = self._width
        buckets = self._buckets
        num_columns = columns.stop - columns.start

        def sum_shared_terms(partial_sums: pa.Table) -> pa.Table:
            _, sums, term_indices = _bucket_sums(
                partial_sums, width, buckets, num_columns
            )
            entries = pa.array(
                [sums[indices].tobytes() for indices in term_indices], pa.binary()
            )
            return pa.table(
                {
                    "stripe": partial_sums["stripe"],
                    "place": partial_sums["bucket"],
                    "entries": entries,
                }
            )

        def multiply(packed: pa.Table, sums_and_rows: pa.Table) -> pa.Table:
            stripe = Stripe.of(packed)
            sums_and_rows = sums_and_rows.sort_by("place")["entries"]
            rows = unpack_rows(sums_and_rows[buckets:])
            sums = stripe.shares(np.ascontiguousarray(rows[:, columns]))
            sums[: stripe.shared] = np.frombuffer(
                b"".join(sums_and_rows[:buckets].to_pylist())
            ).reshape(-1, num_columns)
            return stripe.table(np.hstack([rows, stripe.block.times(sums)]))

        shared_sums = (
            self._shares(dense_slice, only_shared=True)
            .groupBy("bucket")
            .applyInArrow(sum_shared_terms, ROW_SCHEMA)
        )
        # Negative "place" values sort the sums, in bucket order, before the document rows.
        sums_and_rows = dense.unionByName(
            shared_sums.withColumn("place", col("place") - buckets)
        )
        return (
            self._packed.groupBy("_stripe")
            .cogroup(sums_and_rows.groupBy("stripe"))
            .applyInArrow(multiply, ROW_SCHEMA)
        )

    def transposed_times(self, dense: DataFrame, num_columns: int) -> DataFrame:
        """Compute ``A.T @ dense``, returning one ``term_id, direction`` row per term with ``num_columns`` entries."""
        width, buckets = self._width, self._buckets

        def sum_bucket(partial_sums: pa.Table) -> pa.Table:
            term_ids, sums, _ = _bucket_sums(partial_sums, width, buckets, num_columns)
            return pa.table({"term_id": term_ids, "direction": from_numpy(sums)})

        by_bucket = self._shares(dense, only_shared=False).groupBy("bucket")
        return by_bucket.applyInArrow(
            sum_bucket, "term_id int, direction array<double>"
        )

    def _shares(self, dense: DataFrame, *, only_shared: bool) -> DataFrame:
        """Return the partial sums of ``A.T @ dense``, one row per ``stripe`` and ``bucket``."""
        buckets = self._buckets

        def compute_partial_sums(packed: pa.Table, rows: pa.Table) -> pa.Table:
            stripe = Stripe.of(packed)
            partial_sums = stripe.shares(unpack_rows(rows.sort_by("place")["entries"]))
            bucket_ids = (
                stripe.term_ids[: stripe.shared if only_shared else None] % buckets
            )
            indices_by_bucket = np.split(
                np.argsort(bucket_ids, kind="stable"),
                np.bincount(bucket_ids, minlength=buckets).cumsum()[:-1],
            )
            keys = {
                "stripe": np.full(buckets, stripe.number),
                "bucket": np.arange(buckets, dtype=np.int32),
            }
            arrays = {"term_ids": stripe.term_ids, "entries": partial_sums}
            return pa.table(
                keys
                | {
                    name: [array[indices].tobytes() for indices in indices_by_bucket]
                    for name, array in arrays.items()
                }
            )

        cogrouped = self._packed.groupBy("_stripe").cogroup(dense.groupBy("stripe"))
        return cogrouped.applyInArrow(
            compute_partial_sums,
            "stripe bigint, bucket int, term_ids binary, entries binary",
        )


def _bucket_sums(
    partial_sums: pa.Table, width: int, buckets: int, num_columns: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a bucket's term IDs, their sums, and the indices of the terms in each row of ``partial_sums``."""
    term_ids = np.arange(
        partial_sums["bucket"][0].as_py(), width, buckets, dtype=np.int32
    )
    sums = np.zeros((len(term_ids), num_columns))
    term_indices = [
        np.frombuffer(ids, np.int32) // buckets
        for ids in partial_sums["term_ids"].to_pylist()
    ]
    for indices, entries in zip(term_indices, partial_sums["entries"]):
        sums[indices] += np.frombuffer(entries.as_py()).reshape(-1, num_columns)
    return term_ids, sums, term_indices
