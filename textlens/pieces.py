"""Utilities that keep Python worker memory usage low and stable.

Spark puts thousands of rows in a batch regardless of row size, and array operations need several times the batch
size in memory. Workers also outlive their tasks, and their allocators retain peak memory unless it is released.
In addition, each Python operator in a task gets its own worker, and all of these stay alive afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PIECE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(
    df: DataFrame, transform: BatchTransform, schema: StructType
) -> DataFrame:
    """Apply ``mapInArrow``, fusing directly chained transforms so that they share one Python worker."""
    source, upstream_transform = (
        (df, iter) if df.is_cached else vars(df).get("_mapped_from", (df, iter))
    )

    def apply_transforms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return transform(upstream_transform(batches))

    mapped = source.mapInArrow(apply_transforms, schema)
    mapped._mapped_from = source, apply_transforms
    return mapped


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about :data:`PIECE_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    # Spark closes a batch only after it exceeds the limit, so leave headroom to stay within PIECE_BYTES.
    spark.conf.set(_BATCH_BYTES_SETTING, PIECE_BYTES * 3 // 4)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


def in_pieces(batches: Iterable[Batch], added_per_row: int = 0) -> Iterator[Batch]:
    """Yield a task's rows in order, in chunks of at most :data:`PIECE_BYTES` or a single oversized row.

    :param added_per_row: extra bytes that processing allocates per row, counted towards the limit.
    """
    bytes_since_release = 0
    for batch in batches:
        yield from _split_batch(batch, added_per_row)
        bytes_since_release += batch.nbytes + len(batch) * added_per_row
        del batch
        # First access to newly allocated memory is slow, so reuse it for a few small batches before releasing it.
        if bytes_since_release > 4 * PIECE_BYTES:
            release_memory()
            bytes_since_release = 0
    release_memory()


def release_memory() -> None:
    """Return unused memory to the OS from Arrow's pool and from the C allocator, which NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _split_batch(batch: Batch, added_per_row: int) -> Iterator[Batch]:
    if len(batch) < 2 or batch.nbytes + len(batch) * added_per_row <= PIECE_BYTES:
        yield batch
    else:
        yield from _split_batch(batch[: len(batch) // 2], added_per_row)
        yield from _split_batch(batch[len(batch) // 2 :], added_per_row)
