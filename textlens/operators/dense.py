"""Dense vector columns: normalisation, aggregation, and conversion between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from textlens.functions import vectors


def normalize_rows(df: DataFrame, column: str) -> DataFrame:
    """Replace a vector column with its ``norm`` and its ``unit`` vector, never returning NaN.

    ``unit`` is null if the norm is 0. Both are null if the vector is null or has a null or non-finite element.
    """
    vector = col(column).cast("array<double>")
    return (
        df.withColumn("norm", when(vectors.is_finite(vector), vectors.norm(vector)))
        .withColumn("unit", when(col("norm") > 0, vectors.divide(vector, col("norm"))))
        .drop(column)
    )


def sum_vectors(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Sum a vector column element-wise per group, with partial aggregation before the shuffle."""
    elements = df.select(*group_cols, posexplode(column).alias("_axis", "_entry"))
    sums = elements.groupBy(*group_cols, "_axis").agg(F.sum("_entry").alias("_entry"))
    return sums.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("_axis", "_entry")))["_entry"].alias(column)
    )


def mean_vectors(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute the element-wise mean of a vector column per group."""
    vector = col(column)
    sums_with_count = sum_vectors(
        df.withColumn(column, array_prepend(vector, 1.0)), group_cols, column
    )
    return sums_with_count.withColumn(
        column, vectors.divide(F.slice(vector, 2, size(vector)), vector[0])
    )


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def from_numpy(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    num_rows, dimension = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dimension, matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialise the rows of a matrix to a binary column, which Spark transfers far faster than numeric arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Deserialise a binary column produced by :func:`pack_rows` into a matrix."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` extended with ``columns_ddl``, for an Arrow function that appends those columns."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
