"""Arithmetic on dense vectors stored as ``array<double>``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    expr,
    forall,
    lit,
    size,
    sqrt,
    zip_with,
)


def vector_literal(values: Iterable[float]) -> Column:
    """Build a literal column from a short vector."""
    elements = ", ".join(f"double('{float(value)!r}')" for value in values)
    return expr(f"cast(array({elements}) as array<double>)")


def total(vector: Column) -> Column:
    """Sum the elements of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def multiply(left: Column, right: Column) -> Column:
    """Return the element-wise product of two vectors."""
    return zip_with(left, right, lambda a, b: a * b)


def divide(vector: Column, divisor: Column) -> Column:
    """Divide a vector by a scalar. The divisor stays outside the lambda, so it is evaluated only once."""
    return zip_with(vector, array_repeat(divisor, size(vector)), lambda a, b: a / b)


def is_finite(vector: Column) -> Column:
    """Check whether a vector is non-null and has no null, NaN or infinite elements."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))
