"""Range partitioning with explicit bounds, so a row can be replicated to every range that needs it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, lit, when

from textlens.functions.binding import let
from textlens.llm.columns import array_literal
from textlens.runtime import get_shuffle_partitions

# Ranges are hash-partitioned, so each partition needs several of them to avoid skew.
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 4
_MAX_RANGES = 1 << 17


def sample_range_bounds(keys: DataFrame) -> list:
    """Return ascending bounds that split the single column of ``keys`` into ranges of roughly equal size.

    The bounds come from a sample of limited size. Sampling affects only partitioning, never results.
    """
    num_ranges = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(keys.sparkSession), _MAX_RANGES
    )
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(keys.count(), 1))
    sample = sorted(
        key for (key,) in keys.sample(fraction, seed=0).collect() if key is not None
    )
    return sorted(set(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def range_index(key: Column, bounds: Sequence[int] | Sequence[str]) -> Column:
    """Return the number of ``bounds`` less than or equal to ``key``, using binary search."""
    if not bounds:
        return lit(0)
    bounds_array = array_literal(bounds)
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(bounds_array, index + step - 1) <= value, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return let(key, binary_search)
