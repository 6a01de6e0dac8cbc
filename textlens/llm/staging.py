"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from textlens.runtime import make_scratch_folder, get_shared_folder
from textlens.sources import filesystem

Stage = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    # A materialized table is never recomputed, so its shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a scratch table that lasts for the lifetime of the application, and read it back."""
    return _write_and_read(
        frame, f"{make_scratch_folder(frame.sparkSession, purpose)}/table"
    )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with filesystem.working_folder(spark, get_shared_folder(spark), purpose) as folder:
        yield lambda frame: _write_and_read(frame, f"{folder}/{next(table_ids)}")


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    unset_keys = [key for key in _WRITE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _WRITE_CONF[key])
    try:
        frame.write.parquet(path)
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    return spark.read.schema(frame.schema).parquet(path)
