"""Helpers for storing intermediate results and broadcasting within size limits."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, NamedTuple, TypeVar

from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from textlens.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.textlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20

# An executor holds one copy of a broadcast table, but each of its Python workers holds its own.
_PYTHON_WORKER_FRACTION = 1 / 4

Shared = TypeVar("Shared")

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, used as a proxy for data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        if not (current_dir or "").startswith(
            filesystem.qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="textlens-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder in shared storage that is deleted when the application exits."""
    return filesystem.make_transient_folder(spark, get_shared_folder(spark), prefix)


def make_temporary_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage, scoped to the current :func:`short_lived` block or the application."""
    return f"{_step_folder.get() or make_scratch_folder(spark, 'table')}/{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame, *, lasting: bool = False) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss.

    :param lasting: retain the result after the enclosing :func:`short_lived` block exits.
    """
    if _step_folder.get() and not lasting:
        return materialize(frame)
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Store ``frame`` like :func:`checkpoint`, but as compressed Parquet to allow column pruning."""
    spark = frame.sparkSession
    path = make_temporary_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's checkpointed and materialized data on exit, so repeated steps do not accumulate files."""
    with filesystem.working_folder(spark, get_shared_folder(spark), "step") as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block, preserving its partitioning."""
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that small Spark jobs share the cores, and return their results.

    Each step inherits the caller's job group and :func:`short_lived` scope. All steps finish before an error is raised.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has too few splits. Large scans are unchanged."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() * 2 <= parallelism
        else scan
    )


class FrameSize(NamedTuple):
    rows: int
    bytes: int


def measure_size(frame: DataFrame) -> FrameSize:
    """Return the row count of ``frame`` and its estimated uncompressed size in bytes."""
    row_bytes = _width(struct("*"), frame.schema)
    row_count, total_bytes = frame.agg(count("*"), F.sum(row_bytes)).first()
    return FrameSize(row_count, total_bytes or 0)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table broadcast to executors."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_worker_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of an array or dictionary broadcast to Python workers."""
    return int(get_broadcast_limit(spark) * _PYTHON_WORKER_FRACTION)


def broadcast_object(spark: SparkSession, value: Shared) -> Callable[[], Shared]:
    """Broadcast an object known to be small enough, and return a getter for use inside tasks.

    A plain broadcast pickles classes by reference, which fails on executors without this package installed.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> Shared:
        payload = broadcast.value
        if "value" not in payload:
            payload["value"] = cloudpickle.loads(payload.pop("pickled"))
        return payload["value"]

    return get_value


def broadcast_if_small(frame: DataFrame, max_bytes: float = math.inf) -> DataFrame:
    """Add a broadcast hint to ``frame`` if it fits within the broadcast limit.

    Scans ``frame`` to measure its size, unless the caller's guaranteed upper bound ``max_bytes`` is within
    the limit. Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    limit = get_broadcast_limit(frame.sparkSession)
    return (
        F.broadcast(frame)
        if max_bytes <= limit or measure_size(frame).bytes <= limit
        else enable_skew_join(frame)
    )


def enable_skew_join(frame: DataFrame) -> DataFrame:
    """Allow adaptive query execution to split skewed partitions in a join with ``frame``.

    The optimization requires both sides to come directly from a shuffle. An input already grouped by the
    join key would skip its shuffle, so ``coalesce`` is used to discard its known output partitioning.
    """
    return frame.coalesce(max(2, get_shuffle_partitions(frame.sparkSession)))


def _width(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_width(column[field.name], field.dataType) for field in data_type),
            lit(8).cast("long"),
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + coalesce(octet_length(column), lit(0))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 16 + 8 * coalesce(array_size(column), lit(0))
    if isinstance(data_type, (ArrayType, MapType)):
        return _width(to_json(column), StringType())
    return lit(8)
