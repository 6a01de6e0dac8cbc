"""Folder operations and small-file I/O for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically write a small text file, failing if it already exists."""
    fs, target_path = _resolve_path(spark, f"{folder}/{name}")
    _, temp_path = _resolve_path(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{folder}/{name} was written by another job")


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def _make_folder(spark: SparkSession, parent: str, prefix: str):
    name = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, f"{parent}/{name}")
    fs.mkdirs(hadoop_path)
    return name, fs, hadoop_path


def make_transient_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    name, fs, hadoop_path = _make_folder(spark, parent, prefix)
    fs.deleteOnExit(hadoop_path)
    return f"{parent}/{name}"


@contextmanager
def working_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent``, yield its path, and delete it when the block exits."""
    name, fs, hadoop_path = _make_folder(spark, parent, prefix)
    try:
        yield f"{parent}/{name}"
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def draft_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent``, yield its name, and delete it if the block raises."""
    name, fs, hadoop_path = _make_folder(spark, parent, prefix)
    try:
        yield name
    except BaseException:
        fs.delete(hadoop_path, True)
        raise
