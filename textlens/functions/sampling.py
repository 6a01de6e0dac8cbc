"""Deterministic hash-based sampling that depends only on a row's key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring, when

SAMPLE_HASH_RANGE = 1 << 32
TRAIN_FRACTION = 0.7


def sample_hash(key: Column, seed: int = 0) -> Column:
    """Hash a key to a uniform integer in ``[0, 2**32)``: the first eight hex digits of the MD5 of ``<seed>:<key>``."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def side(hash_value: Column, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Assign a split: ``'train'`` for the lowest ``train_fraction`` of the hash range, otherwise ``'test'``."""
    return when(hash_value / SAMPLE_HASH_RANGE < train_fraction, "train").otherwise(
        "test"
    )
