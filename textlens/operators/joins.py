"""Skew-resistant equi-joins.

A side whose measured size is small enough is broadcast. Otherwise, keys are counted on both sides and each hot
key is salted over a grid of cells (fragment and replicate; Afrati et al., "SharesSkew", 2018). Each left row is
assigned to one grid row and each right row to one grid column, so every pair is joined in exactly one cell. Only
rows with hot keys are replicated. Unlike adaptive query execution, this also splits keys with few input rows but
many output rows, and works regardless of the operators before or after the join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from textlens.runtime import (
    get_broadcast_limit,
    cached,
    materialize,
    measure_size,
    get_shuffle_partitions,
)

# Cells are hash-partitioned, so the load is balanced only if each task receives several.
_CELLS_PER_TASK = 4
# Input plus output rows per cell below which splitting has no benefit.
_MIN_CELL_WORK = 1_000

_FILTER_JOIN_TYPES = ("semi", "anti")
_JOIN_TYPES = ("inner", "left", "right", "full", *_FILTER_JOIN_TYPES)
# Join types that preserve unmatched left and right rows, respectively.
_KEEPS_LEFT = ("left", "full", "anti")
_KEEPS_RIGHT = ("right", "full")

_ROW, _COLUMN = "_grid_row", "_grid_column"


def lookup_join(
    df: DataFrame,
    side: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    max_bytes: float = math.inf,
    costly: bool = False,
) -> DataFrame:
    """Run ``df.join(side, on, how)``, broadcasting ``side`` if possible and otherwise using :func:`salted_join`.

    :param max_bytes: a guaranteed upper bound on the size of ``side``, which can avoid having to measure it.
    :param costly: materialize ``df`` before a salted join, so that counting its keys does not compute it twice.
    """
    broadcast_limit = get_broadcast_limit(df.sparkSession)
    if how not in _KEEPS_RIGHT and (
        max_bytes <= broadcast_limit or measure_size(side).bytes <= broadcast_limit
    ):
        return df.join(broadcast(side), _join_key_names(on), how)
    return salted_join(
        materialize(df) if costly and not df.isStreaming else df, side, on, how
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``left.join(right, on, how)`` as a shuffle join, salting keys that are skewed on either side.

    ``how`` is ``inner``, ``left``, ``right``, ``full``, ``semi`` or ``anti``. Counting keys takes an extra scan
    of both sides' key columns. Null keys never match, and are salted like any other key if the join preserves
    their rows. A streaming ``left`` is joined without salting because its keys cannot be counted in advance.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"the kind of join must be one of {_JOIN_TYPES}")
    keys = _join_key_names(on)
    if how in _FILTER_JOIN_TYPES:
        right = right.select(keys).distinct()
    if left.isStreaming:
        return left.join(right, keys, how)
    left = left if how in _KEEPS_LEFT else left.filter(_all_keys_not_null(keys))
    right = right if how in _KEEPS_RIGHT else right.filter(_all_keys_not_null(keys))
    key_hash = _key_hash(left, right, keys)
    grids = plan_grids(
        left, right, key_hash, may_copy_left=how not in _FILTER_JOIN_TYPES
    )
    if not len(grids):
        return left.join(right, keys, how)
    return _GridJoin(left, right, keys, how, key_hash, grids).rows()


class _GridJoin:
    """A fragment-and-replicate join over the salt grids from :func:`plan_grids`."""

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: list[str],
        how: str,
        key_hash: Column,
        grids: pa.Table,
    ):
        self._left = left
        self._right = right
        self._keys = keys
        self._how = how
        self._grids = grids
        # Safe to broadcast: there are fewer hot keys than cells, and the cell count depends on the partition count.
        self._heavy = broadcast(left.sparkSession.createDataFrame(grids))
        self._is_heavy = key_hash.eqNullSafe(col("_grid_key"))

    def rows(self) -> DataFrame:
        """Return the join result. Unmatched replicated rows are found separately, as no cell sees all candidates."""
        left = self._left
        right = self._right
        keys = self._keys
        how = self._how
        unmatched_dfs = []
        if how in _KEEPS_LEFT and self._has_copies(_COLUMN):
            unmatched_dfs.append(
                self._unmatched_copies(left, right, _COLUMN).join(
                    right.limit(0), keys, how
                )
            )
        if how in _KEEPS_RIGHT and self._has_copies(_ROW):
            unmatched_dfs.append(
                left.limit(0).join(self._unmatched_copies(right, left, _ROW), keys, how)
            )

        flags = "_left_is_copied", "_right_is_copied"
        left_df = self._dealt(left, _ROW, _COLUMN, flags[0])
        right_df = self._dealt(right, _COLUMN, _ROW, flags[1])
        joined_df = left_df.join(right_df, [*keys, _ROW, _COLUMN], how)
        if unmatched_dfs:
            joined_df = joined_df.filter(_all_keys_not_null(flags) | ~coalesce(*flags))
        return reduce(
            DataFrame.union, unmatched_dfs, joined_df.drop(_ROW, _COLUMN, *flags)
        )

    def _dealt(
        self, side: DataFrame, salt_col: str, replica_col: str, flag_col: str
    ) -> DataFrame:
        num_salts = col(f"{salt_col}s")
        replicas = coalesce(f"{replica_col}s", lit(1))
        salt = (
            when(num_salts > 1, pmod(_row_hash(side), num_salts))
            .otherwise(0)
            .cast("int")
            .alias(salt_col)
        )
        replica_id = explode(sequence(lit(0), replicas - 1)).alias(replica_col)
        df = side.join(self._heavy, self._is_heavy, "left").select(
            "*", salt, replica_id, (replicas > 1).alias(flag_col)
        )
        return df.drop(*self._heavy.columns)

    def _has_copies(self, replica_col: str) -> bool:
        return self._grids[f"{replica_col}s"].to_numpy().max() > 1

    def _unmatched_copies(
        self, side: DataFrame, other_side: DataFrame, replica_col: str
    ) -> DataFrame:
        """Return the replicated rows of ``side`` with no match. The anti join needs only a few distinct keys."""
        grids = self._heavy.filter(col(f"{replica_col}s") > 1)
        hot_df, other_hot_df = (
            df.join(grids, self._is_heavy, "semi") for df in (side, other_side)
        )
        return lookup_join(
            hot_df,
            materialize(other_hot_df.select(self._keys).distinct()),
            self._keys,
            "anti",
        )


def plan_grids(
    left: DataFrame, right: DataFrame, key_hash: Column, may_copy_left: bool
) -> pa.Table:
    """Return ``_grid_key, _grid_rows, _grid_columns`` for each key whose work exceeds the per-cell target.

    A key's work is its input rows on both sides plus its matched pairs (none for a null key). Grid dimensions are
    proportional to the two row counts to minimize replication. If ``may_copy_left`` is false, grids have one column.
    """
    total_cells = _CELLS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    key = key_hash.alias("key")
    all_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    n_left = count_if("is_left").cast("double")
    n_right = count_if(~col("is_left")).cast("double")
    n_pairs = when(col("key").isNotNull(), n_left * n_right).otherwise(0)
    aggs = [
        n_left.alias("lefts"),
        n_right.alias("rights"),
        (n_left + n_right + n_pairs).alias("work"),
    ]
    with cached(all_keys.groupBy("key").agg(*aggs)) as key_stats:
        work_per_cell = max(
            (key_stats.agg(F.sum("work")).first()[0] or 0) / total_cells, _MIN_CELL_WORK
        )
        hot_keys = key_stats.filter(col("work") > work_per_cell).toArrow()

    n_left, n_right, work = (
        np.maximum(hot_keys[name].to_numpy(), 1) for name in ("lefts", "rights", "work")
    )
    n_cells = np.ceil(work / work_per_cell)
    grid_rows = (
        np.clip(np.rint(np.sqrt(n_cells * n_left / n_right)), 1, n_cells)
        if may_copy_left
        else n_cells
    )
    shape = {
        "_grid_rows": np.minimum(grid_rows, n_left),
        "_grid_columns": np.ceil(n_cells / grid_rows),
    }
    return pa.table(
        {"_grid_key": hot_keys["key"]}
        | {name: sizes.astype(np.int32) for name, sizes in shape.items()}
    )


def _join_key_names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _all_keys_not_null(names: Sequence[str]) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in names))


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting to the join's common types, as hashes depend on type. Colliding keys share a grid."""
    schema = left.select(*keys).union(right.select(*keys)).schema
    return when(
        _all_keys_not_null(keys),
        xxhash64(*(col(name).cast(schema[name].dataType) for name in keys)),
    )


def _row_hash(side: DataFrame) -> Column:
    """Hash each row's values and partition ID, so task retries assign the same salts regardless of row order."""
    hashable_cols = [
        side[f"`{name}`"]
        for name, dtype in side.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(spark_partition_id(), *hashable_cols)
