"""Tiled pairwise comparison within posting lists of any length.

Each list is split into blocks, and a tile is a pair of blocks. A task holds only a few tiles at a time, and
a tile's pairs are generated as arrays within that task, never as rows. Members are active or passive.
Passive members are not compared with each other, so a long list with few active members takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from textlens.llm.batches import map_batches, positions_within_groups, split_by_size
from textlens.runtime import enable_skew_join

# A member's side in a tile. Left members pair with right members; those on both sides also pair with each other.
_LEFT, _BOTH, _RIGHT = 0, 1, 2
_MAX_TILE_LOAD = 1 << 20
_MIN_PASSIVE_LOAD = _MAX_TILE_LOAD // 16
_PAIR_BATCH_SIZE = 1 << 15
_ROW_BYTES = 256


def deal_into_tiles(postings: DataFrame, member: str) -> DataFrame:
    """Replicate each posting to the tiles that need it, adding ``tile`` and ``side`` columns.

    A posting has its list's ``key``, a ``member`` id, an ``active`` flag, and a ``load``: the fraction
    of a block that it occupies. Any two members of a list are paired in exactly one tile, unless both are
    passive. Lists with no such pair are dropped.

    A small active set is cheap to replicate, so its list's passive blocks are sized to roughly match it.
    This spreads a long list over many tasks, while the replicated load stays within the list's passive load.
    """
    # Integer sums are order-independent, so a retried task splits a list into the same blocks.
    active = col("active")
    load = ceil(col("load") * _MAX_TILE_LOAD)
    active_load = F.sum(when(active, load))
    passive_load = F.sum(when(~active, load))
    passive_block_size = greatest(
        least(active_load, lit(_MAX_TILE_LOAD)), lit(_MIN_PASSIVE_LOAD)
    )
    block_counts = (
        postings.groupBy("key")
        .agg(
            count("*").alias("members"),
            ceil(active_load / _MAX_TILE_LOAD).alias("active_blocks"),
            coalesce(ceil(passive_load / passive_block_size), lit(1)).alias(
                "passive_blocks"
            ),
        )
        .filter((col("members") > 1) & col("active_blocks").isNotNull())
    )
    # Active blocks are numbered up from 0 and passive blocks down. Passive block 0 is included in the diagonal
    # tiles, where an active block is paired with itself, so that a short list needs only one tile.
    member_hash = xxhash64(member)
    last_active_block = col("active_blocks") - 1
    block = when(active, pmod(member_hash, "active_blocks")).otherwise(
        -pmod(member_hash, "passive_blocks")
    )
    other_blocks = sequence(
        when(active, 1 - col("passive_blocks")).otherwise(0), last_active_block
    )
    other_block = col("other")
    side = (
        when(~active | other_block.between(0, block - 1), _RIGHT)
        .when(other_block == block, _BOTH)
        .otherwise(_LEFT)
    )
    tile = (
        when(side != _RIGHT, xxhash64("key", block, other_block))
        .when(block == 0, xxhash64("key", other_block, other_block))
        .otherwise(xxhash64("key", other_block, block))
    )
    replicated_df = postings.join(enable_skew_join(block_counts), "key").withColumn(
        "other", explode(other_blocks)
    )
    return replicated_df.select(
        *postings.drop("active", "load").columns, tile.alias("tile"), side.alias("side")
    )


def map_tiles(
    members: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, with each tile sorted by ``side``."""
    sorted_df = members.repartition("tile").sortWithinPartitions("tile", "side")
    return map_batches(
        sorted_df, lambda batches: map(func, _rebatch_by_tile(batches)), schema
    )


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare in a batch of complete tiles, about ``_PAIR_BATCH_SIZE`` at a time."""
    boundaries = _tile_boundaries(tiles)
    side = tiles["side"].to_numpy()
    tile_sizes = np.diff(boundaries)
    first_right = boundaries[:-1] + np.add.reduceat(
        side == _LEFT, boundaries[:-1], dtype=np.int64
    )
    right_starts = np.maximum(
        np.arange(len(tiles)) + 1, np.repeat(first_right, tile_sizes)
    )
    pair_counts = np.where(
        side == _RIGHT, 0, np.repeat(boundaries[1:], tile_sizes) - right_starts
    )
    for start, stop in split_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(start, stop), pair_counts[start:stop])
        yield left, right_starts[left] + positions_within_groups(
            pair_counts[start:stop]
        )


def _tile_boundaries(batch: pa.RecordBatch) -> np.ndarray:
    tile = batch["tile"].to_numpy()
    return np.concatenate(([0], np.flatnonzero(tile[1:] != tile[:-1]) + 1, [len(tile)]))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        boundaries = _tile_boundaries(batch)
        string_lengths = (
            pc.binary_length(column).to_numpy()
            for column in batch.columns
            if pa.types.is_string(column.type)
        )
        tile_bytes = np.add.reduceat(
            sum(string_lengths, np.full(len(batch), _ROW_BYTES)), boundaries[:-1]
        )
        for start, stop in split_by_size(tile_bytes[:-1]):
            yield batch[boundaries[start] : boundaries[stop]]
        pending = [batch[boundaries[-2] :]]
    yield from pending
