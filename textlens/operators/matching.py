"""Exact dot-product search between two tables of vectors.

``probes`` (the queries) have key columns and a ``vector``; ``items`` have an id, any other columns and a ``vector``.
Tasks multiply blocks of the two and emit only each probe's top items, so the cross join is never materialised.
Use unit vectors on both sides to search by cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from textlens.operators.dense import to_numpy
from textlens.operators.joins import lookup_join
from textlens.operators.ranking import SCORE_SCALE, TOP_N, by_score, top_n
from textlens.pieces import in_pieces, map_batches
from textlens.runtime import checkpoint, measure_size, get_worker_broadcast_limit

# Above this many probes, deduplicating their vectors is cheaper than scoring them all.
FEW_PROBES = 2_000

# Rows per side in each cogrouped tile when neither side is broadcast.
TILE_ROWS = 32_768

# Scores held in memory at a time within a task.
_SCORE_BATCH_SIZE = 1 << 19

# Column holding the number of probes that a deduplicated row represents.
COPIES = "_copies"

Scorer = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]

# Merges a task's per-batch results, given the row count of the broadcast side.
Merger = Callable[[Iterator[pa.Table], int], Iterator[pa.Table]]


@dataclass(frozen=True)
class Ranking:
    """Top-n selection per probe: the ``n`` highest scores at six decimals, with ties broken by ``item_id``."""

    item_id: str
    n: int = TOP_N
    higher_id_first: bool = True

    def tie_order(self) -> Column:
        return desc(self.item_id) if self.higher_id_first else asc(self.item_id)

    def tie_ranks(self, items: pa.Table) -> np.ndarray:
        """Return the rank of each item under :meth:`tie_order`."""
        return pc.rank(items[self.item_id], self._tie_direction).to_numpy()

    def best(self, scored_df: DataFrame, key: list[str]) -> DataFrame:
        """Return the top ``n`` scored rows for each probe, with their ``rank``."""
        return top_n(scored_df, key, [by_score("score"), self.tie_order()], self.n)

    def best_in_block(self, probes: pa.Table, items: pa.Table) -> Iterator[pa.Table]:
        """Yield each probe's top ``n`` items within one block. Runs on executors."""
        items = items.sort_by([(self.item_id, self._tie_direction)])
        matches = []
        for offset, scores in score_blocks(
            to_numpy(probes["vector"]), to_numpy(items["vector"])
        ):
            rows, columns = np.divmod(
                np.flatnonzero(_top_n_mask(scores, self.n)), scores.shape[1]
            )
            matches.append((rows + offset, columns, scores[rows, columns]))
        yield paired(probes, items, *map(np.concatenate, zip(*matches)))

    def best_so_far(
        self, blocks: Iterator[pa.Table], probes: int
    ) -> Iterator[pa.Table]:
        """Merge :meth:`best_in_block` results for the same probes, so a task emits one top-n list per probe."""
        best = next(blocks, None)
        for block in blocks:
            merged = pa.concat_tables([best, block])
            probe_ids = np.concatenate(
                [
                    np.arange(probes).repeat(len(table) // probes)
                    for table in (best, block)
                ]
            )
            keys = {
                "owner": probe_ids,
                "score": np.rint(merged["score"].to_numpy() * SCORE_SCALE),
                "id": merged[self.item_id],
            }
            order = [
                ("owner", "ascending"),
                ("score", "descending"),
                ("id", self._tie_direction),
            ]
            best = merged.take(
                pc.sort_indices(pa.table(keys), order)
                .to_numpy()
                .reshape(probes, -1)[:, : self.n]
                .ravel()
            )
        if best is not None:
            yield best

    @property
    def _tie_direction(self) -> str:
        return "descending" if self.higher_id_first else "ascending"


# Runs a top-n search over materialised probes and items.
Search = Callable[[DataFrame, DataFrame, Ranking], DataFrame]


def top_matches(
    probes: DataFrame,
    items: DataFrame,
    ranking: Ranking,
    bulk_search: Search | None = None,
) -> DataFrame:
    """Return each probe's top items: the non-vector columns of both sides, then ``score`` and ``rank``.

    A small probe set is broadcast and the items are scanned once, without being shuffled. A larger one is
    deduplicated by vector and passed to ``bulk_search``, which defaults to :func:`match_stored`.
    """
    probes = checkpoint(probes)
    search = bulk_search or match_stored
    size = measure_size(probes)
    if size.rows <= FEW_PROBES and size.bytes <= get_worker_broadcast_limit(
        probes.sparkSession
    ):
        return broadcast_top_matches(probes, items, ranking)
    return search_distinct_vectors(
        probes, lambda distinct_df: search(distinct_df, checkpoint(items), ranking)
    )


def broadcast_top_matches(
    probes: DataFrame, items: DataFrame, ranking: Ranking
) -> DataFrame:
    """Compute :func:`top_matches` for a probe set known to be small enough to broadcast."""
    return ranking.best(
        _scan_items(probes, items, ranking.best_in_block, ranking.best_so_far),
        probe_key(probes),
    )


def match_stored(probes: DataFrame, items: DataFrame, ranking: Ranking) -> DataFrame:
    """Compute :func:`top_matches` for two tables that are cheap to read twice.

    The smaller side is broadcast if its measured size allows. Otherwise both are partitioned into tiles.
    """
    scored_df = _score_all(
        probes, items, ranking.best_in_block, TILE_ROWS, ranking.best_so_far
    )
    return ranking.best(scored_df, probe_key(probes))


def score_rows(items: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the matrix product of two vector tables in long format: their non-vector columns and ``score``."""

    def score_all_pairs(
        probe_block: pa.Table, item_block: pa.Table
    ) -> Iterator[pa.Table]:
        # Each output row repeats the non-vector columns of both sides.
        row_bytes = sum(
            side.drop_columns("vector").nbytes // len(side)
            for side in (probe_block, item_block)
        )
        for offset, scores in score_blocks(
            to_numpy(probe_block["vector"]), to_numpy(item_block["vector"])
        ):
            for flat_indices in in_pieces(
                [pa.array(np.arange(scores.size))], added_per_row=row_bytes
            ):
                probe_idx, item_idx = np.divmod(
                    flat_indices.to_numpy(), scores.shape[1]
                )
                yield paired(
                    probe_block,
                    item_block,
                    probe_idx + offset,
                    item_idx,
                    scores[probe_idx, item_idx],
                )

    return _score_all(
        checkpoint(probes), items, score_all_pairs, math.isqrt(_SCORE_BATCH_SIZE)
    )


def exclude_self_matches(
    matches: DataFrame, probe_id_col: str, ranking: Ranking
) -> DataFrame:
    """Drop self-matches and rerank. ``matches`` must come from a search for ``ranking.n + 1`` items per probe."""
    filtered_df = matches.filter(col(probe_id_col) != col(ranking.item_id))
    return ranking.best(filtered_df.drop("rank"), [probe_id_col])


def search_distinct_vectors(
    probes: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``search`` on the distinct vectors, with their :data:`COPIES`, and join the results back to all probes."""
    probe_count = F.sum(COPIES) if COPIES in probes.columns else count("*")
    hashed_df = probes.withColumn("_vector_id", vector_fingerprint())
    distinct_df = checkpoint(
        hashed_df.groupBy("_vector_id").agg(
            probe_count.alias(COPIES), first("vector").alias("vector")
        )
    )
    results_df = checkpoint(search(distinct_df).drop(COPIES))
    return lookup_join(hashed_df.drop("vector"), results_df, "_vector_id").drop(
        "_vector_id"
    )


def vector_fingerprint() -> Column:
    """Return a 128-bit hash of the ``vector`` column."""
    return struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    )


def probe_key(probes: DataFrame) -> list[str]:
    """Return the probe key columns: all columns except ``vector``."""
    return [name for name in probes.columns if name != "vector"]


def score_in_tiles(
    probes: DataFrame, items: DataFrame, scorer: Scorer, hidden: Sequence[str] = ()
) -> DataFrame:
    """Score probes against the items of the same ``_cell``, in groups of bounded size.

    Both sides must also have ``_probe_tiles`` and ``_item_tiles``: the number of tiles that each side
    of the cell is hash-partitioned into. Every probe tile is cogrouped with every item tile.

    :param hidden: columns that the scorer reads but does not return.
    """
    layout_cols = ["_probe_tiles", "_item_tiles"]
    group_cols = ["_cell", "_probe_tile", "_item_tile"]

    def assign_tile(side: DataFrame, count_col: str) -> Column:
        return pmod(xxhash64(*side.drop("vector").columns), col(count_col)).cast("int")

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col).cast("int") - 1))

    def score_tile(probe_block: pa.Table, item_block: pa.Table) -> pa.Table:
        if not probe_block.num_rows or not item_block.num_rows:
            return pa.table({})
        return pa.concat_tables(
            scorer(
                probe_block.drop_columns(group_cols),
                item_block.drop_columns(group_cols),
            )
        )

    schema = _scored_schema(
        probes.drop("_cell", *layout_cols, *hidden),
        items.drop("_cell", *layout_cols, *hidden),
    )
    left = probes.withColumn("_probe_tile", assign_tile(probes, "_probe_tiles"))
    left = left.withColumn("_item_tile", explode_tiles("_item_tiles")).drop(
        *layout_cols
    )
    right = items.withColumn("_item_tile", assign_tile(items, "_item_tiles"))
    right = right.withColumn("_probe_tile", explode_tiles("_probe_tiles")).drop(
        *layout_cols
    )
    return (
        left.groupBy(*group_cols)
        .cogroup(right.groupBy(*group_cols))
        .applyInArrow(score_tile, schema)
    )


def _score_all(
    probes: DataFrame,
    items: DataFrame,
    scorer: Scorer,
    tile_rows: int,
    merge: Merger | None = None,
) -> DataFrame:
    probe_size = measure_size(probes)
    item_size = measure_size(items)
    limit = get_worker_broadcast_limit(probes.sparkSession)
    # If either side can be broadcast, prefer scanning the probes: each top-n list is emitted once, not once per task.
    if item_size.bytes <= limit and (
        item_size.rows <= 2 * probe_size.rows or probe_size.bytes > limit
    ):
        return _scan(probes, items, scorer, _scored_schema(probes, items))
    if probe_size.bytes <= limit:
        return _scan_items(probes, items, scorer, merge)
    layout = {
        "_cell": lit(0),
        "_probe_tiles": lit(math.ceil(probe_size.rows / tile_rows)),
        "_item_tiles": lit(math.ceil(item_size.rows / tile_rows)),
    }
    return score_in_tiles(probes.withColumns(layout), items.withColumns(layout), scorer)


def _scan_items(
    probes: DataFrame, items: DataFrame, scorer: Scorer, merge: Merger | None
) -> DataFrame:
    return _scan(
        items,
        probes,
        lambda block, all_probes: scorer(all_probes, block),
        _scored_schema(probes, items),
        merge,
    )


def _scan(
    large_df: DataFrame,
    small_df: DataFrame,
    score: Scorer,
    schema: StructType,
    merge: Merger | None = None,
) -> DataFrame:
    """Score each batch of ``large_df`` against a broadcast of ``small_df``, whose size the caller must check."""
    broadcast = large_df.sparkSession.sparkContext.broadcast(
        small_df.toArrow().combine_chunks()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small_table = broadcast.value
        non_empty = (
            pa.table(batch)
            for batch in in_pieces(batches)
            if batch.num_rows and small_table.num_rows
        )
        blocks = (scored for block in non_empty for scored in score(block, small_table))
        for scored in merge(blocks, small_table.num_rows) if merge else blocks:
            yield from scored.to_batches()

    return map_batches(large_df, score_batches, schema)


def _scored_schema(probes: DataFrame, items: DataFrame) -> StructType:
    return StructType(
        [*probes.drop("vector").schema, *items.drop("vector").schema]
    ).add("score", "double")


def score_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute ``left @ right.T`` in blocks of ``left`` rows, yielding each block's row offset and scores."""
    block_rows = max(32, _SCORE_BATCH_SIZE // len(right))
    for offset in range(0, len(left), block_rows):
        yield offset, left[offset : offset + block_rows] @ right.T


def _top_n_mask(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the ``n`` highest rounded scores per row, breaking ties by lowest column index."""
    if scores.shape[1] <= n:
        return np.ones(scores.shape, dtype=bool)
    rounded = scores * SCORE_SCALE
    np.rint(rounded, out=rounded)
    threshold = np.partition(rounded, -n, axis=1)[:, -n, None]
    mask = rounded >= threshold
    for row in np.flatnonzero(np.count_nonzero(mask, axis=1) > n):
        excess_ties = np.count_nonzero(mask[row]) - n
        mask[row, np.flatnonzero(rounded[row] == threshold[row])[-excess_ties:]] = False
    return mask


def paired(
    probes: pa.Table,
    items: pa.Table,
    probe_at: np.ndarray,
    item_at: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    """Build probe-item pairs from row indices, with the non-vector columns of both sides and ``score``."""
    left, right = (
        side.select([name for name in side.column_names if name != "vector"]).take(
            indices
        )
        for side, indices in ((probes, probe_at), (items, item_at))
    )
    return pa.table(
        [*left.columns, *right.columns, scores],
        [*left.column_names, *right.column_names, "score"],
    )
