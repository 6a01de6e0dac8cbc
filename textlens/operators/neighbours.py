"""A persistent vector index for dot-product search when brute-force scoring is too expensive.

Items are clustered into :mod:`~textlens.operators.cells`, and neighbouring cells share a *shard* (``_shelf``), which
is one partition of the stored table. A search reads only the shards that its probes are routed to.

- An **exact** search scores each probe on its most promising shard, then only on shards with a cell whose
  :mod:`~textlens.operators.pruning` bound reaches the probe's n-th best score. That may be most shards, so both
  sides are joined as bundles (:mod:`~textlens.operators.parcels`) to avoid replicating vectors for each shard.
- An **approximate** search ranks the items of a probe's most promising cells by their product-quantised codes,
  which are 1/32 of the vector size, and rescores a shortlist on the full vectors. The number of cells and the
  shortlist length are tuned once, on representative probes, at build time. If there are so many probes that
  their shortlists would read every vector anyway, all items in those cells are scored exactly in a single pass.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from textlens.operators import matching, shelving
from textlens.operators.cells import group_indices_by_value
from textlens.operators.dense import extend_schema, to_numpy
from textlens.operators.joins import lookup_join
from textlens.operators.matching import Ranking, Scorer, paired, score_blocks
from textlens.operators.parcels import pack_bundles, join_bundles, unpack
from textlens.operators.pruning import TopNBuffer, search_blocks
from textlens.operators.shelving import CellDirectory
from textlens.pieces import in_pieces
from textlens.runtime import checkpoint, broadcast_object, make_temporary_path
from textlens.sources.index_folder import IndexFolder, isin_pushdown

log = logging.getLogger(__name__)

SHARD_ROWS = 8_192
RECALL = 0.97

# With fewer probes or fewer items than this, scoring all pairs is cheaper than building an index.
INDEX_FROM = 32_768

_MIN_PROBES_PER_TILE = 256
_PAIR_BATCH_SIZE = 8_192
_PARCEL_ROWS = 16_384

# Returns a mask of the cells to search for each probe in a batch.
_CellSelector = Callable[[CellDirectory, pa.RecordBatch], np.ndarray]


def exact_matches(probes: DataFrame, items: DataFrame, ranking: Ranking) -> DataFrame:
    """Compute :func:`~textlens.operators.matching.top_matches`, using a temporary index if both sides are large."""

    def search(
        distinct_df: DataFrame, items_df: DataFrame, ranking: Ranking
    ) -> DataFrame:
        if distinct_df.count() < INDEX_FROM or items_df.count() < INDEX_FROM:
            return matching.match_stored(distinct_df, items_df, ranking)
        return VectorIndex.build(
            items_df, ranking, make_temporary_path(items_df.sparkSession)
        ).exact_distinct(distinct_df, ranking)

    return matching.top_matches(probes, items, ranking, search)


def approximate_matches(
    probes: DataFrame, items: DataFrame, ranking: Ranking, recall: float = RECALL
) -> DataFrame:
    """Run :meth:`VectorIndex.approximate` on a temporary index tuned to the given probes."""
    probes = checkpoint(probes)
    return VectorIndex.build(
        items, ranking, make_temporary_path(items.sparkSession), probes, recall
    ).approximate(probes)


class VectorIndex:
    """The vector index at ``path``. Search results have the schema of :func:`~textlens.operators.matching.top_matches`.

    :ivar ranking: the tie-break order and the maximum number of results per probe.
    :ivar settings: index settings, including the tuned ``visits`` and ``shortlist`` and their measured ``recall``.
    :ivar pairs_scored: an accumulator counting the pairs scored across all searches.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = IndexFolder.open(spark, path)
        self.settings = folder.settings
        self.ranking = Ranking(**folder.settings["ranking"])
        self.pairs_scored = spark.sparkContext.accumulator(0)
        self._items = folder.read("items")
        self._own_columns = folder.settings["columns"]
        self._atlas = CellDirectory.read(folder)
        self._shared = broadcast_object(spark, self._atlas)

    @classmethod
    def build(
        cls,
        items: DataFrame,
        ranking: Ranking,
        path: str,
        tuning_probes: DataFrame | None = None,
        recall: float = RECALL,
        shelf_rows: int = SHARD_ROWS,
    ) -> VectorIndex:
        """Index all ``items`` in a new folder. Centroids and codebooks are fitted on samples of bounded size.

        :param tuning_probes: representative query vectors; without them, only exact search is supported.
        :param recall: the target fraction of their true top items that an approximate search should return.
        """
        with IndexFolder.create(items.sparkSession, path) as folder:
            stored_df, directory = shelving.write_shelves(
                folder, items, ranking, shelf_rows
            )
            if tuning_probes is not None:
                folder.settings |= shelving.tune(
                    stored_df, directory, tuning_probes, ranking, recall
                )
        return cls(items.sparkSession, path)

    @property
    def is_tuned(self) -> bool:
        """Whether the index supports approximate search."""
        return "visits" in self.settings

    def exact(self, probes: DataFrame, n: int | None = None) -> DataFrame:
        """Return each probe's top ``n`` items, with the same results as a brute-force search."""
        ranking = self._shortened(n)
        return matching.search_distinct_vectors(
            checkpoint(probes),
            lambda distinct_df: self.exact_distinct(distinct_df, ranking),
        )

    def exact_distinct(self, probes: DataFrame, ranking: Ranking) -> DataFrame:
        """Compute :meth:`exact` for materialised probes with unique keys and unique vectors."""
        key = matching.probe_key(probes)
        pairs_scored = self.pairs_scored

        def score(probe_block: pa.Table, items: pa.Table) -> Iterator[pa.Table]:
            top_n = TopNBuffer(
                probe_block["_floor"].to_numpy(), ranking.n, ranking.tie_ranks(items)
            )
            search_blocks(
                to_numpy(probe_block["vector"]),
                to_numpy(items["vector"]),
                items["_home"].to_numpy(),
                top_n,
            )
            pairs_scored.add(top_n.pairs_scored)
            yield paired(probe_block, items, *top_n.pairs())

        items = self._items.select(*self._own_columns, "_home", "_shelf")
        routed_df = self._route(
            probes.withColumn("_floor", lit(-math.inf)), CellDirectory.favourite
        ).drop("_homes")
        first_pass_df = ranking.best(
            self._visit(routed_df, items, score).drop("_floor", "_home"), key
        )
        if len(self._atlas.shelf_sizes()) < 2:
            return first_pass_df

        first_pass_df = checkpoint(first_pass_df)
        thresholds_df = first_pass_df.filter(col("rank") == ranking.n).select(
            *key, col("score").alias("_floor")
        )
        bounded_df = routed_df.select(
            *key, "vector", col("_shelf").alias("_seen")
        ).join(thresholds_df, key, "left")
        second_pass_df = self._visit_contenders(
            bounded_df.fillna({"_floor": -math.inf}), items, score
        )
        return ranking.best(first_pass_df.drop("rank").unionByName(second_pass_df), key)

    def approximate(self, probes: DataFrame, n: int | None = None) -> DataFrame:
        """Return each probe's approximate top ``n`` items, with exact scores, at roughly the index's tuned recall.

        Probes with equal vectors get identical results. A probe that represents several requests may give the count
        in a :data:`~textlens.operators.matching.COPIES` column. The fraction of all pairs scored is logged;
        it is higher when the items are poorly clustered.
        """
        if not self.is_tuned:
            raise ValueError(
                "an approximate search needs an index that was built with typical probes"
            )
        ranking = self._shortened(n)
        scored_before = self.pairs_scored.value

        def search(distinct_df: DataFrame) -> DataFrame:
            num_probes = distinct_df.count()
            num_items = int(self._atlas.members.sum())
            if num_probes * self.settings["shortlist"] < num_items:
                scored_df = self._rescore(
                    checkpoint(self._shortlists(distinct_df)), ranking
                )
            else:
                scored_df = checkpoint(self._score_cells(distinct_df, ranking))
            total_pairs = max(num_probes * num_items, 1)
            num_scored = self.pairs_scored.value - scored_before
            metrics = self.settings | {
                "cells": len(self._atlas.homes),
                "share": num_scored / total_pairs,
            }
            log.info(
                "a probe visits %(visits)d of %(cells)d cells, which scores %(share).3f of all pairs",
                metrics,
            )
            return ranking.best(scored_df, matching.probe_key(distinct_df))

        return matching.search_distinct_vectors(checkpoint(probes), search)

    def _score_cells(self, probes: DataFrame, ranking: Ranking) -> DataFrame:
        """Score all items in each probe's most promising cells and return its top items per shard."""
        key = matching.probe_key(probes)
        pairs_scored = self.pairs_scored
        cells_per_probe = self.settings["visits"]
        n = self.ranking.n

        def score(probe_block: pa.Table, items: pa.Table) -> Iterator[pa.Table]:
            top_n = _search_assigned_cells(
                probe_block, items, to_numpy(items["vector"]), ranking
            )
            pairs_scored.add(top_n.pairs_scored)
            yield paired(
                probe_block.select(key), items.drop_columns("_home"), *top_n.pairs()
            )

        routed_df = self._route(
            probes,
            lambda directory, chunk: directory.promising(chunk, cells_per_probe, n),
        )
        items = self._items.select(*self._own_columns, "_home", "_shelf")
        return self._visit(routed_df, items, score, hidden=("_homes", "_home"))

    def _shortlists(self, probes: DataFrame) -> DataFrame:
        """Shortlist each probe's ``_candidates`` by quantised score, grouped by ``_shelf``. Reads no item vectors."""
        key = matching.probe_key(probes)
        get_directory = self._shared
        pairs_scored = self.pairs_scored
        cells_per_probe = self.settings["visits"]
        n = self.ranking.n
        ranking = replace(self.ranking, n=self.settings["shortlist"])

        def score(probe_block: pa.Table, items: pa.Table) -> Iterator[pa.Table]:
            top_n = _search_assigned_cells(
                probe_block, items, get_directory().decode(items), ranking
            )
            pairs_scored.add(top_n.pairs_scored)
            yield paired(
                probe_block.select(key),
                items.select([ranking.item_id, "_at"]),
                *top_n.pairs(),
            )

        routed_df = self._route(
            probes,
            lambda directory, chunk: directory.promising(chunk, cells_per_probe, n),
        )
        codes_df = self._items.select(
            ranking.item_id,
            col("_shelf").alias("_at"),
            "_home",
            "_length",
            "_code",
            "_shelf",
        )
        scored_df = self._visit(
            routed_df, codes_df, score, hidden=("_homes", "_home", "_length", "_code")
        )
        by_shard = ranking.best(scored_df, key).groupBy(
            *key, col("_at").alias("_shelf")
        )
        return by_shard.agg(collect_list(ranking.item_id).alias("_candidates")).join(
            probes, key
        )

    def _rescore(self, shortlists: DataFrame, ranking: Ranking) -> DataFrame:
        """Compute exact scores for the candidates. Each vector is shuffled once per tile, not once per pair."""

        def score(probe_block: pa.Table, items: pa.Table) -> Iterator[pa.Table]:
            left = to_numpy(probe_block["vector"])
            right = to_numpy(items["vector"])
            candidates = probe_block["_candidates"].combine_chunks()
            positions = pc.index_in(
                candidates.flatten(), items[ranking.item_id].combine_chunks()
            )
            probe_idx = (
                pc.list_parent_indices(candidates)
                .filter(positions.is_valid())
                .to_numpy()
            )
            item_idx = positions.drop_null().to_numpy()
            for offset in range(0, max(len(item_idx), 1), _PAIR_BATCH_SIZE):
                rows = probe_idx[offset : offset + _PAIR_BATCH_SIZE]
                columns = item_idx[offset : offset + _PAIR_BATCH_SIZE]
                scores = np.einsum("ij,ij->i", left[rows], right[columns])
                yield paired(
                    probe_block.drop_columns("_candidates"),
                    items,
                    rows,
                    columns,
                    scores,
                )

        candidate_ids = shortlists.select(explode("_candidates").alias(ranking.item_id))
        items = self._items.select(*self._own_columns, "_shelf")
        return self._visit(
            shortlists, items, score, hidden=("_candidates",), wanted=candidate_ids
        )

    def _visit_contenders(
        self, probes: DataFrame, items: DataFrame, scorer: Scorer
    ) -> DataFrame:
        """Score each probe on every shard, other than ``_seen``, whose upper bound reaches its ``_floor`` threshold."""
        get_directory = self._shared
        pairs_df = probes.drop("vector", "_seen", "_floor").crossJoin(
            items.drop("vector", "_home", "_shelf")
        )
        schema = extend_schema(pairs_df, "score double")
        output_cols = schema.names

        def add_shard_labels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            directory = get_directory()
            shards, shard_starts = np.unique(directory.shelves, return_index=True)
            for batch in filter(len, in_pieces(batches)):
                cell_masks = (
                    directory.contenders(batch[chunk])
                    for chunk in directory.cones.chunks(len(batch))
                )
                shard_mask = np.vstack(
                    [
                        np.logical_or.reduceat(mask, shard_starts, axis=1)
                        for mask in cell_masks
                    ]
                )
                offsets = np.append(0, shard_mask.sum(axis=1).cumsum()).astype(np.int32)
                labels = pa.ListArray.from_arrays(
                    offsets, shards[np.nonzero(shard_mask)[1]]
                )
                yield batch.append_column("_labels", labels).filter(
                    shard_mask.any(axis=1)
                )

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_pieces(batches):
                for probe_block, item_block in zip(
                    map(unpack, batch["left"]), map(unpack, batch["right"])
                ):
                    labels = probe_block["_labels"]
                    in_bundle = pc.is_in(
                        pc.list_flatten(labels), item_block["_shelf"].unique()
                    )
                    probe_idx = (
                        pc.list_parent_indices(labels).filter(in_bundle).unique()
                    )
                    for scored in scorer(
                        probe_block.drop_columns("_labels").take(probe_idx),
                        item_block.drop_columns("_labels"),
                    ):
                        # The bundle may include the probe's first-pass shard; exclude it to avoid duplicate matches.
                        is_new = pc.not_equal(scored["_seen"], scored["_shelf"])
                        yield from scored.filter(is_new).select(
                            output_cols
                        ).to_batches()

        labelled_df = checkpoint(
            probes.mapInArrow(
                add_shard_labels, extend_schema(probes, "_labels array<int>")
            )
        )
        probe_bundles = _pack_by_shard(labelled_df, "_seen")
        target_shards = (
            probe_bundles.select(explode("labels"))
            .distinct()
            .toArrow()
            .column(0)
            .to_numpy()
        )
        item_bundles = _pack_by_shard(
            items.filter(isin_pushdown("_shelf", target_shards)).withColumn(
                "_labels", array("_shelf")
            )
        )
        return join_bundles(probe_bundles, item_bundles).mapInArrow(score, schema)

    def _route(self, probes: DataFrame, select_cells: _CellSelector) -> DataFrame:
        """Replicate each probe for every ``_shelf`` containing its selected cells, listing those in ``_homes``."""
        get_directory = self._shared

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            directory = get_directory()
            for batch in batches:
                for chunk in directory.cones.chunks(len(batch)):
                    rows, cells = np.nonzero(select_cells(directory, batch[chunk]))
                    starts = np.flatnonzero(
                        np.diff(rows << 32 | directory.shelves[cells], prepend=-1)
                    )
                    cell_ids = pa.ListArray.from_arrays(
                        np.append(starts, len(rows)).astype(np.int32),
                        directory.homes[cells],
                    )
                    replicated = (
                        batch[chunk]
                        .take(rows[starts])
                        .append_column("_homes", cell_ids)
                    )
                    yield replicated.append_column(
                        "_shelf", pa.array(directory.shelves[cells[starts]])
                    )

        return checkpoint(
            probes.mapInArrow(
                route, extend_schema(probes, "_homes array<int>, _shelf int")
            )
        )

    def _visit(
        self,
        routed_df: DataFrame,
        items: DataFrame,
        scorer: Scorer,
        hidden: Sequence[str] = (),
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Score probes against their assigned shards, in tiles. Shards with no probes are not read."""
        spark = routed_df.sparkSession
        shards, probe_counts = (
            column.to_numpy()
            for column in routed_df.groupBy("_shelf").count().toArrow().columns
        )
        # Each tile gets a copy of its shard, so create only enough tiles to keep all cores busy.
        probes_per_core = probe_counts.sum() / spark.sparkContext.defaultParallelism
        probes_per_tile = np.clip(
            probes_per_core, _MIN_PROBES_PER_TILE, matching.TILE_ROWS
        )
        tile_counts = np.ceil(
            [
                probe_counts / probes_per_tile,
                self._atlas.shelf_sizes()[shards] / matching.TILE_ROWS,
            ]
        ).astype(np.int32)
        layout = pa.table(
            [shards, *tile_counts], ["_shelf", "_probe_tiles", "_item_tiles"]
        )
        items = items.filter(isin_pushdown("_shelf", shards))
        if wanted is not None:
            items = lookup_join(items, wanted, self.ranking.item_id, "semi").select(
                items.columns
            )
        layout_df = broadcast(spark.createDataFrame(layout))
        sides = (
            side.join(layout_df, "_shelf").withColumnRenamed("_shelf", "_cell")
            for side in (routed_df, items)
        )
        return matching.score_in_tiles(*sides, scorer, hidden)

    def _shortened(self, n: int | None) -> Ranking:
        if n is not None and n > self.ranking.n:
            raise ValueError(
                f"this index was built for lists of up to {self.ranking.n} items"
            )
        return replace(self.ranking, n=n or self.ranking.n)


def _search_assigned_cells(
    probes: pa.Table, items: pa.Table, item_vectors: np.ndarray, ranking: Ranking
) -> TopNBuffer:
    """Return each probe's top items among those whose cell (``_home``) is in its ``_homes``. Runs on executors."""
    probe_vectors = to_numpy(probes["vector"])
    cell_ids = probes["_homes"].combine_chunks()
    probe_idx = pc.list_parent_indices(cell_ids).to_numpy()
    items_by_cell = dict(group_indices_by_value(items["_home"].to_numpy()))
    top_n = TopNBuffer(
        np.full(len(probes), -np.inf), ranking.n, ranking.tie_ranks(items)
    )
    for cell_id, positions in group_indices_by_value(cell_ids.flatten().to_numpy()):
        if cell_id in items_by_cell:
            for offset, scores in score_blocks(
                probe_vectors[probe_idx[positions]],
                item_vectors[items_by_cell[cell_id]],
            ):
                top_n.offer(
                    probe_idx[positions[offset : offset + len(scores)]],
                    items_by_cell[cell_id],
                    scores,
                )
    return top_n


def _pack_by_shard(df: DataFrame, shard_col: str = "_shelf") -> DataFrame:
    """Pack a materialised vector table into bundles, combining adjacent shards and splitting oversized ones by hash."""
    shard_counts = df.groupBy(shard_col).count().toArrow().sort_by(shard_col)
    sizes = shard_counts["count"].to_numpy()
    layout = pa.table(
        [shard_counts[shard_col], sizes.cumsum() - sizes, sizes],
        [shard_col, "_before", "_members"],
    )
    salt = pmod(xxhash64(*df.drop("vector", "_labels").columns), col("_members"))
    position = col("_before") + when(col("_members") > _PARCEL_ROWS, salt).otherwise(0)
    joined_df = df.join(broadcast(df.sparkSession.createDataFrame(layout)), shard_col)
    assigned_df = joined_df.select(
        *df.columns, floor(position / _PARCEL_ROWS).alias("_parcel")
    )
    return pack_bundles(assigned_df, math.ceil(sizes.sum() / _PARCEL_ROWS))
