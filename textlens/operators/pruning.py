"""Exact top-n search within a task, pruning blocks of items that cannot reach the top n.

The items in a block have known ranges of norms and of angles to an axis, which gives an upper bound on their dot
product with any query (Ram and Gray, 2012; Teflioudi et al., 2015). Each query scores the block with the highest
estimate first, then skips every block whose upper bound is below its current n-th best score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from textlens.operators.quantization import unit_rows
from textlens.operators.ranking import SCORE_SCALE

BLOCK_ROWS = 64

# A score this far below another may still round to the same value and win the tie-break.
TIE_MARGIN = 1.01 / SCORE_SCALE

# A sine computed from a cosine near 1 loses half its significant digits.
_ANGLE_ERROR = 1e-6
_BOUND_BATCH_SIZE = 1 << 20
# Sized to fit roughly in the CPU cache, since computing the bounds takes about a dozen array operations.
_BOUNDS_IN_CACHE = 1 << 14


class BoundingCones(NamedTuple):
    """One bounding cone per set of vectors: a unit axis, the range of cosines to it and the range of norms."""

    axes: np.ndarray
    least_cosine: np.ndarray
    most_cosine: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    def estimates(self, queries: np.ndarray) -> np.ndarray:
        """Estimate the best score for each query and cone, assuming a vector that lies on the axis."""
        return self._stretched(queries @ self.axes.T)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and cone."""
        directions, norms = unit_rows(queries)
        bounds = directions @ self.axes.T
        step = max(1, _BOUNDS_IN_CACHE // max(len(self.axes), 1))
        for start in range(0, len(queries), step):
            rows = slice(start, start + step)
            cos_q = bounds[rows].clip(-1, 1)
            cos_item = np.minimum(
                np.maximum(cos_q, self.least_cosine), self.most_cosine
            )
            # Cosine of the difference between the query's angle to the axis and the closest possible item angle.
            cosines = (
                cos_q * cos_item
                + np.sqrt((1 - cos_q * cos_q) * (1 - cos_item * cos_item))
                + _ANGLE_ERROR
            )
            bounds[rows] = self._stretched(cosines) * norms[rows, None]
        return bounds

    def chunks(self, num_queries: int) -> list[slice]:
        """Split the queries into slices whose bounds fit in memory. Return no slices if there are no cones."""
        if not len(self.axes):
            return []
        step = max(1, _BOUND_BATCH_SIZE // len(self.axes))
        return [slice(start, start + step) for start in range(0, num_queries, step)]

    def _stretched(self, products: np.ndarray) -> np.ndarray:
        return np.maximum(products * self.longest, products * self.shortest)


class TopNBuffer:
    """The running top ``n`` items per query, ordered by rounded score and then by ``tie_ranks``.

    :ivar floors: the minimum score an item needs to enter each query's top n.
    """

    def __init__(self, thresholds: np.ndarray, n: int, tie_ranks: np.ndarray):
        self.floors = thresholds - TIE_MARGIN
        self.pairs_scored = 0
        self._tie_ranks = tie_ranks
        self._scores = np.full((len(thresholds), n), -np.inf)
        self._items = np.zeros((len(thresholds), n), np.int64)

    def offer(self, queries: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        """Merge a score matrix, with one row per query and one column per item, into the buffer."""
        self.pairs_scored += scores.size
        meets_threshold = scores.max(axis=1) >= self.floors[queries]
        if not meets_threshold.any():
            return
        queries, (items, scores) = queries[meets_threshold], self._narrowed(
            items, scores[meets_threshold]
        )
        items = np.hstack([self._items[queries], items])
        scores = np.hstack([self._scores[queries], scores])
        best = np.lexsort((self._tie_ranks[items], -np.rint(scores * SCORE_SCALE)))[
            :, : self._scores.shape[1]
        ]
        self._items[queries], self._scores[queries] = (
            np.take_along_axis(arr, best, axis=1) for arr in (items, scores)
        )
        self.floors[queries] = np.maximum(
            self.floors[queries], self._scores[queries, -1] - TIE_MARGIN
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, item index and score of every entry."""
        queries, positions = np.nonzero(self._scores > self.floors[:, None])
        return (
            queries,
            self._items[queries, positions],
            self._scores[queries, positions],
        )

    def _narrowed(
        self, items: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select each row's top ``n`` items and any potential ties. Partial selection is much cheaper than sorting."""
        n = min(self._scores.shape[1], len(items))
        cutoffs = np.partition(scores, -n, axis=1)[:, -n, None] - TIE_MARGIN
        width = np.count_nonzero(scores >= cutoffs, axis=1).max()
        columns = np.argpartition(scores, -width, axis=1)[:, -width:]
        return items[columns], np.take_along_axis(scores, columns, axis=1)


def search_blocks(
    queries: np.ndarray, items: np.ndarray, cluster_ids: np.ndarray, buffer: TopNBuffer
) -> None:
    """Add every top-n candidate to ``buffer``. ``cluster_ids`` assigns each item to a group of nearby items."""
    blocks, cones = _split_into_blocks(items, cluster_ids)
    for chunk in cones.chunks(len(queries)):
        query_ids = np.arange(len(queries))[chunk]
        bounds = cones.bounds(queries[chunk]).T.copy()
        best_blocks = cones.estimates(queries[chunk]).argmax(axis=1)
        for block in np.unique(best_blocks):
            active_ids = query_ids[best_blocks == block]
            item_ids = blocks[block]
            buffer.offer(active_ids, item_ids, queries[active_ids] @ items[item_ids].T)
        # Scan blocks with the largest norms first, since they raise the thresholds fastest.
        for block in np.argsort(-cones.longest):
            active_ids = query_ids[
                (bounds[block] >= buffer.floors[chunk]) & (best_blocks != block)
            ]
            if len(active_ids):
                buffer.offer(
                    active_ids,
                    blocks[block],
                    queries[active_ids] @ items[blocks[block]].T,
                )


def _split_into_blocks(
    items: np.ndarray, cluster_ids: np.ndarray
) -> tuple[list[np.ndarray], BoundingCones]:
    """Split each cluster into blocks by angle to its mean direction, so outliers loosen only the outermost bound."""
    directions, norms = unit_rows(items)
    _, cluster_ids, sizes = np.unique(
        cluster_ids, return_inverse=True, return_counts=True
    )
    cluster_starts = np.cumsum(sizes) - sizes
    axes, _ = unit_rows(
        np.add.reduceat(directions[np.argsort(cluster_ids)], cluster_starts)
    )
    cosines = np.einsum("ij,ij->i", directions, axes[cluster_ids]).clip(-1, 1)

    order = np.lexsort((-cosines, cluster_ids))
    starts = np.flatnonzero(
        (np.arange(len(order)) - np.repeat(cluster_starts, sizes)) % BLOCK_ROWS == 0
    )
    ranges = (
        op.reduceat(values[order], starts)
        for values in (cosines, norms)
        for op in (np.minimum, np.maximum)
    )
    return np.split(order, starts[1:]), BoundingCones(
        axes[cluster_ids[order[starts]]], *ranges
    )
