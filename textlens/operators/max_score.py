"""Top-n document retrieval over posting lists, with dynamic pruning to avoid scoring most documents.

Implements term-at-a-time MaxScore (Turtle and Flood, 1995) with block maxima, processing terms in descending order
of their score upper bound. A document becomes a candidate only if its block's maximum, plus the upper bound of
the remaining terms, reaches the current n-th best score. The long posting lists of common terms are therefore
rarely scanned, and mostly just probed for the few candidates produced by rarer terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from textlens.operators.pruning import TIE_MARGIN
from textlens.operators.ranking import SCORE_SCALE

BLOCK_POSTINGS = 32


class PostingList(NamedTuple):
    """A term's document ids in ascending order, its weight in each document, and the maximum weight per block."""

    doc_ids: np.ndarray
    weights: np.ndarray
    block_maxima: np.ndarray
    maximum: float


class Hits(NamedTuple):
    """Documents in rank order with their matched term counts and scores, plus the number of postings scored."""

    doc_ids: np.ndarray
    matched: np.ndarray
    scores: np.ndarray
    postings_scored: int


def best_documents(
    query: Sequence[tuple[float, PostingList]], n: int, threshold: float
) -> Hits:
    """Return the top ``n`` documents by sum of ``factor * weight``, ordered by rounded score, then id, descending.

    Factors and weights must be non-negative. Documents scoring below ``threshold - TIE_MARGIN`` are excluded.
    """
    terms = sorted(query, key=lambda term: -term[0] * term[1].maximum)
    suffix_bounds = np.cumsum(
        [0.0, *(factor * postings.maximum for factor, postings in reversed(terms))]
    )[::-1]
    doc_ids = np.zeros(0, np.int64)
    match_counts = np.zeros(0, np.int32)
    scores = np.zeros(0)
    threshold = threshold - TIE_MARGIN
    postings_scored = 0

    for (factor, postings), upper_bound, remaining_bound in zip(
        terms, suffix_bounds, suffix_bounds[1:]
    ):
        positions = np.searchsorted(postings.doc_ids, doc_ids).clip(
            max=len(postings.doc_ids) - 1
        )
        has_term = postings.doc_ids[positions] == doc_ids
        scores = scores + has_term * (factor * postings.weights[positions])
        match_counts = match_counts + has_term
        postings_scored += int(has_term.sum())

        if upper_bound >= threshold:
            # A pruned document may be re-added with an underestimated score, but it cannot reach the threshold.
            is_new = np.repeat(
                factor * postings.block_maxima + remaining_bound >= threshold,
                BLOCK_POSTINGS,
            )[: len(postings.doc_ids)]
            is_new[positions[has_term]] = False
            new_positions = np.flatnonzero(is_new)
            doc_ids = np.append(doc_ids, postings.doc_ids[new_positions])
            match_counts = np.append(
                match_counts, np.ones(len(new_positions), np.int32)
            )
            scores = np.append(scores, factor * postings.weights[new_positions])
            postings_scored += len(new_positions)

        if len(scores) >= n:
            threshold = max(threshold, np.partition(scores, -n)[-n] - TIE_MARGIN)
        is_candidate = scores + remaining_bound >= threshold
        doc_ids = doc_ids[is_candidate]
        match_counts = match_counts[is_candidate]
        scores = scores[is_candidate]

    top_indices = np.lexsort((doc_ids, np.rint(scores * SCORE_SCALE)))[::-1][:n]
    return Hits(
        doc_ids[top_indices],
        match_counts[top_indices],
        scores[top_indices],
        postings_scored,
    )
