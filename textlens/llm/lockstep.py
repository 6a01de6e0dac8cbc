"""Vectorized alignment of two tokenizations over a batch of texts.

For one text this is a two-pointer merge: link the two current tokens, then advance past whichever ends first.
If they end together, advance past both and mark a shared boundary. The pointers for the whole batch are kept in
one state array, so each step takes a few NumPy operations regardless of batch size. Finished texts are dropped
from the array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from textlens.llm.batches import positions_within_groups

# Chunk size in tokens. Chunks are merged in parallel; otherwise one long text would cost an iteration per link.
_STRIDE = 128


class TokenLinks(NamedTuple):
    """Aligned token pairs in order: the index of each token, and whether both end at the same byte offset."""

    a_at: np.ndarray
    b_at: np.ndarray
    is_cut: np.ndarray


def link_overlapping_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray
) -> TokenLinks:
    """Link the tokens whose byte ranges overlap.

    The texts are concatenated, and both tokenizations must cover every byte. ``a_ends`` and ``b_ends`` are the
    tokens' end offsets in bytes, and ``a_offsets`` delimits each text's tokens in tokenization A.
    """
    chunk_counts = -(-np.diff(a_offsets) // _STRIDE)
    first_a = (
        np.repeat(a_offsets[:-1], chunk_counts)
        + positions_within_groups(chunk_counts) * _STRIDE
    )
    first_b = np.searchsorted(
        b_ends, np.where(first_a > 0, a_ends[first_a - 1], 0), "right"
    )
    state = np.stack([first_a, first_b, np.append(first_a, len(a_ends))[1:]])

    # a + b increases on every step, so using it as the output index keeps the links ordered without a sort.
    linked_a = np.full(len(a_ends) + len(b_ends), -1)
    is_shared_boundary = np.zeros(len(linked_a), bool)
    while state.size:
        a, b, stop = state
        end_diff = a_ends[a] - b_ends[b]
        output_index = a + b
        linked_a[output_index], is_shared_boundary[output_index] = a, end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0
        if not (is_active := a < stop).all():
            state = state.compress(is_active, axis=1)

    link_indices = np.flatnonzero(linked_a >= 0)
    return TokenLinks(
        linked_a[link_indices],
        link_indices - linked_a[link_indices],
        is_shared_boundary[link_indices],
    )
