"""Convert texts to sparse vectors of hashed character n-grams, one whole Arrow array at a time."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textlens.llm.batches import lengths_to_offsets, positions_within_groups

_BUCKET_BITS = 16
NUM_BUCKETS = 1 << _BUCKET_BITS
MAX_NGRAM_LENGTH = 4

# Odd multipliers that mix code points into the high bits of a hash.
_STEP = np.uint32(0x01000193)
_FINISH = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """Vectors in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        products = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        products[non_empty] = np.add.reduceat(
            dense[self.buckets] * self.weights,
            self.offsets[:-1][non_empty],
            dtype=float,
        )
        return products

    def take(self, row_indices: np.ndarray) -> SparseRows:
        sizes = self.sizes[row_indices]
        entry_indices = np.repeat(
            self.offsets[row_indices], sizes
        ) + positions_within_groups(sizes)
        return SparseRows(
            lengths_to_offsets(sizes),
            self.buckets[entry_indices],
            self.weights[entry_indices],
        )


class NgramCounter:
    """Counts character n-grams of lowercased words, including word boundaries. Any non-letter is a boundary."""

    def __init__(self):
        self._is_letter = np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return the square roots of each text's relative n-gram frequencies.

        Each row is a unit vector, or empty if the text has no letters. The square root keeps a heavily
        repeated line from dominating the vector. Texts must not be null.
        """
        lowered = pc.utf8_lower(texts)
        joined = "".join(f" {text} " for text in lowered.to_pylist())
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_letter = self._is_letter[code_points]
        symbols = code_points * is_letter
        row_keys = (
            np.arange(
                len(texts) + 1, dtype=np.min_scalar_type((len(texts) + 1) * NUM_BUCKETS)
            )
            << _BUCKET_BITS
        )
        char_row_keys = np.repeat(row_keys[:-1], pc.utf8_length(lowered).to_numpy() + 2)

        hashes = symbols + _FINISH
        is_ngram = is_letter
        keys = []
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            keys.append(
                (char_row_keys[: len(hashes)] | hashes * _FINISH >> 32 - _BUCKET_BITS)[
                    is_ngram
                ]
            )
            hashes = hashes[:-1] * _STEP + symbols[length:]
            # A word boundary may start or end an n-gram, but cannot appear inside it.
            is_ngram = (
                is_letter[:-1] | is_letter[1:]
                if length == 1
                else is_ngram[:-1] & is_letter[length - 1 : -1]
            )

        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        row_indices = (unique_keys >> _BUCKET_BITS).astype(np.intp)
        frequencies = counts / np.bincount(row_indices, counts)[row_indices]
        return SparseRows(
            np.searchsorted(unique_keys, row_keys),
            unique_keys.astype(np.uint16),
            np.sqrt(frequencies, dtype=np.float32),
        )
