"""Exact word shingle sets and MinHash signatures for a batch of texts, computed within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from textlens.llm.batches import lengths_to_offsets, positions_within_groups

# The shifts and multipliers of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class Shingles:
    """Sliding windows of ``width`` words over a batch of texts, with ASCII letters lowercased.

    A text with fewer words has a single shingle containing all of them. A text with no words has no shingles.
    """

    def __init__(self, texts: pa.Array, width: int):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        dict_encoded = tokens.flatten().filter(is_word).dictionary_encode()
        word_counts = np.bincount(
            pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
            minlength=len(texts),
        )

        self._vocabulary = dict_encoded.dictionary
        self._counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        self._rows = np.repeat(np.arange(len(texts)), self._counts)
        # Build one array of word ids per window position. Id 0 is padding.
        word_ids = np.append(dict_encoded.indices.to_numpy() + 1, 0)
        offsets = lengths_to_offsets(word_counts)
        starts = offsets[self._rows] + positions_within_groups(self._counts)
        ends = offsets[self._rows + 1]
        self._places = [
            word_ids[np.where(starts + position < ends, starts + position, -1)]
            for position in range(width)
        ]

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle ids as a flat array, with per-text offsets.

        Shingles are dictionary-encoded from 0 rather than hashed, so set sizes and intersections are exact.
        """
        shingle_ids = self._places[0]
        for word_ids in self._places[1:]:
            composite_keys = (
                shingle_ids.astype(np.int64) * (len(self._vocabulary) + 1) + word_ids
            )
            shingle_ids = (
                pa.array(composite_keys).dictionary_encode().indices.to_numpy()
            )
        entries = np.sort(self._rows << 32 | shingle_ids)
        entries = entries[np.diff(entries, prepend=-1) != 0]
        return entries & 0xFFFFFFFF, np.searchsorted(
            entries >> 32, np.arange(len(self._counts) + 1)
        )

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 64-bit shingle hashes, with per-text offsets. Hashes are stable across batches."""
        words = self._vocabulary.cast(pa.large_binary()).to_pylist()
        word_hashes = np.array([0, *map(xxhash.xxh3_64_intdigest, words)], np.uint64)
        hashes = np.zeros(len(self._rows), np.uint64)
        for word_ids in self._places:
            hashes = _mix_hashes(hashes + word_hashes[word_ids])
        return hashes, lengths_to_offsets(self._counts)

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return each text's MinHash signature of length ``num_permutations``, or zeros if it has no words."""
        (hashes, offsets), has_words = self.hashes(), self._counts > 0
        starts = offsets[:-1][has_words]
        signatures = np.zeros((len(self._counts), num_permutations), np.uint64)
        permuted = np.empty_like(hashes)
        for i, multiplier in enumerate(
            _mix_hashes(np.arange(1, num_permutations + 1, dtype=np.uint64))
            | np.uint64(1)
        ):
            signatures[has_words, i] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, permuted), starts
            )
        return signatures


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values
