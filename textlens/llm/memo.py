"""A bounded memoization cache for functions of byte strings, with vectorized lookups over Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textlens.llm.batches import to_binary_array, flatten_bytes, positions_within_groups

_BYTES_PER_SLOT = 4
_BYTES_PER_STRING = 8


class BytesCache:
    """A direct-mapped cache with keys and values interleaved in one buffer and hash slots pointing at the keys.

    Keys are compared in full, so a hash collision only evicts the slot's previous entry. The cache is cleared
    when it reaches its ``capacity`` in bytes. It is several times faster than a dict of a million words.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int):
        self._compute = compute
        self._weights = np.random.default_rng(0).integers(
            1 << 32, size=64, dtype=np.uint32
        )
        self._slots = np.zeros(capacity // _BYTES_PER_SLOT - 1, np.int32)
        self._data = np.empty(capacity, np.uint8)
        self._offsets = np.zeros(capacity // _BYTES_PER_STRING, np.int64)
        # Unused slots point at string 0, an empty sentinel that never matches a key.
        self._count = 1

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing and caching any misses.

        Keys must be distinct and non-empty. Both keys and values are ``large_binary``.
        """
        data, offsets = flatten_bytes(keys)
        weighted_bytes = (
            data
            * self._weights[
                positions_within_groups(np.diff(offsets)) % len(self._weights)
            ]
        )
        slots = np.add.reduceat(weighted_bytes, offsets[:-1], dtype=np.uint32) % len(
            self._slots
        )

        cached_strings = to_binary_array(self._data, self._offsets[: self._count + 1])
        key_indices = self._slots[slots]
        is_miss = pc.not_equal(cached_strings.take(key_indices), keys)
        miss_indices = pc.indices_nonzero(is_miss).to_numpy()
        computed = self._compute(keys.take(miss_indices))
        values = pc.replace_with_mask(
            cached_strings.take(pc.if_else(is_miss, 0, key_indices + 1)),
            is_miss,
            computed,
        )
        self._remember(slots[miss_indices], keys.take(miss_indices), computed)
        return values

    def _remember(self, slots: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        interleaved_indices = np.arange(2 * len(keys)).reshape(2, -1).T.ravel()
        data, offsets = flatten_bytes(
            pa.concat_arrays([keys, values]).take(interleaved_indices)
        )
        start_index = self._count
        used_bytes = self._offsets[self._count]
        if start_index + len(offsets) > len(self._offsets) or used_bytes + len(
            data
        ) > len(self._data):
            self._slots[:], self._count = 0, 1
            return
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[start_index : start_index + len(offsets)] = used_bytes + offsets
        self._slots[slots] = start_index + 2 * np.arange(len(keys))
        self._count += 2 * len(keys)
