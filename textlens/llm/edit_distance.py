"""Bounded edit distance for small limits, with scalar and vectorized implementations."""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix
from typing import TypeVar

import numpy as np

from textlens.llm.batches import lengths_to_offsets

# Below this many pairs, a vectorized step is slower than processing each pair separately.
_MIN_VECTORIZED_PAIRS = 48
# Above this limit, the band does not fit in a 64-bit integer.
_MAX_VECTORIZED_DISTANCE = 30
_CODE_POINTS_PER_BATCH = 1 << 19

Bits = TypeVar("Bits", int, np.ndarray)


def bounded_edit_distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance in code points, or ``limit + 1`` if it exceeds ``limit``.

    Uses the banded variant of Myers' bit-parallel algorithm (Hyyrö, 2003). Bit vectors encode the
    deltas between adjacent cells across ``2 * limit + 1`` diagonals, and the band shifts down one row
    per column. Runs in linear time and exits early once the limit is exceeded.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return limit + 1
    for _ in ("start", "end"):
        prefix_length = len(commonprefix((longer, shorter)))
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]

    band_mask = (2 << 2 * limit) - 1
    bottom_row_bit = 1 << 2 * limit
    final_diagonal_bit = 1 << limit + distance
    vp, vn = band_mask >> limit << limit, 0
    # Maps each character to its bitmask of matching rows in the band and the column where it was last updated.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(character: str, column: int) -> int:
        mask, last_column = match_masks.get(character, (0, column))
        return mask >> column - last_column

    for column in range(-limit, len(shorter)):
        if column + limit < len(longer):
            next_char = longer[column + limit]
            match_masks[next_char] = (
                get_match_mask(next_char, column) | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        d0, vp, vn = _next_column(
            get_match_mask(shorter[column], column), vp, vn, band_mask
        )
        if not d0 & final_diagonal_bit:
            distance += 1
            if distance > limit:
                break
    return distance


class LineBatch:
    """A task-local batch of lines, stored as a flat code point array for vectorized pairwise comparison."""

    def __init__(self, lines: Sequence[str]):
        self._lines = lines
        self._points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        self._lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self._offsets = lengths_to_offsets(self._lengths)

    def distances(self, left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
        """Compute :func:`bounded_edit_distance` for pairs of line indices.

        All pairs advance one column at a time, and each leaves the active set once its result is known. The
        last few fall back to the scalar implementation, so a very long line does not stall the vectorized loop.
        """
        offsets, lengths = self._offsets, self._lengths
        longer, shorter = np.where(
            lengths[left] >= lengths[right], [left, right], [right, left]
        )
        prefix_lengths = self._equal_run(
            offsets[longer], offsets[shorter], lengths[shorter], 1
        )
        suffix_lengths = self._equal_run(
            offsets[longer + 1] - 1,
            offsets[shorter + 1] - 1,
            lengths[shorter] - prefix_lengths,
            -1,
        )
        length_diffs = lengths[longer] - lengths[shorter]
        num_columns = lengths[shorter] - prefix_lengths - suffix_lengths
        first_row = offsets[longer] + prefix_lengths
        first_column = offsets[shorter] + prefix_lengths

        distances, active = np.minimum(length_diffs, limit + 1), np.flatnonzero(
            (length_diffs <= limit) & (num_columns > 0)
        )
        band_mask = (2 << 2 * limit) - 1
        vp, vn, column = band_mask >> limit << limit, 0, 0
        while (
            len(active) >= _MIN_VECTORIZED_PAIRS and limit <= _MAX_VECTORIZED_DISTANCE
        ):
            column_chars = self._points[first_column[active] + column]
            row_starts = first_row[active]
            num_rows = num_columns[active] + length_diffs[active]
            matches = np.zeros(len(active), np.int64)
            for row in range(max(column - limit, 0), column + limit + 1):
                is_equal = (
                    self._points.take(row_starts + row, mode="clip") == column_chars
                ) & (row < num_rows)
                matches |= is_equal.astype(np.int64) << row - column + limit
            d0, vp, vn = _next_column(matches, vp, vn, band_mask)
            distances[active] += (~d0 >> limit + length_diffs[active]) & 1
            column += 1
            is_active = (distances[active] <= limit) & (column < num_columns[active])
            active, vp, vn = active[is_active], vp[is_active], vn[is_active]
        distances[active] = [
            bounded_edit_distance(
                self._lines[longer[i]], self._lines[shorter[i]], limit
            )
            for i in active
        ]
        return distances

    def _equal_run(
        self,
        left_starts: np.ndarray,
        right_starts: np.ndarray,
        max_lengths: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Count consecutive matching code points from each pair of offsets, up to ``max_lengths``, in doubling windows."""
        run_lengths, active, width = (
            np.zeros_like(max_lengths),
            np.flatnonzero(max_lengths),
            8,
        )
        while len(active):
            width = max(min(2 * width, _CODE_POINTS_PER_BATCH // len(active)), 1)
            steps = direction * (run_lengths[active, None] + np.arange(width))
            left, right = (
                self._points.take(starts[active, None] + steps, mode="clip")
                for starts in (left_starts, right_starts)
            )
            mismatches = left != right
            has_mismatch = mismatches.any(axis=1)
            run_lengths[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), width
            )
            active = active[~has_mismatch & (run_lengths[active] < max_lengths[active])]
        return np.minimum(run_lengths, max_lengths)


def _next_column(
    matches: Bits, vp: Bits, vn: Bits, band_mask: int
) -> tuple[Bits, Bits, Bits]:
    """Advance one column and return ``(d0, vp, vn)``, with ``vp`` and ``vn`` aligned to the shifted band.

    ``d0`` marks zero diagonal deltas, ``vp``/``vn`` mark +1/-1 vertical deltas, and ``hp``/``hn`` horizontal ones.
    """
    d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
    hp, hn = vn | ~(d0 | vp), d0 & vp
    return d0, (hn | ~(d0 >> 1 | hp)) & band_mask, d0 >> 1 & hp
