"""Assertion helpers shared across test modules."""

from __future__ import annotations

import math

import numpy as np


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal, ignoring order and allowing an absolute tolerance for floats."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {str(actual_row)[:600]}, expected {str(expected_row)[:600]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_well_calibrated(rows) -> None:
    """Assert that the ROC AUC and Brier score of ``(id, polarity, p_positive)`` rows are within bounds."""
    is_positive = np.array([row[1] == "positive" for row in rows])
    p = np.array([row[2] for row in rows])
    negatives = np.sort(p[~is_positive])
    rank_sums = np.searchsorted(negatives, p[is_positive], "left") + np.searchsorted(
        negatives, p[is_positive], "right"
    )
    assert rank_sums.mean() / 2 / len(negatives) >= 0.92
    assert np.mean((p - is_positive) ** 2) <= 0.10


def _normalize_value(value):
    if isinstance(value, (np.ndarray, np.generic)):
        return value.tolist()
    return (
        [_normalize_value(item) for item in value]
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value) -> str:
    if isinstance(value, list):
        return "\x1f".join(map(_sort_key, value))
    if hasattr(value, "timestamp"):
        return repr(value.timestamp())
    return "" if isinstance(value, float) else repr(value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected
