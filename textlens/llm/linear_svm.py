"""A linear support vector machine for two classes, small enough to train inside one task."""

from __future__ import annotations

import numpy as np

from textlens.llm.character_ngrams import NUM_BUCKETS, SparseRows

_TOLERANCE = 1e-3
_MAX_EPOCHS = 200


def fit_svm(examples: SparseRows, signs: np.ndarray, cost: float) -> np.ndarray:
    """The ``w`` that minimises ``‖w‖²/2 + cost · Σ max(0, 1 − sign · w·x)²``.

    This is dual coordinate descent (Hsieh et al., 2008). There is no intercept, so a text that shares no
    n-gram with any example lies on the boundary and not on the side of the larger class.
    """
    cuts = examples.offsets[1:-1]
    buckets = np.split(examples.buckets, cuts)
    weights = np.split(examples.weights, cuts)
    softness = 1 / (2 * cost)
    curvatures = [float(row @ row) + softness for row in weights]
    normal = np.zeros(NUM_BUCKETS)
    duals = [0.0] * len(signs)
    sides = signs.tolist()
    random = np.random.default_rng(0)

    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for at in random.permutation(len(sides)).tolist():
            touched = normal[buckets[at]]
            slope = sides[at] * float(touched @ weights[at]) - 1 + softness * duals[at]
            if step := max(-duals[at], -slope / curvatures[at]):
                duals[at] += step
                normal[buckets[at]] = touched + step * sides[at] * weights[at]
                largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return normal
