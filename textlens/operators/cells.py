"""Two-level clustering of vectors into cells of similar direction and norm.

A vector is first assigned to a *group* by its nearest coarse centroid (region) and its log2 norm bucket, since
high-norm vectors dominate dot products. Each group has its own cells, which one task fits to a sample. Assigning
a vector therefore takes about ``2 * sqrt(num_cells)`` comparisons, and rare high-norm vectors still get cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    xxhash64,
)

from textlens.operators.dense import from_numpy, to_numpy
from textlens.operators.quantization import fit_centroids, nearest, unit_rows

# Training sample sizes: total vectors for the region centroids, and vectors per cell for the cell centroids.
SAMPLE_ROWS = 8_192
SAMPLE_PER_CELL = 32

# Upper bound on the centroids sent to every worker, excluding up to one extra per group from rounding.
MAX_CELLS = 1 << 15

_MAX_CELLS_PER_GROUP = 1_024
_OCTAVES = 32


@dataclass(frozen=True)
class CellTree:
    """Unit centroids of the ``regions``, plus each cell's group, centroid and estimated size, sorted by group."""

    regions: np.ndarray
    groups: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, num_vectors: int, sample: np.ndarray) -> CellTree:
        """Fit about ``4 * sqrt(num_vectors)`` cells to a stored table, given its sample from :func:`sample_vectors`."""
        target_cells = min(MAX_CELLS, 4 * math.sqrt(num_vectors))
        regions = fit_centroids(
            unit_rows(sample)[0], math.ceil(math.sqrt(target_cells)), spherical=True
        )

        def assign_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "group", pa.array(_groups(to_numpy(batch["vector"]), regions))
                )

        def fit_group(group_sample: pa.Table) -> pa.Table:
            group, group_size, num_cells = (
                group_sample[name][0].as_py() for name in ("group", "members", "cells")
            )
            directions, _ = unit_rows(to_numpy(group_sample.sort_by("draw")["vector"]))
            centroids = fit_centroids(directions, num_cells, spherical=True)
            sizes = (
                np.bincount(nearest(directions, centroids), minlength=len(centroids))
                * group_size
                / len(group_sample)
            )
            cell_keys = {
                "group": np.full(len(centroids), group),
                "number": np.arange(len(centroids)),
            }
            return pa.table(
                cell_keys | {"centre": from_numpy(centroids), "size": sizes}
            )

        with_sampling_key = df.select("vector", _sampling_key())
        grouped = with_sampling_key.mapInArrow(
            assign_groups, "vector array<double>, draw double, group long"
        )
        num_cells = least(
            ceil(count("*") * target_cells / max(num_vectors, 1)),
            lit(_MAX_CELLS_PER_GROUP),
        )
        group_stats = grouped.groupBy("group").agg(
            count("*").alias("members"),
            num_cells.alias("cells"),
            F.min("draw").alias("least"),
        )
        is_sampled = col("draw") <= greatest(
            "least", col("cells") * SAMPLE_PER_CELL / col("members")
        )
        fitted = (
            grouped.join(broadcast(group_stats), "group")
            .filter(is_sampled)
            .groupBy("group")
            .applyInArrow(
                fit_group, "group long, number long, centre array<double>, size double"
            )
            .toArrow()
            .sort_by([("group", "ascending"), ("number", "ascending")])
        )
        return cls(
            regions,
            fitted["group"].to_numpy(),
            to_numpy(fitted["centre"]),
            fitted["size"].to_numpy(),
        )

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id. An unseen group falls back to the next fitted group, or else the last."""
        directions = unit_rows(vectors)[0]
        cell_ids = np.zeros(len(vectors), np.int32)
        groups = self.groups.take(
            np.searchsorted(self.groups, _groups(vectors, self.regions)), mode="clip"
        )
        for group, indices in group_indices_by_value(groups):
            start, stop = np.searchsorted(self.groups, [group, group + 1])
            cell_ids[indices] = start + nearest(
                directions[indices], self.centres[start:stop]
            )
        return cell_ids

    def shelves(self, target_rows: int) -> np.ndarray:
        """Pack consecutive cells into buckets of about ``target_rows`` vectors and return each cell's bucket id."""
        return np.unique(
            (np.cumsum(self.sizes) - self.sizes) // target_rows, return_inverse=True
        )[1].astype(np.int32)


def sample_vectors(df: DataFrame, num_vectors: int) -> np.ndarray:
    """Sample at most :data:`SAMPLE_ROWS` of the ``num_vectors`` vectors, in a deterministic pseudorandom order."""
    candidates = df.select("vector", _sampling_key()).filter(
        col("draw") <= 2 * SAMPLE_ROWS / max(num_vectors, 1)
    )
    return to_numpy(candidates.orderBy("draw").limit(SAMPLE_ROWS).toArrow()["vector"])


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def _sampling_key() -> Column:
    return (xxhash64("*") / 2.0**64 + 0.5).alias("draw")


def _groups(vectors: np.ndarray, regions: np.ndarray) -> np.ndarray:
    directions, norms = unit_rows(vectors)
    norm_buckets = np.rint(
        np.log2(norms.clip(2.0**-_OCTAVES, 2.0**_OCTAVES))
    ).astype(np.int64)
    return norm_buckets * len(regions) + nearest(directions, regions)
