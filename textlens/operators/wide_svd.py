"""Truncated SVD for vocabularies whose term-concept matrix does not fit on a single machine.

The solver computes ``U`` and derives ``V = A^T U / S`` only once, at the end. Its state is a *panel*: a table with one
row per document that holds the search directions and their products with ``AA^T``. A tall-skinny QR (Demmel et al.,
2012) reduces the panel to a small ``R`` factor with the same column norms and angles. Using only ``R``, the driver
computes the coefficients of the Ritz vectors and their residuals. Tasks apply these coefficients to their rows, and
another pass over the matrix multiplies the residuals by ``AA^T``. This is LOBPCG (Knyazev, 2001), with all data that
scales with the corpus or vocabulary kept distributed.

Each pass requires a shuffle, so the number of passes must stay low. The *head*, a bounded set of the most frequent
terms, captures most of the matrix's structure and is decomposed approximately first. Its leading vectors initialize
the search. The next ones, the *guide vectors*, form the panel's first columns and precondition the residuals. They
affect only convergence: the result is still the decomposition of the full matrix, to the same tolerance.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, rint, signum, spark_partition_id, struct

from textlens.functions import vectors
from textlens.operators.dense import pack_rows, to_numpy, unpack_rows
from textlens.operators.sparse import StripedMatrix
from textlens.operators.stripes import ROW_SCHEMA, PackedStripes, Stripe
from textlens.operators.svd import RANK_CUTOFF, SVDFactors, approximate_svd
from textlens.runtime import (
    materialize,
    get_shared_folder,
    get_shuffle_partitions,
    with_settings,
)
from textlens.sources import filesystem

log = logging.getLogger(__name__)

# Maximum relative residual ||AA^T u - sigma^2 u|| / sigma^2. The error in sigma is roughly the square of this.
TOLERANCE = 1e-6

# The rounding error of a pass, relative to the largest eigenvalue.
_NOISE_THRESHOLD = 1e-13
_OVERSAMPLING = 10
_MAX_PASSES = 200
_NUM_GUIDE_VECTORS = 100
# Limits on the head: the size of its singular vectors in bytes, and its fraction of the vocabulary.
_HEAD_BYTES, _HEAD_SHARE = 24 << 20, 1 / 4
# Maximum factor by which a guide vector may amplify a residual component.
_MAX_GAIN = 30
_TRIANGLES_PER_TASK = 16
# Recomputing an R factor only pays off once several times its own row count has been buffered.
_ROWS_PER_COLUMN = 8
# Without this, shuffle files from every pass accumulate until the driver runs garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class WideSVDFactors(NamedTuple):
    """Singular values in descending order, and ``V`` as a materialized ``term_id, direction`` table."""

    sigmas: np.ndarray
    directions: DataFrame


class _RitzStep(NamedTuple):
    """The result of a Rayleigh-Ritz step. Vectors are expressed as coefficients of the panel's columns.

    :ivar values: the estimated eigenvalues.
    :ivar best: the corresponding Ritz vectors.
    :ivar known: the columns of the next panel that can be derived from the current one.
    :ivar fresh: the slice of ``known`` columns that still need to be multiplied by ``AA^T``.
    """

    values: np.ndarray
    best: np.ndarray
    known: np.ndarray | None = None
    fresh: slice | None = None


def wide_svd(
    matrix: StripedMatrix, k: int, tolerance: float = TOLERANCE
) -> WideSVDFactors:
    """Compute the top ``k`` singular values and vectors, or fewer if the matrix has lower rank."""
    if k < 1:
        raise ValueError("the number of concepts must be at least 1")
    spark = matrix.spark
    block_size = k + _OVERSAMPLING
    if not matrix.energy:
        terms = spark.range(
            matrix.width, numPartitions=get_shuffle_partitions(spark)
        ).selectExpr("int(id) AS term_id")
        return WideSVDFactors(
            np.zeros(0), terms.withColumn("direction", vectors.vector_literal([]))
        )

    head_factors = _decompose_head(matrix, block_size + _NUM_GUIDE_VECTORS)
    guide_eigenvalues = np.square(head_factors.sigmas[block_size:])
    with PackedStripes.held(matrix) as stripes, ExitStack() as panel_cleanup:
        partial_panel, new_directions = _build_initial_panel(
            stripes, matrix, head_factors, block_size
        )
        new_columns = slice(len(guide_eigenvalues), len(guide_eigenvalues) + block_size)
        for num_passes in range(1, _MAX_PASSES + 1):
            # Delete each panel as soon as the next one is written.
            with panel_cleanup.pop_all(), with_settings(
                spark, _SHUFFLE_CLEANUP_SETTINGS
            ):
                folder = panel_cleanup.enter_context(
                    filesystem.working_folder(spark, get_shared_folder(spark), "panel")
                )
                stripes.with_images(
                    partial_panel, new_columns, new_directions
                ).write.parquet(f"{folder}/rows", compression="none")
            panel = spark.read.schema(ROW_SCHEMA).parquet(f"{folder}/rows")
            step = _compute_ritz_step(
                tall_skinny_qr(panel), guide_eigenvalues, k, block_size, tolerance
            )
            if step.fresh is None:
                log.info("decomposed in %d passes", num_passes)
                return _factors(stripes, panel, step, k)
            parts = np.hsplit(step.known, [step.fresh.start, step.fresh.stop])
            partial_panel, new_directions, new_columns = (
                _combine_panel_columns(panel, *parts),
                _combine_panel_columns(panel, parts[1]),
                step.fresh,
            )
    raise RuntimeError(f"the decomposition did not converge in {_MAX_PASSES} passes")


def tall_skinny_qr(rows: DataFrame) -> np.ndarray:
    """Compute the ``R`` factor of a matrix with rows packed in ``entries``, by tree-reducing per-task factors."""

    def compute_r_factor(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        blocks = []
        for batch in batches:
            blocks.append(unpack_rows(batch["entries"]))
            if sum(map(len, blocks)) > _ROWS_PER_COLUMN * blocks[0].shape[1]:
                blocks = [np.linalg.qr(np.vstack(blocks), mode="r")]
        return np.linalg.qr(np.vstack(blocks), mode="r") if blocks else np.zeros((0, 0))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"entries": pack_rows(compute_r_factor(batches))})

    num_partitions = get_shuffle_partitions(rows.sparkSession)
    r_factors = (
        rows.select("entries")
        .coalesce(num_partitions)
        .mapInArrow(reduce_partition, "entries binary")
    )
    while num_partitions > _TRIANGLES_PER_TASK:
        num_partitions = math.ceil(num_partitions / _TRIANGLES_PER_TASK)
        grouped = r_factors.withColumn("origin", spark_partition_id()).repartition(
            num_partitions, "origin"
        )
        r_factors = grouped.mapInArrow(reduce_partition, "entries binary")
    return compute_r_factor(r_factors.toArrow().combine_chunks().to_batches())


def _decompose_head(matrix: StripedMatrix, count: int) -> SVDFactors:
    with matrix.head(
        min(_HEAD_BYTES // (8 * count), int(matrix.width * _HEAD_SHARE))
    ) as head:
        return (
            approximate_svd(head, count)
            if head.energy
            else SVDFactors(np.zeros(0), np.zeros((0, 0)))
        )


def _build_initial_panel(
    stripes: PackedStripes,
    matrix: StripedMatrix,
    head_factors: SVDFactors,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the guide vectors together with the initial search directions, and the directions on their own.

    Each direction is the head's estimate plus noise of equal norm, so that concepts made up entirely of rare terms
    can also be found.
    """
    broadcast_projection = matrix.spark.sparkContext.broadcast(
        np.ascontiguousarray(head_factors.directions / head_factors.sigmas)
    )
    noise_std = matrix.height() ** -0.5

    def build_columns(stripe: Stripe) -> np.ndarray:
        term_ids = stripe.term_ids[stripe.block.columns]
        in_head = term_ids < len(broadcast_projection.value)
        head_block = stripe.block._replace(
            columns=term_ids * in_head, values=stripe.block.values * in_head
        )
        estimates, guide_vectors = np.hsplit(
            head_block.times(broadcast_projection.value), [block_size]
        )
        directions = np.random.default_rng(stripe.number).normal(
            0, noise_std, (len(estimates), block_size)
        )
        directions[:, : estimates.shape[1]] += estimates
        return np.hstack([guide_vectors, directions])

    return stripes.dense(build_columns), stripes.dense(
        lambda stripe: build_columns(stripe)[:, -block_size:]
    )


def _compute_ritz_step(
    r_factor: np.ndarray,
    guide_eigenvalues: np.ndarray,
    k: int,
    block_size: int,
    tolerance: float,
) -> _RitzStep:
    """Run a Rayleigh-Ritz step on the search directions, which need not be orthogonal or linearly independent.

    :param guide_eigenvalues: the head's eigenvalues for the guide vectors in the panel's first columns.
    """
    guide_selector, search_selector = np.hsplit(
        np.identity(r_factor.shape[1]), [len(guide_eigenvalues)]
    )
    direction_selector, image_selector = np.hsplit(search_selector, 2)
    directions = r_factor @ direction_selector
    images = r_factor @ image_selector
    basis, sigmas, vt = np.linalg.svd(directions, full_matrices=False)
    above_cutoff = sigmas > RANK_CUTOFF * sigmas[0]
    basis = basis[:, above_cutoff]
    basis_coeffs = vt[above_cutoff].T / sigmas[above_cutoff]
    projected = basis.T @ images @ basis_coeffs
    eigenvalues, eigenvectors = np.linalg.eigh((projected + projected.T) / 2)
    eigenvalues = eigenvalues[::-1][:block_size].clip(min=0)
    eigenvectors = eigenvectors[:, ::-1]
    ritz_coeffs = basis_coeffs @ eigenvectors[:, :block_size]
    trailing_vectors = eigenvectors[:, block_size:]
    ritz_vectors = direction_selector @ ritz_coeffs

    # Scale residuals so that a norm above 1 exceeds the tolerance. Vectors beyond k only help the first k converge.
    thresholds = (
        np.where(np.arange(len(eigenvalues)) < k, tolerance, math.sqrt(tolerance))
        * eigenvalues
        + _NOISE_THRESHOLD * eigenvalues[0]
    )
    residuals = (image_selector @ ritz_coeffs - ritz_vectors * eigenvalues) / thresholds
    residual_norms = np.linalg.norm(r_factor @ residuals, axis=0)
    log.debug(
        "the longest residual is %.3g times as long as it may be",
        residual_norms[:k].max(),
    )
    if (residual_norms[:k] <= 1).all():
        return _RitzStep(eigenvalues, ritz_vectors)
    unconverged = np.flatnonzero(residual_norms > 1)
    residuals = residuals[:, unconverged] / residual_norms[unconverged]

    # Precondition: the closer their eigenvalues, the more a residual underestimates the error along a guide vector.
    gains = guide_eigenvalues[:, None] / np.maximum(
        eigenvalues[unconverged] - guide_eigenvalues[:, None],
        guide_eigenvalues[:, None] / _MAX_GAIN,
    )
    residuals += guide_selector @ (
        gains * ((r_factor @ guide_selector).T @ (r_factor @ residuals))
    )
    # The first directions are the previous Ritz vectors. Retaining the step from them provides the momentum term.
    retained_coeffs = np.hstack(
        [
            ritz_coeffs,
            basis_coeffs
            @ trailing_vectors
            @ np.linalg.qr(trailing_vectors.T @ basis.T @ directions[:, unconverged]).Q,
        ]
    )
    residuals -= (
        direction_selector
        @ retained_coeffs
        @ ((directions @ retained_coeffs).T @ (r_factor @ residuals))
    )
    _, sigmas, vt = np.linalg.svd(r_factor @ residuals, full_matrices=False)
    above_cutoff = sigmas > math.sqrt(RANK_CUTOFF)
    new_directions = residuals @ vt[above_cutoff].T / sigmas[above_cutoff]
    offset = len(guide_eigenvalues) + retained_coeffs.shape[1]
    next_panel_coeffs = np.hstack(
        [
            guide_selector,
            direction_selector @ retained_coeffs,
            new_directions,
            image_selector @ retained_coeffs,
        ]
    )
    return _RitzStep(
        eigenvalues,
        ritz_vectors,
        next_panel_coeffs,
        slice(offset, offset + new_directions.shape[1]),
    )


def _combine_panel_columns(panel: DataFrame, *parts: np.ndarray) -> DataFrame:
    """Compute linear combinations of the panel's columns.

    Each coefficient matrix in ``parts`` is multiplied separately, so its rounding does not depend on its position.
    """

    def apply_coefficients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unpack_rows(batch["entries"])
            combined = np.hstack([rows @ coeffs for coeffs in parts])
            yield batch.drop_columns("entries").append_column(
                "entries", pack_rows(combined)
            )

    return panel.mapInArrow(apply_coefficients, ROW_SCHEMA)


def _factors(
    stripes: PackedStripes, panel: DataFrame, step: _RitzStep, k: int
) -> WideSVDFactors:
    """Build the final factors, dropping singular values below the rank cutoff.

    Signs are normalized so that each vector's largest-magnitude entry is positive. Ties go to the lowest ``term_id``.
    """
    sigmas = np.sqrt(step.values[:k])
    sigmas = sigmas[sigmas > RANK_CUTOFF * sigmas[0]]
    directions = materialize(
        stripes.transposed_times(
            _combine_panel_columns(panel, step.best[:, : len(sigmas)] / sigmas),
            len(sigmas),
        )
    )

    def find_largest_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("term_id")
            entries = to_numpy(batch["direction"])
            row_indices = np.rint(np.abs(entries) * 1e9).argmax(axis=0)
            concepts = np.arange(entries.shape[1])
            largest_entries = {
                "term_id": batch["term_id"].take(row_indices),
                "concept": concepts,
                "entry": entries[row_indices, concepts],
            }
            yield pa.record_batch(largest_entries)

    entries = directions.mapInArrow(
        find_largest_entries, "term_id int, concept bigint, entry double"
    )
    largest_entry_sign = max_by(
        signum("entry"), struct(rint(F.abs("entry") * 1e9), -col("term_id"))
    )
    signs = vectors.vector_literal(
        sign
        for _, sign in sorted(
            entries.groupBy("concept").agg(largest_entry_sign).collect()
        )
    )
    return WideSVDFactors(
        sigmas,
        directions.withColumn("direction", vectors.multiply(col("direction"), signs)),
    )
