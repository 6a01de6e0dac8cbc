"""Concept drift between a refitted model and an earlier one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, posexplode, transform

from textlens.functions import vectors
from textlens.operators.dense import from_numpy, sum_vectors, to_numpy
from textlens.operators.lsa import ConceptModel
from textlens.pieces import in_pieces


def concept_drift(old_model: ConceptModel, new_model: ConceptModel) -> DataFrame:
    """Return ``concept, sigma, old_concept, similarity, covered, new_share`` for each concept of the new model.

    The ``V`` matrices are joined on term, so the vocabularies may differ. ``similarity`` is the maximum absolute
    cosine similarity to an old concept, ``covered`` is the fraction of the concept's squared norm in the old
    subspace, and ``new_share`` is the fraction on terms missing from the old vocabulary. Neither ``V`` is
    collected to the driver.
    """

    def compute_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cosines = sum(
            to_numpy(batch["new"]).T @ to_numpy(batch["old"])
            for batch in in_pieces(batches)
        )
        if np.ndim(cosines):
            yield pa.record_batch(
                {
                    "concept": np.arange(len(cosines), dtype=np.int32),
                    "cosines": from_numpy(cosines),
                }
            )

    old_terms = old_model.terms.select("term", col("direction").alias("old"))
    new_terms = new_model.terms.select("term", col("direction").alias("new"))
    partial_sums = (
        new_terms.join(old_terms, "term")
        .drop("term")
        .mapInArrow(compute_cosines, "concept int, cosines array<double>")
    )
    abs_cosines = transform("cosines", F.abs)
    matches = sum_vectors(partial_sums, ["concept"], "cosines").select(
        "concept",
        (array_position(abs_cosines, array_max(abs_cosines)) - 1)
        .cast("int")
        .alias("old_concept"),
        array_max(abs_cosines).alias("similarity"),
        vectors.total(vectors.multiply(abs_cosines, abs_cosines)).alias("covered"),
    )
    added_term_weights = new_terms.join(old_terms, "term", "anti").select(
        posexplode("new").alias("concept", "entry")
    )
    new_shares = added_term_weights.groupBy("concept").agg(
        F.sum(col("entry") ** 2).alias("new_share")
    )
    drift = (
        new_model.concepts()
        .drop("explained")
        .join(matches, "concept", "left")
        .join(new_shares, "concept", "left")
    )
    return drift.fillna(0.0, ["similarity", "covered", "new_share"])
