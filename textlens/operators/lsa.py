"""Latent semantic analysis (LSA) of a TF-IDF matrix (Deerwester et al., 1990)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    desc,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from textlens.functions import vectors
from textlens.operators import svd, tfidf
from textlens.operators.analysis import DOC_KEY
from textlens.operators.dense import extend_schema, from_numpy, to_numpy
from textlens.operators.joins import lookup_join
from textlens.operators.neighbours import VectorIndex
from textlens.operators.ranking import TOP_N, by_score, top_n
from textlens.operators.sparse import Basis, SparseMatrix, StripedMatrix, TableBasis
from textlens.operators.wide_svd import wide_svd
from textlens.pieces import in_pieces, map_batches
from textlens.runtime import checkpoint, run_concurrently
from textlens.sources.store import Commit, Store

CONCEPTS = 100
REPORTED_CONCEPTS = 10

# Embeddings with a smaller norm have no meaningful direction and are excluded from cosine similarity.
MIN_NORM = 1e-6

# Maximum size of V to hold on the driver. The solver needs about eight times as much memory.
LOCAL_BYTES = 64 << 20


@dataclass
class ConceptModel:
    """The truncated SVD ``A ≈ U·S·Vᵀ`` of a document-term TF-IDF matrix ``A``.

    :ivar sigmas: the singular values ``S``, in descending order.
    :ivar energy: the squared Frobenius norm of ``A``.
    :ivar vocabulary: ``term_id, term, corpus_count, doc_freq, idf``.
    :ivar terms: the vocabulary, with each term's row of ``V`` as ``direction``.
    :ivar documents: each document's key and title, its row of ``U·S`` as ``embedding``, and its ``norm``.
    :ivar indexes: persisted vector indexes, which searches use to avoid a full scan.
    """

    sigmas: list[float]
    energy: float
    vocabulary: DataFrame
    terms: DataFrame
    documents: DataFrame
    # Source rows and key columns, set while ``documents`` is a lazy projection rather than a persisted table.
    _source: tuple[DataFrame, Sequence[str]] | None = None
    indexes: dict[str, VectorIndex] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        matrix: tfidf.TermMatrix,
        k: int = CONCEPTS,
        key: Sequence[str] = DOC_KEY,
        solver: Callable[[SparseMatrix, int], svd.SVDFactors] = svd.truncated_svd,
    ) -> ConceptModel:
        """Fit the top ``k`` concepts, or fewer if the matrix has lower rank.

        If ``V`` would exceed :data:`LOCAL_BYTES`, fall back to :meth:`fit_wide` and ignore ``solver``.
        """
        vocab_size = matrix.vocabulary.count()
        if not _fits_locally(vocab_size, k):
            return cls.fit_wide(matrix, k, key)
        with SparseMatrix.held(matrix.rows, vocab_size) as sparse:
            factors = solver(sparse, k)
        return cls._from_factors(
            factors, sparse.energy, matrix.vocabulary, matrix.rows, key
        )

    @classmethod
    def fit_wide(
        cls, matrix: tfidf.TermMatrix, k: int = CONCEPTS, key: Sequence[str] = DOC_KEY
    ) -> ConceptModel:
        """Like :meth:`fit`, but for any vocabulary size. ``V`` stays distributed, at the cost of shuffles."""
        with StripedMatrix.held(matrix.rows, key, matrix.vocabulary.count()) as striped:
            sigmas, directions = wide_svd(striped, k)
        terms = matrix.vocabulary.join(directions, "term_id")
        source = (matrix.rows.drop("counts", "length"), key)
        documents = StripedMatrix(*source).project(directions, len(sigmas))
        model = cls(
            sigmas.tolist(), striped.energy, matrix.vocabulary, terms, documents, source
        )
        model.basis = TableBasis(directions, len(sigmas))
        return model

    @classmethod
    def _from_factors(
        cls,
        factors: svd.SVDFactors,
        energy: float,
        vocabulary: DataFrame,
        rows: DataFrame,
        key: Sequence[str],
    ) -> ConceptModel:
        basis = Basis(rows.sparkSession, factors.directions)
        # Projecting a term's one-hot vector gives its row of V.
        one_hot_df = vocabulary.withColumns(
            {"term_ids": array("term_id"), "weights": array(lit(1.0))}
        )
        terms = (
            basis.project(one_hot_df, ["term_id"])
            .withColumnRenamed("embedding", "direction")
            .drop("norm")
        )
        source = rows.drop("counts", "length"), key
        model = cls(
            factors.sigmas.tolist(),
            energy,
            vocabulary,
            terms,
            basis.project(*source),
            source,
        )
        model.basis = basis
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConceptModel:
        """Load the latest model saved to ``path``."""
        return cls.read(Store(spark, path))

    @classmethod
    def read(cls, store: Store) -> ConceptModel:
        """Read the model from a table store."""
        terms = store.read("terms")
        documents = store.read("documents")
        return cls(
            store.properties["sigmas"],
            store.properties["energy"],
            terms.drop("direction"),
            terms,
            documents,
        )

    def save(self, path: str) -> None:
        """Save the model to a directory atomically."""
        with Store(self.terms.sparkSession, path).commit() as commit:
            self.write(commit)

    def write(self, commit: Commit) -> None:
        """Write the model as part of a commit, which may include other tables."""
        spark = self.terms.sparkSession
        run_concurrently(
            spark,
            lambda: self.write_space(commit),
            lambda: commit.replace("documents", self.documents),
        )

    def write_space(self, commit: Commit) -> None:
        """Write the model's properties, concepts and terms to a commit, omitting its documents."""
        commit.properties.update(sigmas=self.sigmas, energy=self.energy)
        commit.replace("concepts", self.concepts())
        commit.replace("terms", self.terms)

    @cached_property
    def basis(self) -> Basis | TableBasis:
        """``V`` as a local matrix if it fits in :data:`LOCAL_BYTES`, otherwise backed by the terms table."""
        if not _fits_locally(self.vocabulary.count(), len(self.sigmas)):
            return TableBasis(self.terms, len(self.sigmas))
        table = self.terms.select("term_id", "direction").toArrow().sort_by("term_id")
        return Basis(self.terms.sparkSession, to_numpy(table["direction"]))

    def documents_titled(self, titles: DataFrame) -> DataFrame:
        """Return the ``documents`` whose ``title`` is in ``titles``. Only matching documents are projected."""
        if self._source is None:
            return lookup_join(self.documents, titles.select("title"), "title", "semi")
        source_df, key = self._source
        return self.basis.project(
            lookup_join(source_df, titles.select("title"), "title", "semi"), key
        )

    def document_vectors(self, *columns: str) -> DataFrame:
        """Return ``columns`` and the unit ``vector`` for each document with a norm of at least :data:`MIN_NORM`.

        Lazily projected documents are normalized in the worker that projects them, which can then also score them.
        """
        if self._source is None:
            return unit_vectors(self.documents).select(*columns, "vector")

        def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_pieces(batches):
                norms = batch["norm"].to_numpy()
                normalized = from_numpy(
                    to_numpy(batch["embedding"]) / np.maximum(norms, MIN_NORM)[:, None]
                )
                yield batch.select(columns).append_column("vector", normalized).filter(
                    norms >= MIN_NORM
                )

        return map_batches(
            self.documents,
            normalize,
            extend_schema(self.documents.select(*columns), "vector array<double>"),
        )

    def concepts(self) -> DataFrame:
        """Return ``concept, sigma, explained``, where ``explained`` is the cumulative fraction of matrix energy."""
        explained = np.cumsum(np.square(self.sigmas)) / (self.energy or 1)
        concept = col("id").cast("int")
        return self.terms.sparkSession.range(
            0, len(self.sigmas), numPartitions=1
        ).select(
            concept.alias("concept"),
            vectors.vector_literal(self.sigmas)[concept].alias("sigma"),
            vectors.vector_literal(explained)[concept].alias("explained"),
        )

    def concept_directions(self) -> DataFrame:
        """Return the columns of ``V`` as ``concept, sigma, direction``, with each vector ordered by ``term_id``."""
        entries = self.terms.select(
            "term_id", posexplode("direction").alias("concept", "weight")
        )
        direction = sort_array(collect_list(struct("term_id", "weight")))["weight"]
        directions = (
            entries.repartition("concept")
            .groupBy("concept")
            .agg(direction.alias("direction"))
        )
        return self._with_sigma(directions).select("concept", "sigma", "direction")

    def doc_factors(self) -> DataFrame:
        """Return each document's key and title, with its row of ``U`` as ``u``."""
        u = zip_with(
            "embedding",
            vectors.vector_literal(self.sigmas),
            lambda entry, sigma: entry / sigma,
        )
        return self.documents.withColumn("u", u).drop("embedding", "norm")

    def term_embeddings(self) -> DataFrame:
        """Return ``term_id, term``, the term's row of ``V·S`` as ``embedding``, and its ``norm``."""
        embedding = vectors.multiply(
            col("direction"), vectors.vector_literal(self.sigmas)
        )
        embeddings = self.terms.select("term_id", "term", embedding.alias("embedding"))
        return embeddings.withColumn("norm", vectors.norm(col("embedding")))

    @cached_property
    def term_vectors(self) -> DataFrame:
        """``term_id, term`` and the unit ``vector`` for each term with a norm of at least :data:`MIN_NORM`."""
        sigmas = np.array(self.sigmas)
        terms = self.terms.select("term_id", "term", col("direction").alias("vector"))

        def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_pieces(batches):
                embeddings = (
                    to_numpy(batch["vector"]).reshape(len(batch), len(sigmas)) * sigmas
                )
                norms = np.linalg.norm(embeddings, axis=1)
                normalized = from_numpy(
                    embeddings / np.maximum(norms, MIN_NORM)[:, None]
                )
                yield batch.drop_columns("vector").append_column(
                    "vector", normalized
                ).filter(norms >= MIN_NORM)

        return checkpoint(terms.mapInArrow(normalize, terms.schema), lasting=True)

    def top_terms(self, concepts: int = REPORTED_CONCEPTS, n: int = TOP_N) -> DataFrame:
        """Return the top ``n`` terms for each leading concept, ranked by signed ``weight`` in ``V``."""
        weights = self.terms.select(
            "term_id", "term", _explode_top_concepts("direction", concepts)
        )
        return self._with_sigma(
            top_n(weights, ["concept"], [by_score("weight"), "term_id"], n)
        )

    def top_documents(
        self, concepts: int = REPORTED_CONCEPTS, n: int = TOP_N
    ) -> DataFrame:
        """Return the top ``n`` documents for each leading concept, ranked by signed ``weight`` in ``U``."""
        entries = self._with_sigma(
            self.documents.select(
                "doc_id", "title", _explode_top_concepts("embedding", concepts)
            )
        )
        weights = entries.withColumn("weight", col("weight") / col("sigma"))
        return top_n(weights, ["concept"], [by_score("weight"), desc("doc_id")], n)

    def report(self, concepts: int = REPORTED_CONCEPTS, n: int = TOP_N) -> DataFrame:
        """Return the leading concepts with their top terms (``side`` 'term') and top documents ('doc')."""

        def to_report_rows(
            ranked_df: DataFrame, label: str, id_col: str, name_col: str
        ) -> DataFrame:
            item_cols = [
                col(id_col).cast("bigint").alias("item_id"),
                col(name_col).alias("name"),
            ]
            return ranked_df.select(
                "concept",
                lit(label).alias("side"),
                "rank",
                "sigma",
                *item_cols,
                "weight",
            )

        terms = to_report_rows(self.top_terms(concepts, n), "term", "term_id", "term")
        return terms.unionByName(
            to_report_rows(self.top_documents(concepts, n), "doc", "doc_id", "title")
        )

    def summary(self, concepts: int = REPORTED_CONCEPTS, n: int = TOP_N) -> DataFrame:
        """Return one row per leading concept, with comma-separated ``terms`` and document ``titles`` in rank order."""

        def concat_names(label: str) -> Column:
            ranked_name = when(col("side") == label, struct("rank", "name"))
            return array_join(sort_array(collect_list(ranked_name))["name"], ", ")

        by_concept = self.report(concepts, n).groupBy("concept", "sigma")
        return by_concept.agg(
            concat_names("term").alias("terms"), concat_names("doc").alias("titles")
        )

    def fold_in(self, bags: DataFrame, key: Sequence[str] = DOC_KEY) -> DataFrame:
        """Project new documents into the concept space without updating the model.

        Adds ``known_count`` and ``unknown_count`` (in-vocabulary and out-of-vocabulary occurrences),
        ``embedding``, and ``fit``: the fraction of the TF-IDF vector's norm retained by the projection.
        """
        projected_df = self.basis.project(
            _with_totals(tfidf.vectorize(bags, self.vocabulary, key)), key
        )
        passthrough_cols = projected_df.drop(
            "length", "full_norm", "embedding", "norm"
        ).columns
        unknown_count = (col("length") - col("known_count")).alias("unknown_count")
        norm_ratio = when(
            col("full_norm") > 0, least(col("norm") / col("full_norm"), lit(1.0))
        )
        return projected_df.select(
            *passthrough_cols, unknown_count, "embedding", norm_ratio.alias("fit")
        )

    def updated(
        self, bags: DataFrame, k: int = CONCEPTS, key: Sequence[str] = DOC_KEY
    ) -> ConceptModel:
        """Return an incrementally updated model, using only this model and the new documents.

        The vocabulary and IDF stay fixed. Existing document embeddings are projected onto the
        new basis. A model with a distributed ``V`` must be refitted instead.
        """
        if not isinstance(self.basis, Basis):
            raise ValueError(
                "this model's vocabulary is too large to update in place; fit it again"
            )
        spark = self.terms.sparkSession
        vocabulary = self.vocabulary
        old_directions = self.basis.matrix
        new_rows = checkpoint(
            tfidf.vectorize(tfidf.filter_by_min_terms(bags), vocabulary, key)
        )
        with SparseMatrix.held(new_rows, len(old_directions)) as new_matrix:
            factors = svd.update_svd(
                svd.SVDFactors(np.array(self.sigmas), old_directions), new_matrix, k
            )
        model = self._from_factors(
            factors, self.energy + new_matrix.energy, vocabulary, new_rows, key
        )

        concept_ids = transform("embedding", lambda _, concept: concept)
        sparse_cols = {"term_ids": concept_ids, "weights": col("embedding")}
        existing_df = self.documents.withColumns(sparse_cols).drop("embedding", "norm")
        reprojected_df = Basis(spark, old_directions.T @ factors.directions).project(
            existing_df, key
        )
        model.documents, model._source = (
            reprojected_df.unionByName(model.documents),
            None,
        )
        return model

    def _with_sigma(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "sigma", vectors.vector_literal(self.sigmas)[col("concept")]
        )


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """Replace ``embedding`` and ``norm`` with a unit ``vector``, dropping rows with a norm below :data:`MIN_NORM`."""
    unit_vector = vectors.divide(col("embedding"), col("norm"))
    return (
        embeddings.filter(col("norm") >= MIN_NORM)
        .withColumn("vector", unit_vector)
        .drop("embedding", "norm")
    )


def _with_totals(df: DataFrame) -> DataFrame:
    """Replace ``counts`` with their sum, ``known_count``, and add the L2 norm of the weights as ``full_norm``.

    Using column expressions here would split the upstream and downstream steps across separate Python workers.
    """

    def add_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            row_ids = pc.list_parent_indices(batch["counts"]).to_numpy()
            known_counts = np.bincount(
                row_ids, batch["counts"].flatten().to_numpy(), len(batch)
            ).astype(np.int64)
            squared_norms = np.bincount(
                row_ids, np.square(batch["weights"].flatten().to_numpy()), len(batch)
            )
            output_batch = batch.drop_columns("counts").append_column(
                "known_count", pa.array(known_counts)
            )
            yield output_batch.append_column(
                "full_norm", pa.array(np.sqrt(squared_norms))
            )

    return map_batches(
        df,
        add_totals,
        extend_schema(df.drop("counts"), "known_count bigint, full_norm double"),
    )


def _fits_locally(vocab_size: int, concepts: int) -> bool:
    return 8 * vocab_size * min(vocab_size, concepts) <= LOCAL_BYTES


def _explode_top_concepts(column: str, concepts: int) -> Column:
    return posexplode(F.slice(column, 1, concepts)).alias("concept", "weight")
