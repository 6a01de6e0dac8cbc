"""Latent semantic analysis (LSA) queries over a corpus."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from textlens.operators import (
    coherence,
    dense,
    sentences,
    summaries,
    svd,
    tfidf,
    topics,
)
from textlens.operators.lsa import ConceptModel
from textlens.plans import corpus as corpus_jobs
from textlens.queries.warehouse import QueryContext
from textlens.runtime import checkpoint

NEW_DOCUMENTS_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)


def truncated_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 concepts and how much of the matrix they explain."""
    return QueryContext(spark, folder).concept_model.concepts()


def approx_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the top 100 concepts in a few passes over the matrix."""
    return ConceptModel.fit(
        QueryContext(spark, folder).matrix, solver=svd.approximate_svd
    ).concept_directions()


def whole_vocabulary_svd(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Fit a model with ``k`` concepts and no vocabulary size limit, and return its term embeddings."""
    matrix = tfidf.fit_tfidf_matrix(
        QueryContext(spark, folder).bags("title"), size=None
    )
    return ConceptModel.fit_wide(matrix, k).term_embeddings()


def update_svd(
    spark: SparkSession, folder: str, new_from: datetime = NEW_DOCUMENTS_CUTOFF
) -> DataFrame:
    """Save a model of older documents, update it with those added on or after ``new_from``, and return its concepts."""
    ctx = QueryContext(spark, folder)
    documents = ctx.corpus("title", "added_at")
    model_path = ctx.output("model")
    is_new = coalesce(col("added_at") >= new_from, lit(False))
    base_matrix = corpus_jobs.build_matrix(
        documents.filter(~is_new), ctx.stop_word_file, ctx.lexicon
    )
    ConceptModel.fit(base_matrix).save(model_path)
    updated_model = corpus_jobs.update_concept_model(
        model_path, documents.filter(is_new), ctx.stop_word_file, ctx.lexicon
    )
    return updated_model.concept_directions()


def doc_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the concept-space embedding of each document."""
    return QueryContext(spark, folder).concept_model.documents


def term_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the concept-space embedding of each vocabulary term."""
    return QueryContext(spark, folder).concept_model.term_embeddings()


def top_terms_per_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 highest-weighted terms for each of the top 10 concepts."""
    return (
        QueryContext(spark, folder)
        .concept_model.top_terms()
        .select("concept", "rank", "term_id", "term", "weight")
    )


def top_docs_per_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 highest-weighted documents for each of the top 10 concepts."""
    return (
        QueryContext(spark, folder)
        .concept_model.top_documents()
        .select("concept", "rank", "doc_id", "title", "weight")
    )


def concept_coherence(spark: SparkSession, folder: str) -> DataFrame:
    """Score each concept by the co-occurrence of its top 10 terms, to help choose the number of concepts."""
    ctx = QueryContext(spark, folder)
    return coherence.concept_coherence(ctx.concept_model, ctx.matrix)


def normalize_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the L2 norm and unit vector of each stored embedding."""
    return dense.normalize_rows(
        QueryContext(spark, folder).table("embeddings").drop("label"), "embedding"
    )


def cluster_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents into 20 clusters by their embeddings."""
    return topics.cluster(QueryContext(spark, folder).concept_model.documents)


def concept_topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's topic from concept features instead of term weights."""
    ctx = QueryContext(spark, folder)
    return topics.classify_by_concepts(
        ctx.concept_model.documents, ctx.table("doc_topics")
    )


def evaluate_retrieval(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate retrieval of each topic's held-out documents using TF-IDF and LSA at five different ranks."""
    ctx = QueryContext(spark, folder)
    return corpus_jobs.choose_concepts(
        ctx.matrix, ctx.table("doc_topics"), ctx.output("evaluation")
    )


def summarize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Extract from each document the three sentences most similar to the full document in concept space."""
    ctx = QueryContext(spark, folder)
    abbreviations = checkpoint(sentences.learn_abbreviations(ctx.corpus()))
    sentences_df = sentences.split_sentences(ctx.corpus(), abbreviations)
    return summaries.summarize(ctx.concept_model, ctx.analyzer, sentences_df)
