"""Queries that run saved probes and logged search requests against the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from textlens.operators import search, suggestions
from textlens.operators.search import (
    DOCS_FOR_QUERY,
    DOCS_FOR_TERM,
    SIMILAR_DOCS,
    SIMILAR_TERMS,
)
from textlens.queries.warehouse import QueryContext


def lookup_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged single-term request with its vocabulary entry, if any."""
    ctx = QueryContext(spark, folder)
    requests = (
        ctx.requests(SIMILAR_TERMS, DOCS_FOR_TERM)
        .select("request_id", "phrase")
        .distinct()
    )
    return search.lookup_terms(ctx.vocabulary, requests)


def suggest_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the nearest vocabulary term for each out-of-vocabulary term in the search log."""
    ctx = QueryContext(spark, folder)
    return suggestions.suggest_terms(
        ctx.table("search_log"), ctx.vocabulary, ctx.lexicon
    )


def lookup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Join each logged title request to the matrix rows of the documents with that title."""
    ctx = QueryContext(spark, folder)
    requests = ctx.requests(SIMILAR_DOCS).select("request_id", "phrase").distinct()
    matrix_rows = ctx.matrix.rows.select("doc_id", "title", "term_ids", "weights")
    return search.lookup_documents(matrix_rows, requests, "request_id")


def query_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each logged multi-term request as a sparse vector of IDF weights."""
    ctx = QueryContext(spark, folder)
    return search.query_vectors(
        ctx.vocabulary, ctx.requests(DOCS_FOR_QUERY), "request_id"
    )


def similar_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most semantically similar terms for each probe term."""
    ctx = QueryContext(spark, folder)
    return search.similar_terms(
        ctx.concept_model, ctx.probes(SIMILAR_TERMS), "probe_id"
    )


def docs_for_term(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most relevant documents for each probe term."""
    ctx = QueryContext(spark, folder)
    return search.docs_for_term(
        ctx.concept_model, ctx.probes(DOCS_FOR_TERM), "probe_id"
    )


def similar_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most semantically similar documents for each probe document."""
    ctx = QueryContext(spark, folder)
    return search.similar_docs(ctx.concept_model, ctx.probes(SIMILAR_DOCS), "probe_id")


def docs_for_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most relevant documents in concept space for each multi-term probe."""
    ctx = QueryContext(spark, folder)
    return search.docs_for_query(
        ctx.concept_model, ctx.probes(DOCS_FOR_QUERY), "probe_id"
    )


def keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each multi-term probe, ranked by TF-IDF alone."""
    ctx = QueryContext(spark, folder)
    return search.keyword_search(
        ctx.keyword_index, ctx.probes(DOCS_FOR_QUERY), "probe_id"
    )


def compare_search(spark: SparkSession, folder: str) -> DataFrame:
    """Report the overlap between concept and keyword search, and the hits unique to concept search."""
    ctx = QueryContext(spark, folder)
    return search.compare_search(
        ctx.concept_model, ctx.matrix, ctx.probes(DOCS_FOR_QUERY), "probe_id"
    )


def term_thesaurus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar terms for each vocabulary term, excluding the term itself."""
    return search.build_thesaurus(QueryContext(spark, folder).concept_model)


def approx_related_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten approximate nearest neighbours per document, without comparing all pairs."""
    return search.related_documents(QueryContext(spark, folder).concept_model)


def approx_search_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top ten documents per logged multi-term request, without scoring all pairs."""
    ctx = QueryContext(spark, folder)
    return search.approximate_docs_for_query(
        ctx.concept_model, ctx.requests(DOCS_FOR_QUERY), "request_id"
    )


def answer_search_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact results for logged requests of all four kinds, using a saved model's indexes."""
    ctx = QueryContext(spark, folder)
    requests = (
        ctx.table("search_log")
        .select("request_id", "kind", "phrase", "terms")
        .distinct()
    )
    return search.answer(
        ctx.indexed_concept_model(*search.SPACES), requests, "request_id"
    )


def keyword_search_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by TF-IDF per logged multi-term request, using stored posting lists."""
    ctx = QueryContext(spark, folder)
    return search.keyword_search(
        ctx.keyword_index, ctx.requests(DOCS_FOR_QUERY), "request_id"
    )


def index_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the recall of both approximate searches against exact search, over all documents and logged queries."""
    ctx = QueryContext(spark, folder)
    model = ctx.indexed_concept_model(
        search.DOCUMENT_DIRECTIONS, search.DOCUMENT_EMBEDDINGS
    )
    related_results = (
        search.related_documents(model, exact=exact) for exact in (False, True)
    )
    query_args = model, ctx.requests(DOCS_FOR_QUERY), "request_id"
    query_results = search.approximate_docs_for_query(
        *query_args
    ), search.docs_for_query(*query_args)
    related_recall = search.measure_recall(*related_results, "doc_id").select(
        lit("related_documents").alias("search"), "*"
    )
    return related_recall.union(
        search.measure_recall(*query_results, "request_id").select(
            lit(DOCS_FOR_QUERY), "*"
        )
    )
