"""Relevance search over a concept model or a TF-IDF matrix.

Requests are a DataFrame with a ``key`` column and either a ``phrase`` (one term or a title) or a list of
``terms``. Matching is exact, with no trimming, lowercasing or lemmatisation. A request with no known
term or title returns no rows; use :func:`unanswered_requests` to list those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    col,
    collect_set,
    count_if,
    explode_outer,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from textlens.operators import tfidf
from textlens.operators.joins import lookup_join
from textlens.operators.lsa import ConceptModel, unit_vectors
from textlens.operators.matching import COPIES, Ranking, exclude_self_matches
from textlens.operators.neighbours import (
    VectorIndex,
    approximate_matches,
    exact_matches,
)
from textlens.operators.postings import KeywordIndex
from textlens.operators.ranking import TOP_N, round_score
from textlens.runtime import checkpoint, run_concurrently, make_temporary_path

SIMILAR_TERMS = "similar_terms"
DOCS_FOR_TERM = "docs_for_term"
SIMILAR_DOCS = "similar_docs"
DOCS_FOR_QUERY = "docs_for_query"

# A model's searchable vector spaces. The first two use cosine similarity; the last uses the dot product.
SPACES = TERM_DIRECTIONS, DOCUMENT_DIRECTIONS, DOCUMENT_EMBEDDINGS = (
    "terms",
    "directions",
    "embeddings",
)

# Sentinel source_id for results that have no source document.
NO_SOURCE = -1


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the requests whose ``kind`` is in ``kinds``."""
    return requests.filter(col("kind").isin(*kinds))


def lookup_terms(vocabulary: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the ``term_id`` and ``corpus_count`` of each request's phrase, or nulls if it is out of vocabulary."""
    known_terms = vocabulary.select(
        col("term").alias("phrase"), "term_id", "corpus_count"
    )
    resolved = lookup_join(requests, known_terms, "phrase", "left")
    return resolved.select(*requests.columns, "term_id", "corpus_count")


def lookup_documents(documents: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Join each request's key to all documents whose title equals its phrase."""
    requested_titles = requests.select(key, col("phrase").alias("title"))
    return lookup_join(documents, requested_titles, "title").select(
        key, *documents.columns
    )


def query_terms(
    vocabulary: DataFrame, requests: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join each request's key to the vocabulary rows for its distinct terms."""
    requested_terms = requests.select(
        key, explode_outer(array_distinct("terms")).alias("term")
    )
    return lookup_join(requested_terms, vocabulary, "term", how)


def query_vectors(vocabulary: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Encode each request as a sparse vector of sorted ``term_ids`` and their IDF ``weights``.

    Duplicate requests with the same key produce one row.
    """
    resolved = query_terms(
        vocabulary.select("term", "term_id", "idf"), requests, key, "left"
    )
    entries = sort_array(
        collect_set(when(col("term_id").isNotNull(), struct("term_id", "idf")))
    )
    return resolved.groupBy(key).agg(
        entries["term_id"].alias("term_ids"), entries["idf"].alias("weights")
    )


def concept_queries(model: ConceptModel, requests: DataFrame, key: str) -> DataFrame:
    """Project each request with at least one known term to a concept-space ``vector``."""
    sparse_vectors = query_vectors(model.vocabulary, requests, key).filter(
        size("term_ids") > 0
    )
    return model.basis.project(sparse_vectors, [key]).select(
        key, col("embedding").alias("vector")
    )


def similar_terms(
    model: ConceptModel, requests: DataFrame, key: str, n: int = TOP_N
) -> DataFrame:
    """Return each phrase's nearest terms, including itself, by cosine similarity between rows of ``V @ S``."""
    matches = _search_exact(
        model, TERM_DIRECTIONS, _term_probes(model.term_vectors, requests, key), n
    )
    return matches.select(key, "rank", "term_id", "term", "score")


def docs_for_term(
    model: ConceptModel, requests: DataFrame, key: str, n: int = TOP_N
) -> DataFrame:
    """Return each phrase's top documents by their entry in ``U @ S @ V.T``. They need not contain the phrase."""
    return _top_documents(model, _direction_probes(model, requests, key), key, n)


def docs_for_query(
    model: ConceptModel, requests: DataFrame, key: str, n: int = TOP_N
) -> DataFrame:
    """Return the top documents for each term list by the IDF-weighted sum of :func:`docs_for_term` scores."""
    return _top_documents(model, concept_queries(model, requests, key), key, n)


def similar_docs(
    model: ConceptModel, requests: DataFrame, key: str, n: int = TOP_N
) -> DataFrame:
    """Return the cosine nearest neighbours of each document (``source_id``) whose title equals the phrase."""
    title_matches = unit_vectors(
        model.documents_titled(requests.select(col("phrase").alias("title")))
    )
    sources = lookup_documents(title_matches, requests, key).select(
        key, col("doc_id").alias("source_id"), "vector"
    )
    return _search_exact(model, DOCUMENT_DIRECTIONS, sources, n).select(
        key, "source_id", "rank", "doc_id", "title", "score"
    )


def answer(
    model: ConceptModel, requests: DataFrame, key: str, n: int = TOP_N
) -> DataFrame:
    """Run any mix of the four request kinds and return ``key, source_id, rank, kind, item_id, name, score``."""

    def to_result_schema(matches: DataFrame, id_col: str, name_col: str) -> DataFrame:
        source_id = (
            col("source_id")
            if "source_id" in matches.columns
            else lit(NO_SOURCE).cast("bigint")
        )
        item_cols = [
            col(id_col).cast("bigint").alias("item_id"),
            col(name_col).alias("name"),
        ]
        return matches.select(
            key, source_id.alias("source_id"), "rank", "kind", *item_cols, "score"
        )

    def with_kind(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumn("kind", lit(kind))

    def search_by_dot_product() -> DataFrame:
        """Score term and query requests in a single pass over the documents."""
        term_probes = with_kind(
            _direction_probes(model, filter_by_kind(requests, DOCS_FOR_TERM), key),
            DOCS_FOR_TERM,
        )
        query_probes = with_kind(
            concept_queries(model, filter_by_kind(requests, DOCS_FOR_QUERY), key),
            DOCS_FOR_QUERY,
        )
        return _search_exact(
            model, DOCUMENT_EMBEDDINGS, term_probes.unionByName(query_probes), n
        )

    term_hits, doc_hits, query_hits = run_concurrently(
        requests.sparkSession,
        lambda: with_kind(
            similar_terms(model, filter_by_kind(requests, SIMILAR_TERMS), key, n),
            SIMILAR_TERMS,
        ),
        lambda: with_kind(
            similar_docs(model, filter_by_kind(requests, SIMILAR_DOCS), key, n),
            SIMILAR_DOCS,
        ),
        search_by_dot_product,
    )
    documents = to_result_schema(doc_hits, "doc_id", "title").unionByName(
        to_result_schema(query_hits, "doc_id", "title")
    )
    return documents.unionByName(to_result_schema(term_hits, "term_id", "term"))


def unanswered_requests(requests: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Return the requests that have no results, with a ``reason``."""
    is_known_kind = col("kind").isin(
        SIMILAR_TERMS, DOCS_FOR_TERM, SIMILAR_DOCS, DOCS_FOR_QUERY
    )
    reason = when(is_known_kind, "unknown to the model").otherwise("unknown kind")
    return requests.join(results.select(key), key, "left_anti").withColumn(
        "reason", reason
    )


def keyword_search(
    index: KeywordIndex, requests: DataFrame, key: str, n: int = TOP_N
) -> DataFrame:
    """Return the top documents for each term list by the sum of ``idf * weight`` over the ``matched`` terms."""
    return index.best_documents(query_vectors(index.vocabulary, requests, key), key, n)


def compare_search(
    model: ConceptModel,
    matrix: tfidf.TermMatrix,
    requests: DataFrame,
    key: str,
    n: int = TOP_N,
) -> DataFrame:
    """Measure the overlap between :func:`docs_for_query` and :func:`keyword_search` results for each request.

    ``latent_hits`` counts the documents that contain no query term, which only concept search can find.
    """
    queries = query_vectors(matrix.vocabulary, requests, key).select(
        key, col("term_ids").alias("asked")
    )
    concept_results = checkpoint(
        docs_for_query(model, requests, key, n).select(key, "doc_id").join(queries, key)
    )
    concept_hits = lookup_join(matrix.rows, concept_results, "doc_id").select(
        key, "doc_id", (~arrays_overlap("term_ids", "asked")).alias("latent")
    )
    counts = {
        "concept_hits": F.count("latent"),
        "keyword_hits": F.count("matched"),
        "shared_hits": count_if(col("latent").isNotNull() & col("matched").isNotNull()),
        "latent_hits": count_if("latent"),
    }
    index = KeywordIndex.build(matrix, make_temporary_path(requests.sparkSession))
    overlap = (
        concept_hits.join(
            keyword_search(index, requests, key, n), [key, "doc_id"], "full"
        )
        .groupBy(key)
        .agg(*[count.cast("int").alias(name) for name, count in counts.items()])
    )
    return (
        queries.select(key, size("asked").alias("known_terms"))
        .join(overlap, key, "left")
        .fillna(0, list(counts))
    )


def build_thesaurus(model: ConceptModel, n: int = TOP_N) -> DataFrame:
    """Return each term's ``n`` nearest neighbours by cosine similarity, excluding the term itself."""
    matches = _search_exact(
        model,
        TERM_DIRECTIONS,
        model.term_vectors.toDF("own_id", "own_term", "vector"),
        n + 1,
    )
    neighbours = exclude_self_matches(
        matches, "own_id", get_space_ranking(TERM_DIRECTIONS, n)
    )
    return neighbours.select(
        col("own_term").alias("term"), "rank", col("term").alias("neighbour"), "score"
    )


def related_documents(
    model: ConceptModel, n: int = TOP_N, *, exact: bool = False
) -> DataFrame:
    """Return each document's ``n`` cosine nearest neighbours, excluding itself. May miss a few unless ``exact``."""
    documents = get_space_items(model, DOCUMENT_DIRECTIONS).select(
        col("doc_id").alias("own_id"), "vector"
    )
    matches = (_search_exact if exact else _search_approximate)(
        model, DOCUMENT_DIRECTIONS, documents, n + 1
    )
    neighbours = exclude_self_matches(
        matches.drop("title"), "own_id", get_space_ranking(DOCUMENT_DIRECTIONS, n)
    )
    pair_cols = (
        col("own_id").alias("doc_id"),
        "rank",
        col("doc_id").alias("neighbour_id"),
    )
    return neighbours.select(*pair_cols, _rounded_score("score"))


def approximate_docs_for_query(
    model: ConceptModel, requests: DataFrame, key: str, n: int = TOP_N
) -> DataFrame:
    """Approximate :func:`docs_for_query` for query logs too large for exact search. May miss a few top results."""
    queries = checkpoint(
        query_vectors(model.vocabulary, requests, key).filter(size("term_ids") > 0)
    )
    queries = queries.withColumn("term_set", sha2(col("term_ids").cast("string"), 256))
    distinct = queries.groupBy("term_set", "term_ids", "weights").agg(
        F.count("*").alias(COPIES)
    )
    probes = model.basis.project(distinct, ["term_set"]).select(
        "term_set", COPIES, col("embedding").alias("vector")
    )
    matches = _search_approximate(model, DOCUMENT_EMBEDDINGS, probes, n).drop("title")
    return lookup_join(queries, matches, "term_set").select(
        key, "rank", "doc_id", _rounded_score("score")
    )


def measure_recall(results: DataFrame, ground_truth: DataFrame, key: str) -> DataFrame:
    """Return ``probes, rows, hits, recall`` for approximate results. A hit must reach its probe's lowest exact score."""
    min_scores = ground_truth.groupBy(key).agg(
        F.min(round_score(col("score"))).alias("floor")
    )
    is_hit = round_score(col("score")) >= col("floor")
    counts = results.join(min_scores, key).agg(
        count_if(col("rank") == 1), F.count("*"), count_if(is_hit)
    )
    return counts.toDF("probes", "rows", "hits").withColumn(
        "recall", try_divide("hits", "rows")
    )


def get_space_items(model: ConceptModel, space: str) -> DataFrame:
    """Return the IDs, names and vectors for one of the model's :data:`SPACES`."""
    if space == TERM_DIRECTIONS:
        return model.term_vectors
    if space == DOCUMENT_DIRECTIONS:
        return model.document_vectors("doc_id", "title")
    return model.documents.select("doc_id", "title", col("embedding").alias("vector"))


def get_space_ranking(space: str, n: int) -> Ranking:
    """Return the ranking for a vector space, breaking ties by lower term ID or higher document ID."""
    return (
        Ranking("term_id", n, higher_id_first=False)
        if space == TERM_DIRECTIONS
        else Ranking("doc_id", n)
    )


def _search_exact(
    model: ConceptModel, space: str, probes: DataFrame, n: int
) -> DataFrame:
    if index := _find_index(model, space, n):
        return index.exact(probes, n)
    return exact_matches(
        probes, get_space_items(model, space), get_space_ranking(space, n)
    )


def _search_approximate(
    model: ConceptModel, space: str, probes: DataFrame, n: int
) -> DataFrame:
    if (index := _find_index(model, space, n)) and index.is_tuned:
        return index.approximate(probes, n)
    return approximate_matches(
        probes, get_space_items(model, space), get_space_ranking(space, n)
    )


def _find_index(model: ConceptModel, space: str, n: int) -> VectorIndex | None:
    index = model.indexes.get(space)
    return index if index and n <= index.ranking.n else None


def _rounded_score(score_col: str) -> Column:
    """Round a score to the precision used for ranking, so sorting the output gives the same order."""
    return round_score(col(score_col)).alias(score_col)


def _term_probes(terms: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    return lookup_join(
        terms, requests.select(key, col("phrase").alias("term")), "term"
    ).select(key, "vector")


def _direction_probes(model: ConceptModel, requests: DataFrame, key: str) -> DataFrame:
    return _term_probes(
        model.terms.withColumnRenamed("direction", "vector"), requests, key
    )


def _top_documents(
    model: ConceptModel, probes: DataFrame, key: str, n: int
) -> DataFrame:
    return _search_exact(model, DOCUMENT_EMBEDDINGS, probes, n).select(
        key, "rank", "doc_id", "title", "score"
    )
