"""Streaming jobs for new documents and search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from textlens.operators import search, tfidf
from textlens.operators.analysis import Analyzer
from textlens.operators.lsa import ConceptModel
from textlens.runtime import broadcast_if_small, checkpoint
from textlens.sources.store import Commit, Store
from textlens.streaming.delivery import commit_batches, deduplicate_stream


def track_vocabulary(
    documents: DataFrame,
    analyzer: Analyzer,
    store: Store,
    vocab_size: int = tfidf.VOCABULARY_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Update the cumulative ``vocabulary`` table after each batch of ``doc_id, text, added_at`` rows.

    The ``term_totals`` table tracks every term, so terms that enter the vocabulary late have complete counts.
    Counts never decrease, so the only candidates are the previous vocabulary and the terms in the batch.
    """

    def aggregate_term_totals(counts: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("corpus_count", "doc_freq")]
        return counts.groupBy("term").agg(
            *sum_exprs, F.min("first_added").alias("first_added")
        )

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        term_counts = tfidf.explode_term_counts(
            tfidf.filter_by_min_terms(analyzer.bags(batch)), "added_at"
        )
        updated_terms = aggregate_term_totals(
            term_counts.toDF("first_added", "term", "corpus_count").withColumn(
                "doc_freq", lit(1)
            )
        )
        if "term_totals" in store:
            updated_terms = checkpoint(updated_terms)
            updated_terms = aggregate_term_totals(
                store.lookup("term_totals", updated_terms).unionByName(updated_terms)
            )
        candidates = commit.upsert("term_totals", updated_terms, ["term"])
        if candidates.isEmpty() and "vocabulary" in store:
            return
        if "vocabulary" in store:
            unchanged_terms = (
                store.read("vocabulary")
                .drop("term_id", "idf")
                .join(candidates, "term", "left_anti")
            )
            candidates = candidates.unionByName(unchanged_terms)
        vocabulary = tfidf.select_top_vocabulary(candidates, vocab_size)
        columns = ["term_id", "term", "corpus_count", "doc_freq", "idf", "first_added"]
        commit.replace("vocabulary", vocabulary.select(columns))

    return commit_batches(
        documents.select("doc_id", "text", "added_at"), store, write_batch, every
    )


def answer_similar_terms(
    requests: DataFrame, model: ConceptModel, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append ``request_id, phrase, related, scores`` to the ``answers`` table for each similar-terms request.

    Each distinct phrase is scored once per batch. Unknown phrases get empty arrays.
    """

    def write_batch(new_requests: DataFrame, commit: Commit) -> None:
        phrases = (
            new_requests.select("phrase").distinct().withColumn("asked", col("phrase"))
        )
        ranked_terms = sort_array(collect_list(struct("rank", "term", "score")))
        similar_terms = search.similar_terms(model, phrases, "asked")
        terms_by_phrase = similar_terms.groupBy(col("asked").alias("phrase")).agg(
            ranked_terms.alias("best")
        )
        answers = new_requests.join(
            broadcast_if_small(checkpoint(terms_by_phrase)), "phrase", "left"
        ).select(
            "request_id",
            "phrase",
            coalesce("best.term", array()).alias("related"),
            coalesce("best.score", array()).alias("scores"),
        )
        commit.append("answers", answers)

    term_requests = search.filter_by_kind(requests, search.SIMILAR_TERMS)
    return commit_batches(
        deduplicate_stream(term_requests.select("request_id", "phrase"), "request_id"),
        store,
        write_batch,
        every,
    )
