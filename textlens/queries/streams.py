"""Queries that replay a table as a stream of micro-batches and return the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import films
from textlens.operators.rating import RatingModel
from textlens.operators.search import DOCS_FOR_QUERY
from textlens.plans.page_table import PageTable
from textlens.queries.warehouse import QueryContext
from textlens.streaming import corpus, reviews, wiki


def stream_review_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated labelled reviews with their first-seen timestamps."""
    ctx = QueryContext(spark, folder)
    store = ctx.store("intake")
    reviews.take_in_reviews(ctx.feed("review_lines").stream(), store).awaitTermination()
    return store.read("reviews")


def stream_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating model published after the last batch of review lines."""
    ctx = QueryContext(spark, folder)
    store = ctx.store("model")
    reviews.train_continuously(
        ctx.feed("review_lines").stream(), ctx.segmenter, store
    ).awaitTermination()
    return RatingModel.load(spark, store.path).as_table()


def stream_classify_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Predict one rating for each incoming post."""
    ctx = QueryContext(spark, folder)
    store = ctx.store("predictions")
    reviews.classify_posts(
        ctx.feed("unrated_reviews").stream(), ctx.saved_rating_model, store
    ).awaitTermination()
    return store.read("predictions")


def stream_film_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment counts by film and posting date, including late-arriving posts."""
    ctx = QueryContext(spark, folder)
    store = ctx.store("sentiment")
    reviews.aggregate_daily_film_counts(
        ctx.feed("unrated_reviews").stream(), ctx.saved_rating_model, store
    ).awaitTermination()
    return films.daily_sentiment(store.read("film_days"))


def stream_page_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each page in the edit feed."""
    ctx = QueryContext(spark, folder)
    table = PageTable(spark, ctx.output("pages"))
    wiki.merge_edit_stream(ctx.feed("page_edits").stream(), table).awaitTermination()
    return wiki.get_pages_with_revision_counts(table)


def stream_saved_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-matching page revisions for each standing multi-term query."""
    ctx = QueryContext(spark, folder)
    store = ctx.store("matches")
    edits = ctx.feed("page_edits").stream()
    queries = ctx.probes(DOCS_FOR_QUERY)
    model = ctx.saved_concept_model
    wiki.match_standing_queries(
        edits, queries, "probe_id", model, ctx.analyzer, store
    ).awaitTermination()
    return store.read("matches")


def stream_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vocabulary and IDF weights published after the last batch of documents."""
    ctx = QueryContext(spark, folder)
    store = ctx.store("vocabulary")
    corpus.track_vocabulary(
        ctx.feed("corpus_docs", "added_at").stream(), ctx.analyzer, store
    ).awaitTermination()
    return store.read("vocabulary")


def stream_similar_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return similar terms for each incoming request."""
    ctx = QueryContext(spark, folder)
    store = ctx.store("answers")
    corpus.answer_similar_terms(
        ctx.feed("search_log").stream(), ctx.saved_concept_model, store
    ).awaitTermination()
    return store.read("answers")
