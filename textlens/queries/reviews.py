"""Queries that clean, segment and featurize film reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textlens.operators import (
    analysis,
    hashing,
    keywords,
    rating,
    reviews,
    tfidf,
    word_discovery,
)
from textlens.operators.lsa import ConceptModel
from textlens.operators.segmentation import Segmenter
from textlens.queries.warehouse import QueryContext
from textlens.runtime import checkpoint
from textlens.sources.lines import read_lines

MIN_DOC_FREQ = 5


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of the review files."""
    return read_lines(spark, QueryContext(spark, folder).review_files)


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the lines of the review files and count the occurrences of each."""
    return reviews.distinct_lines(scan_text_lines(spark, folder))


def parse_rated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the review lines and parse those with two fields into rating and text."""
    lines = reviews.distinct_lines(QueryContext(spark, folder).table("review_lines"))
    return reviews.parse_rated_lines(lines.drop("copies"))


def select_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled reviews, where ratings 1 to 3 are negative and 5 is positive."""
    return QueryContext(spark, folder).labelled_reviews


def rating_set_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of labelled reviews per rating, to show class imbalance."""
    return reviews.rating_set_sizes(QueryContext(spark, folder).labelled_reviews)


def preview_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 10 negative and 10 positive reviews for manual inspection."""
    sampled_reviews = reviews.sample_reviews(
        QueryContext(spark, folder).labelled_reviews
    )
    return sampled_reviews.select("polarity", "slot", "review_id", "rating", "text")


def review_intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and rejected crawled lines per film, with rejections broken down by reason."""
    return reviews.ingestion_report(QueryContext(spark, folder).table("review_lines"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each review to the train or test set using a deterministic 70/30 split."""
    return reviews.split(
        QueryContext(spark, folder).labelled_reviews.select("review_id", "rating")
    )


def segment_words(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each unrated post into words by longest match."""
    ctx = QueryContext(spark, folder)
    return ctx.segmenter.segment(ctx.posts, ["post_id"]).select("post_id", "words")


def segment_words_smart(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each unrated post, preferring fewer words of similar length.

    The ``differs`` column flags posts whose result differs from longest-match segmentation.
    """
    ctx = QueryContext(spark, folder)
    longest_match = ctx.segmenter.segment(ctx.posts, ["post_id"], name="longest")
    segmented = Segmenter(ctx.table("han_words"), smart=True).segment(
        longest_match, ["post_id"]
    )
    return segmented.select(
        "post_id", "words", (col("words") != col("longest")).alias("differs")
    )


def discover_han_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate words in the labelled reviews that are missing from the dictionary."""
    ctx = QueryContext(spark, folder)
    return word_discovery.discover_words(ctx.labelled_reviews, ctx.table("han_words"))


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's word counts by hash bucket."""
    ctx = QueryContext(spark, folder)
    return hashing.bucket_counts(
        rating.featurize(ctx.labelled_reviews, ctx.segmenter), "review_id"
    )


def review_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's hashed TF-IDF weights and rating."""
    ctx = QueryContext(spark, folder)
    counts = hashing.bucket_counts(ctx.review_features, "review_id", "rating")
    weighted = rating.BucketWeights.fit(ctx.review_statistics).weigh(counts)
    return weighted.select("review_id", "bucket", "rating", "weight")


def review_idf_min_df(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the IDF of each hash bucket, setting it to zero for buckets found in fewer than five reviews."""
    ctx = QueryContext(spark, folder)
    statistics = hashing.bucket_statistics(
        rating.featurize(ctx.labelled_reviews, ctx.segmenter)
    )
    return hashing.bucket_idf(checkpoint(statistics), MIN_DOC_FREQ)


def film_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most distinctive words in each film's reviews."""
    ctx = QueryContext(spark, folder)
    film_reviews = reviews.film_reviews(ctx.table("review_lines"))
    return keywords.group_keywords(
        ctx.segmenter.segment(film_reviews, ["film_id", "text"]), "film_id"
    )


def review_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 LSA concepts in the reviews, each with its 10 highest-weighted words."""
    ctx = QueryContext(spark, folder)
    key_cols = ["review_id"]
    review_terms = ctx.segmenter.segment(
        ctx.labelled_reviews, key_cols, name="terms"
    ).select(*key_cols, "terms")
    model = ConceptModel.fit(
        tfidf.fit_tfidf_matrix(analysis.count_terms(review_terms), key=key_cols),
        key=key_cols,
    )
    return model.top_terms().select(
        "concept", "rank", "sigma", col("term").alias("word"), "weight"
    )
