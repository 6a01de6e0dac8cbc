"""Streaming jobs for rated review lines and unrated posts.

Each function starts a query that writes to ``store``; see :func:`~textlens.streaming.delivery.commit_batches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from textlens.operators import films, rating, reviews
from textlens.operators.rating import RatingModel
from textlens.operators.segmentation import Segmenter
from textlens.sources.lines import is_single_line
from textlens.sources.store import Commit, Store
from textlens.streaming.delivery import commit_batches, deduplicate_stream


def take_in_reviews(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert deduplicated labelled lines into the ``reviews`` table and malformed lines into ``quarantine``.

    The store keeps the earliest ``first_seen`` of each line, even if duplicates arrive out of order, so
    batches do not need to read historical data and the query is stateless.
    """
    key = ["review_id"]
    aggregations = {"first_seen": "min"}

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        unique_lines = (
            batch.groupBy("line")
            .agg(F.min("received_at").alias("first_seen"))
            .select(reviews.review_id(), "*")
        )
        is_valid = is_single_line(col("line")) & reviews.is_well_formed()
        labelled = reviews.select_by_rating(
            reviews.parse_rated_lines(unique_lines.filter(is_valid))
        )
        commit.upsert(
            "reviews",
            labelled.select(*key, "rating", "polarity", "text", "first_seen"),
            key,
            aggregations,
        )
        commit.upsert(
            "quarantine",
            unique_lines.filter(~is_valid).fillna("", key),
            key,
            aggregations,
        )

    return commit_batches(
        lines.select("line", "received_at"), store, write_batch, every
    )


def train_continuously(
    lines: DataFrame, segmenter: Segmenter, store: Store, every: str | None = None
) -> StreamingQuery:
    """After each batch, publish a :class:`RatingModel` trained on all lines received so far.

    Raw counts are accumulated per bucket and weighted only when the model is fitted, so the latest IDF
    applies to earlier reviews without reprocessing them.
    """

    def write_batch(new_reviews: DataFrame, commit: Commit) -> None:
        statistics = rating.rating_statistics(rating.featurize(new_reviews, segmenter))
        if "statistics" in store:
            statistics = _merge_counts(
                statistics, store.read("statistics"), ["side", "rating", "bucket"]
            )
        RatingModel.fit(commit.replace("statistics", statistics), segmenter).write(
            commit
        )

    lines_with_id = lines.filter(is_single_line(col("line"))).select(
        reviews.review_id(), "line"
    )
    labelled = reviews.select_by_rating(reviews.parse_rated_lines(lines_with_id))
    return commit_batches(
        deduplicate_stream(labelled.drop("polarity"), "review_id"),
        store,
        write_batch,
        every,
    )


def classify_posts(
    posts: DataFrame, model: RatingModel, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append one row per post to the ``predictions`` table, even if the post arrives late or is duplicated."""

    def write_batch(new_posts: DataFrame, commit: Commit) -> None:
        commit.append("predictions", model.classify(new_posts, ["post_id"]))

    unique_posts = deduplicate_stream(
        posts.select("post_id", "film_id", "received_at", "text"), "post_id"
    )
    return commit_batches(unique_posts, store, write_batch, every)


def aggregate_daily_film_counts(
    posts: DataFrame, model: RatingModel, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain daily counts per film in the ``film_days`` table. Posts count towards their event date, however late."""

    def write_batch(new_posts: DataFrame, commit: Commit) -> None:
        counts = films.daily_counts(model.classify(new_posts, ["post_id"]))
        commit.upsert(
            "film_days",
            counts,
            films.FILM_DAY,
            dict.fromkeys(counts.drop(*films.FILM_DAY).columns, "sum"),
        )

    valid_posts = posts.dropna(subset=["film_id", "posted_at"])
    unique_posts = deduplicate_stream(
        valid_posts.select("post_id", "film_id", "posted_at", "received_at", "text"),
        "post_id",
    )
    return commit_batches(unique_posts, store, write_batch, every)


def _merge_counts(
    new_counts: DataFrame, stored_counts: DataFrame, key: list[str]
) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in new_counts.columns if name not in key
    ]
    return stored_counts.unionByName(new_counts).groupBy(*key).agg(*sum_exprs)
