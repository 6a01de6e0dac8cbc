"""Per-film sentiment aggregates from actual and predicted ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from textlens.functions.dates import utc_day
from textlens.operators.reviews import POSITIVE_RATING

FILM_DAY = ("film_id", "day")
LATE_AFTER_MICROS = 24 * 3600 * 10**6


def film_sentiment(rated: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count rated and unrated reviews per non-null film id, with positive counts and the overall positive share."""
    reviews = rated.select("film_id", "rating", lit(True).alias("given")).unionByName(
        predictions.select(
            "film_id", col("predicted").alias("rating"), lit(False).alias("given")
        )
    )
    is_rated = col("given")
    is_positive = col("rating") == POSITIVE_RATING
    return (
        reviews.filter(col("film_id").isNotNull())
        .groupBy("film_id")
        .agg(
            count_if(is_rated).alias("rated"),
            count_if(is_rated & is_positive).alias("rated_positive"),
            count_if(~is_rated).alias("unrated"),
            count_if(~is_rated & is_positive).alias("unrated_positive"),
            (count_if(is_positive) / count("*")).alias("positive_share"),
        )
    )


def daily_counts(predictions: DataFrame) -> DataFrame:
    """Count classified posts per film and UTC posting date. The results are additive across batches."""
    is_late = unix_micros("received_at") - unix_micros("posted_at") > LATE_AFTER_MICROS
    return predictions.groupBy("film_id", utc_day(col("posted_at")).alias("day")).agg(
        count("*").alias("posts"),
        count_if(col("predicted") == POSITIVE_RATING).alias("positive"),
        count_if(is_late).alias("late"),
        F.sum("predicted").alias("rating_sum"),
    )


def daily_sentiment(counts: DataFrame) -> DataFrame:
    """Replace ``rating_sum`` with ``mean_rating`` in the output of :func:`daily_counts`."""
    return counts.withColumn("mean_rating", col("rating_sum") / col("posts")).drop(
        "rating_sum"
    )
