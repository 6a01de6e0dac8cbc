"""Queries that train, evaluate and apply review rating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from textlens.operators import calibration, evaluation, films, hashing, rating, reviews
from textlens.operators.rating import RatingModel
from textlens.plans import reviews as review_jobs
from textlens.queries.warehouse import QueryContext
from textlens.runtime import checkpoint

SMOOTHING_GRID = (0.01, 0.1, 1.0, 10.0)


def train_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trained rating model as a table of log probabilities."""
    return QueryContext(spark, folder).rating_model.as_table()


def predict_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual rating of each review in the test set."""
    ctx = QueryContext(spark, folder)
    predictions = ctx.rating_model.predict(
        rating.on_side(ctx.review_features, "test"), "review_id", "rating"
    )
    return predictions.select("review_id", "rating", "predicted", "score")


def accuracy_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy on the train and test splits; a large gap indicates overfitting."""
    ctx = QueryContext(spark, folder)
    predictions = ctx.rating_model.predict(
        ctx.review_features, "review_id", "side", "rating"
    )
    return evaluation.accuracy(predictions, "rating", ["side"])


def holdout_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confusion matrix for the test set, with recall and precision."""
    confusion_matrix = evaluation.confusion_matrix(
        predict_holdout(spark, folder), "rating", reviews.RATINGS
    )
    return confusion_matrix.withColumnsRenamed(
        {"count": "reviews", "share_of_label": "share_of_rating"}
    )


def review_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the review files, save it, and return its test accuracy."""
    ctx = QueryContext(spark, folder)
    return review_jobs.train_classifier(
        spark, ctx.review_files, ctx.table("han_words"), ctx.output("model")
    )


def compare_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the test accuracy of models trained with longest-match and smart segmentation."""
    ctx = QueryContext(spark, folder)
    return review_jobs.compare_segmentations(
        spark, ctx.review_files, ctx.table("han_words")
    )


def classify_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model from the review files, then write and return its predictions for unrated posts."""
    ctx = QueryContext(spark, folder)
    review_jobs.train_classifier(
        spark, ctx.review_files, ctx.table("han_words"), ctx.output("model")
    )
    return review_jobs.classify_posts(
        ctx.output("model"), ctx.table("unrated_reviews"), ctx.output("predictions")
    )


def classify_weighted_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a rating for each unrated post, applying the same IDF weighting as in training."""
    ctx = QueryContext(spark, folder)
    return ctx.rating_model.classify(ctx.posts, ["post_id"], apply_idf=True)


def film_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each film's share of positive reviews from actual and predicted ratings."""
    ctx = QueryContext(spark, folder)
    rated_reviews = reviews.film_reviews(ctx.table("review_lines"))
    return films.film_sentiment(
        rated_reviews, ctx.rating_model.classify(ctx.posts, ["post_id"])
    )


def polarity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the polarity and positive-class probability of each review in the test set."""
    ctx = QueryContext(spark, folder)
    model = RatingModel.fit(
        ctx.review_statistics, ctx.segmenter, label=reviews.polarity(col("rating"))
    )
    predictions = model.predict(
        rating.on_side(ctx.review_features, "test"), "review_id", "polarity"
    )
    p_positive = model.classifier.probability(reviews.POSITIVE).alias("p_positive")
    return predictions.select("review_id", "polarity", "predicted", p_positive)


def calibrated_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calibrated positive-class probability of each review in the test set."""
    ctx = QueryContext(spark, folder)
    return calibration.calibrated_polarity(ctx.review_features, ctx.segmenter)


def tune_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five-fold cross-validation accuracy for each value in ``SMOOTHING_GRID``."""
    predictions = rating.CrossValidation(
        QueryContext(spark, folder).review_features
    ).predict(SMOOTHING_GRID)
    cv_results = evaluation.compare_settings(
        predictions, "label", "smoothing", SMOOTHING_GRID
    )
    return cv_results.withColumnRenamed("total", "reviews")


def indicative_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most discriminative training words for each rating."""
    ctx = QueryContext(spark, folder)
    segmented = ctx.segmenter.segment(
        reviews.split(ctx.labelled_reviews), ["review_id"]
    )
    segmented = checkpoint(segmented.select("side", "rating", "words"))
    model = RatingModel.fit(
        checkpoint(rating.rating_statistics(hashing.hash_words(segmented))),
        ctx.segmenter,
    )
    training_words = rating.on_side(segmented, "train").select(
        explode("words").alias("word")
    )
    return model.indicative_words(training_words.distinct())
