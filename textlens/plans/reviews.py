"""Jobs that train a rating model on review files and apply it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from textlens.operators import evaluation, hashing, rating, reviews
from textlens.operators.rating import SMOOTHING, RatingModel
from textlens.operators.segmentation import Segmenter
from textlens.plans.inputs import require_path
from textlens.runtime import checkpoint
from textlens.sources.lines import read_lines
from textlens.sources.store import Store


def train_classifier(
    spark: SparkSession,
    review_path: str,
    dictionary: DataFrame,
    model_folder: str,
    *,
    smoothing: float = SMOOTHING,
    strict: bool = True,
    smart: bool = False,
) -> DataFrame:
    """Train on 70% of the ``<rating> <text>`` lines at ``review_path``, test on the rest, and save the model.

    Returns the ``evaluation`` table saved with the model: ``train_rows, test_rows, correct, accuracy``.
    """
    lines = read_lines(spark, require_path(spark, review_path, "the review files"))
    segmenter = Segmenter(dictionary, smart=smart)
    features = checkpoint(
        rating.featurize(reviews.labelled_reviews(lines, strict), segmenter)
    )
    statistics = checkpoint(rating.rating_statistics(features))
    train_rows = lit(hashing.document_count(rating.on_side(statistics, "train"))).cast(
        "bigint"
    )
    with Store(spark, model_folder).commit() as commit:
        model = RatingModel.fit(statistics, segmenter, smoothing=smoothing).write(
            commit
        )
        metrics = evaluation.accuracy(
            model.predict(rating.on_side(features, "test"), "review_id", "rating"),
            "rating",
        )
        report = metrics.select(
            train_rows.alias("train_rows"),
            col("total").alias("test_rows"),
            "correct",
            "accuracy",
        )
        return commit.replace("evaluation", report)


def compare_segmentations(
    spark: SparkSession, review_path: str, dictionary: DataFrame
) -> DataFrame:
    """Compute the :func:`train_classifier` metrics for each ``segmentation`` mode, 'longest' and 'smart'.

    Also reports ``words``, the token count across all reviews, and ``only_correct``, the number of held-out
    reviews that only that mode's model classifies correctly.
    """
    lines = read_lines(spark, require_path(spark, review_path, "the review files"))
    labelled = checkpoint(reviews.labelled_reviews(lines))
    outcomes = {}
    counts_by_mode = {}
    for mode in ("longest", "smart"):
        segmenter = Segmenter(dictionary, smart=mode == "smart")
        features = checkpoint(rating.featurize(labelled, segmenter))
        statistics = checkpoint(rating.rating_statistics(features))
        word_count = (
            statistics.filter(col("bucket") != hashing.ANY_BUCKET)
            .agg(F.sum("tf"))
            .first()[0]
            or 0
        )
        counts_by_mode[mode] = {
            "words": word_count,
            "train_rows": hashing.document_count(rating.on_side(statistics, "train")),
        }
        predictions = RatingModel.fit(statistics, segmenter).predict(
            rating.on_side(features, "test"), "review_id", "rating"
        )
        outcomes[mode] = predictions.select(
            "review_id", col("predicted").eqNullSafe(col("rating")).alias(mode)
        )

    def build_report(mode: str, other_mode: str) -> Column:
        return struct(
            lit(mode).alias("segmentation"),
            *(
                lit(count).cast("bigint").alias(column)
                for column, count in counts_by_mode[mode].items()
            ),
            F.count("*").alias("test_rows"),
            count_if(mode).alias("correct"),
            count_if(col(mode) & ~col(other_mode)).alias("only_correct"),
            try_divide(count_if(mode), F.count("*")).alias("accuracy"),
        )

    reports = array(
        build_report("longest", "smart"), build_report("smart", "longest")
    ).alias("reports")
    return (
        outcomes["longest"]
        .join(outcomes["smart"], "review_id")
        .agg(reports)
        .select(inline("reports"))
    )


def classify_posts(
    model_folder: str, posts: DataFrame, output_path: str, *, apply_idf: bool = False
) -> DataFrame:
    """Classify deduplicated posts and write the ``predictions`` table: ``post_id, film_id, predicted, score``."""
    model = RatingModel.load(posts.sparkSession, model_folder)
    predictions = model.classify(
        reviews.deduplicate_posts(posts), ["post_id"], apply_idf=apply_idf
    )
    with Store(posts.sparkSession, output_path).commit() as commit:
        return commit.replace("predictions", predictions)
