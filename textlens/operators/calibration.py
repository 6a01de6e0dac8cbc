"""Probability calibration for review polarity.

Naive Bayes ranks reviews well, but assumes that words are independent and so tends to be overconfident.
A logistic regression maps its log-odds to observed frequencies (Platt, 1999). It is fitted on
out-of-fold predictions, since in-sample predictions are even more overconfident.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asinh, coalesce, col, lit, tanh

from textlens.operators import rating, reviews
from textlens.operators.rating import RatingModel
from textlens.operators.segmentation import Segmenter
from textlens.runtime import checkpoint

# The usual value of 1 adds a million pseudo-counts across the buckets, which over-smooths a small training set.
SMOOTHING = 0.1


def calibrated_polarity(features: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Fit on the training split of stored features and return ``review_id, polarity, p_positive`` for the test split."""
    label = reviews.polarity(col("rating"))
    test_df = rating.on_side(features, "test")
    validation = rating.CrossValidation(features)
    model = RatingModel.fit(
        validation.statistics, segmenter, label=label, smoothing=SMOOTHING
    )
    if len(classes := model.classifier.labels) < 2:
        fallback_probability = float(classes == [reviews.POSITIVE]) if classes else 0.5
        return test_df.select(
            "review_id", "polarity", lit(fallback_probability).alias("p_positive")
        )

    # Both transforms increase monotonically with the log-odds; tanh saturates quickly while asinh keeps growing slowly.
    log_odds = coalesce(col("scores")[1] - col("scores")[0], lit(0.0))
    score_features = array_to_vector(array(tanh(log_odds / 10), asinh(log_odds))).alias(
        "features"
    )
    is_positive = (col("label") == reviews.POSITIVE).cast("double").alias("label")
    calibration_df = checkpoint(
        validation.predict([SMOOTHING], label).select(score_features, is_positive)
    )
    calibrator = LogisticRegression(regParam=1e-4, tol=1e-4).fit(calibration_df)

    scored = model.predict(test_df, "review_id", "polarity").select(
        "review_id", "polarity", score_features
    )
    p_positive = vector_to_array("probability")[1].alias("p_positive")
    return calibrator.transform(scored).select("review_id", "polarity", p_positive)
