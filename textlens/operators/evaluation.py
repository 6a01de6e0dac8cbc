"""Evaluation metrics for classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    try_divide,
)


def accuracy(
    predictions: DataFrame, label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total``, ``correct`` and ``accuracy`` (null for empty input). Null predictions count as incorrect."""
    correct = count_if(col("predicted") == col(label))
    counts = predictions.groupBy(*group_cols).agg(
        count("*").alias("total"), correct.alias("correct")
    )
    return counts.withColumn("accuracy", try_divide("correct", "total"))


def confusion_matrix(
    predictions: DataFrame, label: str, classes: Sequence
) -> DataFrame:
    """Return the ``count``, ``share_of_label`` and ``share_of_predicted`` for every pair of true and
    predicted classes. On the diagonal, the two shares are recall and precision respectively.
    """
    pairs = predictions.select(label, "predicted").filter(col("predicted").isNotNull())
    labels_df = pairs.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(classes))).alias(label)
    )
    zero_counts = labels_df.select(
        label, explode(lit(list(classes))).alias("predicted"), lit(0).alias("count")
    )
    observed = pairs.withColumn("count", lit(1))
    counts = (
        observed.unionByName(zero_counts)
        .groupBy(label, "predicted")
        .agg(F.sum("count").alias("count"))
    )
    return counts.withColumns(
        {
            "share_of_label": try_divide(
                "count", F.sum("count").over(Window.partitionBy(label))
            ),
            "share_of_predicted": try_divide(
                "count", F.sum("count").over(Window.partitionBy("predicted"))
            ),
        }
    )


def compare_settings(
    predictions: DataFrame, label: str, param_col: str, values: Sequence[float]
) -> DataFrame:
    """Compute :func:`accuracy` for each value of a hyperparameter.

    ``best`` flags the value with the most correct predictions, with ties broken by the lowest value.
    """
    param_grid = predictions.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(values))).alias(param_col)
    )
    scored = param_grid.join(
        accuracy(predictions, label, [param_col]), param_col, "left"
    ).fillna(0, ["total", "correct"])
    return scored.withColumn(
        "best", row_number().over(Window.orderBy(desc("correct"), param_col)) == 1
    )
