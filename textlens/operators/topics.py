"""Topic classification from editor-assigned labels, and unsupervised document clustering."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrays_zip,
    coalesce,
    col,
    desc_nulls_last,
    get,
    greatest,
    inline_outer,
    lit,
    zip_with,
)

from textlens.functions import sampling, vectors
from textlens.operators import naive_bayes, tfidf
from textlens.operators.dense import mean_vectors
from textlens.operators.lsa import MIN_NORM, unit_vectors
from textlens.operators.naive_bayes import NaiveBayesModel
from textlens.operators.ranking import top_n
from textlens.runtime import broadcast_if_small, checkpoint

UNLABELLED = "unlabelled"
NUM_THEMES = 20


def get_latest_labels(label_history: DataFrame) -> DataFrame:
    """Return each document's latest label as ``doc_id, topic``. Null timestamps are oldest; ties break by code point."""
    valid_labels = label_history.filter(col("topic").isNotNull())
    return top_n(
        valid_labels, ["doc_id"], [desc_nulls_last("labelled_at"), "topic"], 1
    ).select("doc_id", "topic")


def attach_labels(rows: DataFrame, label_history: DataFrame) -> DataFrame:
    """Join each row to its document's latest ``topic``, dropping unlabelled documents."""
    return rows.join(get_latest_labels(label_history), "doc_id")


def classify_by_terms(
    matrix: tfidf.TermMatrix, label_history: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Return ``doc_id, side, topic, predicted, score`` for every document, using naive Bayes on TF-IDF features."""
    labels = split_labels(label_history)
    cols_with_doc_count = {
        "term_ids": array_append("term_ids", naive_bayes.UNSEEN),
        "weights": array_append("weights", 1.0),
    }
    cells = inline_outer(arrays_zip("term_ids", "weights")).alias("feature", "value")
    feature_totals = (
        matrix.rows.join(labels.filter(col("side") == "train"), "doc_id")
        .withColumns(cols_with_doc_count)
        .select(col("topic").alias("label"), cells)
        .groupBy("label", "feature")
        .agg(F.sum("value").alias("total"))
    )
    model = NaiveBayesModel.fit(feature_totals, matrix.vocabulary.count(), smoothing)
    return _join_labels(
        model.predict(matrix.rows.select("doc_id", cells)), labels, "predicted", "score"
    )


def classify_by_concepts(documents: DataFrame, label_history: DataFrame) -> DataFrame:
    """Return ``doc_id, side, topic, predicted`` for every embedded document, using logistic regression.

    Embeddings are L2-normalized, since their magnitude only reflects document length.
    """
    labels = split_labels(label_history)
    unit_embedding = vectors.divide(col("embedding"), greatest("norm", lit(MIN_NORM)))
    # The constant feature acts as the intercept and keeps the vector non-empty when there are no concepts.
    features = documents.select(
        "doc_id", array_to_vector(array_append(unit_embedding, 1.0)).alias("features")
    )
    training = checkpoint(
        features.join(labels.filter(col("side") == "train"), "doc_id")
    )
    topics = [
        row.topic
        for row in naive_bayes.collect_classes(training.select("topic").distinct())
    ]
    topic_names = array(*map(lit, topics)).cast("array<string>")
    if len(topics) < 2:
        return _join_labels(
            features.withColumn("predicted", get(topic_names, 0)), labels, "predicted"
        )
    estimator = LogisticRegression(
        family="multinomial",
        fitIntercept=False,
        standardization=False,
        regParam=0.3 / training.count(),
        tol=1e-3,
    )
    model = estimator.fit(
        training.withColumn("label", array_position(topic_names, col("topic")) - 1)
    )
    predictions = model.transform(features).withColumn(
        "predicted", topic_names[col("prediction").cast("int")]
    )
    return _join_labels(predictions, labels, "predicted")


def cluster(documents: DataFrame, themes: int = NUM_THEMES) -> DataFrame:
    """Run k-means on normalized document embeddings and return ``doc_id, cluster, distance``.

    ``distance`` is measured to the centroid recomputed from the final cluster assignments.
    """
    points = checkpoint(unit_vectors(documents).select("doc_id", "vector"))
    if points.isEmpty():
        return points.select(
            "doc_id", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    features = points.withColumn("features", array_to_vector("vector"))
    estimator = KMeans(k=themes, seed=0, maxIter=50, tol=0.01, predictionCol="cluster")
    assignments = estimator.fit(features).transform(features)
    centroids = checkpoint(
        mean_vectors(assignments, ["cluster"], "vector").withColumnRenamed(
            "vector", "centre"
        )
    )
    offset = zip_with("vector", "centre", lambda x, y: x - y)
    with_centroids = assignments.join(broadcast_if_small(centroids), "cluster")
    return with_centroids.select(
        "doc_id", "cluster", vectors.norm(offset).alias("distance")
    )


def split_labels(label_history: DataFrame) -> DataFrame:
    """Return :func:`get_latest_labels` with a ``side`` column assigning each document to the train or test split."""
    return checkpoint(
        get_latest_labels(label_history).withColumn(
            "side", sampling.side(sampling.sample_hash(col("doc_id")))
        )
    )


def _join_labels(predictions: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    split = coalesce("side", lit(UNLABELLED)).alias("side")
    return predictions.join(labels, "doc_id", "left").select(
        "doc_id", split, "topic", *columns
    )
