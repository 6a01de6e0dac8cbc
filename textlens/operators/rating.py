"""Review rating prediction with naive Bayes on hashed TF-IDF features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode_outer, lit, pmod, when

from textlens.operators import hashing, naive_bayes, reviews
from textlens.operators.naive_bayes import NaiveBayesModel
from textlens.operators.ranking import TOP_N, by_score, top_n
from textlens.operators.segmentation import Segmenter
from textlens.runtime import broadcast_if_small, checkpoint
from textlens.sources.store import Commit, Store

SMOOTHING = 1.0
FOLDS = 5


def featurize(labelled: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Replace ``text`` with hashed word counts, and add the sampling hash (``draw``) and split (``side``)."""
    return reviews.split(
        hashing.hash_words(segmenter.segment(labelled, ["review_id"]).drop("text"))
    )


def rating_statistics(features: DataFrame) -> DataFrame:
    """Compute bucket statistics per split and rating, the sufficient statistics for :meth:`RatingModel.fit`."""
    return hashing.bucket_statistics(features, ["side", "rating"])


def on_side(df: DataFrame, split: str) -> DataFrame:
    """Filter to the 'train' or 'test' split."""
    return df.filter(col("side") == split)


class BucketWeights:
    """IDF weights of hash buckets.

    :ivar table: ``bucket, doc_freq, idf`` for the buckets in use.
    :ivar documents: the number of documents that the weights were fitted on.
    """

    def __init__(self, table: DataFrame, documents: int):
        self.table = table
        self.documents = documents

    @classmethod
    def fit(cls, statistics: DataFrame) -> BucketWeights:
        return cls(hashing.bucket_idf(statistics), hashing.document_count(statistics))

    @cached_property
    def _lookup(self) -> DataFrame:
        return broadcast_if_small(
            self.table.select("bucket", "idf"), max_bytes=hashing.BUCKETS * 24
        )

    def weigh(self, counts: DataFrame) -> DataFrame:
        """Replace ``tf`` with the TF-IDF ``weight``."""
        idf = coalesce("idf", lit(math.log(self.documents + 1)))
        return (
            counts.join(self._lookup, "bucket", "left")
            .withColumn("weight", col("tf") * idf)
            .drop("tf", "idf")
        )


class RatingModel:
    """A review classifier, with the IDF weights and the dictionary used to build its features."""

    def __init__(
        self, classifier: NaiveBayesModel, weights: BucketWeights, segmenter: Segmenter
    ):
        self.classifier = classifier
        self.weights = weights
        self.segmenter = segmenter

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        segmenter: Segmenter,
        *,
        label: Column | None = None,
        smoothing: float = SMOOTHING,
        idf_from_test_side: bool = True,
    ) -> RatingModel:
        """Fit on the training split of stored :func:`rating_statistics`.

        :param label: the class label, as an expression over ``rating``. Defaults to the rating itself.
        :param idf_from_test_side: include the text of held-out reviews in the IDF. Their labels are never used.
        """
        training = on_side(statistics, "train")
        weights = BucketWeights.fit(statistics if idf_from_test_side else training)
        totals = _class_totals(_with_label(training, label), weights)
        return cls(
            NaiveBayesModel.fit(totals, hashing.BUCKETS, smoothing), weights, segmenter
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load the latest model saved to ``path``."""
        store = Store(spark, path)
        classifier = NaiveBayesModel(store.read("classifier"), hashing.BUCKETS)
        weights = BucketWeights(store.read("idf"), store.properties["documents"])
        return cls(
            classifier,
            weights,
            Segmenter(store.read("dictionary"), smart=store.properties["smart"]),
        )

    def save(self, path: str) -> None:
        """Save the model to ``path`` atomically."""
        with Store(self.weights.table.sparkSession, path).commit() as commit:
            self.write(commit)

    def write(self, commit: Commit) -> RatingModel:
        """Write the model to a commit, which may include other tables. Return a model backed by the written data."""
        commit.properties.update(
            documents=self.weights.documents, smart=self.segmenter.smart
        )
        commit.replace("dictionary", self.segmenter.dictionary)
        classifier = NaiveBayesModel(
            commit.replace("classifier", self.classifier.table), hashing.BUCKETS
        )
        weights = BucketWeights(
            commit.replace("idf", self.weights.table), self.weights.documents
        )
        return RatingModel(classifier, weights, self.segmenter)

    def as_table(self) -> DataFrame:
        """Return ``rating, bucket, log_prior, log_theta``. Bucket -1 represents all buckets unseen for a rating."""
        return self.classifier.table.withColumnsRenamed(
            {"label": "rating", "feature": "bucket"}
        )

    def predict(
        self, features: DataFrame, *columns: str, apply_idf: bool = True
    ) -> DataFrame:
        """Return ``columns``, which must form a unique key, with the ``predicted`` class, ``score`` and ``scores``."""
        counts = hashing.bucket_counts(features, *columns, keep_wordless=True)
        weighted = (
            self.weights.weigh(counts)
            if apply_idf
            else counts.withColumnRenamed("tf", "weight")
        )
        return self.classifier.predict(_as_cells(weighted))

    def classify(
        self, texts: DataFrame, key: Sequence[str], *, apply_idf: bool = False
    ) -> DataFrame:
        """Replace each row's ``text`` with its ``predicted`` class and ``score``. ``key`` must be unique.

        New text is scored on raw word counts unless ``apply_idf`` weights it like the training set.
        """
        columns = texts.drop("text").columns
        features = hashing.hash_words(self.segmenter.segment(texts, key))
        return self.predict(features, *columns, apply_idf=apply_idf).select(
            *columns, "predicted", "score"
        )

    def indicative_words(self, words: DataFrame, n: int = TOP_N) -> DataFrame:
        """Rank distinct ``word`` rows by their bucket's margin over all other classes; keep the top ``n`` per class."""
        hashed = hashing.hash_words(words.withColumn("words", array("word")))
        margins = self.classifier.margins(
            hashed.select("word", explode_outer("buckets").alias("feature"))
        )
        best = top_n(margins, ["label"], [by_score("margin"), "word"], n)
        return best.select(
            col("label").alias("rating"),
            "rank",
            "word",
            col("feature").alias("bucket"),
            "margin",
        )


class CrossValidation:
    """Out-of-fold predictions for the training split of stored features, which are scanned twice in total.

    :ivar statistics: :func:`rating_statistics`, additionally grouped by ``fold``.
    """

    def __init__(self, features: DataFrame, num_folds: int = FOLDS):
        self._folds = num_folds
        self._features = features.withColumn(
            "fold", pmod("draw", lit(num_folds)).cast("int")
        )
        self.statistics = checkpoint(
            hashing.bucket_statistics(self._features, ["side", "rating", "fold"])
        )

    def predict(
        self, smoothings: Sequence[float], label: Column | None = None
    ) -> DataFrame:
        """Return ``review_id, label, fold, smoothing`` with the prediction of a model trained on the other folds."""
        weights = BucketWeights.fit(self.statistics)
        totals = _class_totals(
            _with_label(on_side(self.statistics, "train"), label), weights, "fold"
        )
        training = _with_label(on_side(self._features, "train"), label)
        weighted = weights.weigh(
            hashing.bucket_counts(
                training, "review_id", "label", "fold", keep_wordless=True
            )
        )
        return naive_bayes.cross_predict(
            _as_cells(weighted), totals, hashing.BUCKETS, self._folds, smoothings
        )


def _with_label(df: DataFrame, label: Column | None) -> DataFrame:
    return df.withColumn("label", col("rating") if label is None else label)


def _class_totals(
    statistics: DataFrame, weights: BucketWeights, *group_cols: str
) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("tf", "documents")]
    totals = statistics.groupBy(*group_cols, "label", "bucket").agg(*sums)
    is_review_count = col("bucket") == hashing.ANY_BUCKET
    return weights.weigh(totals).select(
        *group_cols,
        "label",
        when(is_review_count, naive_bayes.UNSEEN)
        .otherwise(col("bucket"))
        .alias("feature"),
        when(is_review_count, col("documents")).otherwise(col("weight")).alias("total"),
    )


def _as_cells(weighted: DataFrame) -> DataFrame:
    return weighted.withColumnsRenamed({"bucket": "feature", "weight": "value"})
