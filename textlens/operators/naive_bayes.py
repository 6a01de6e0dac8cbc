"""Multinomial naive Bayes implemented with aggregations and joins (McCallum and Nigam, 1998).

The formulas match MLlib's, but the model is a sparse table fitted from per-class totals. It can therefore
be refitted for other labels, folds or smoothing values, or updated from a stream, without rereading
the examples. The module uses two table schemas:

* **totals**: ``label, feature, total``, the sum of a feature's values over the examples of a class or,
  where the feature is :data:`UNSEEN`, the number of examples in that class;
* **cells**: examples in long format, with their own columns plus ``feature, value``. An example without
  features has one row in which both are null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    flatten,
    floor,
    get,
    inline,
    lit,
    log1p,
    nanvl,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from textlens.functions import vectors
from textlens.runtime import broadcast_if_small, checkpoint

# Sentinel feature id. In a model, its row holds the default value for features not observed in the class.
UNSEEN = -1

# Classes are scored as columns, in groups of this size. Additional classes add rows rather than columns.
CLASS_COLUMNS = 32


class _ClassParams(NamedTuple):
    label: Any
    log_prior: float
    unseen: float


class NaiveBayesModel:
    """A fitted classifier over a feature space of size ``features``.

    :ivar table: ``label, feature, log_prior, log_theta``, with one row per observed class-feature pair
        and one :data:`UNSEEN` row per class.
    """

    def __init__(self, table: DataFrame, features: int):
        self.table = table
        self._features = features

    @classmethod
    def fit(
        cls, totals: DataFrame, features: int, smoothing: float = 1.0
    ) -> NaiveBayesModel:
        """Fit a model from per-class totals. ``smoothing`` is added to both feature counts and class counts."""
        totals = checkpoint(totals)
        classes = _fit_classes(
            collect_classes(_class_sizes(totals)), features, smoothing
        )
        class_idx = (
            array_position(_label_array(classes, totals), col("label")).cast("int") - 1
        )
        unseen = vectors.vector_literal(params.unseen for params in classes)[class_idx]
        table = totals.select(
            "label",
            "feature",
            vectors.vector_literal(params.log_prior for params in classes)[
                class_idx
            ].alias("log_prior"),
            (unseen + log1p(_feature_mass() / smoothing)).alias("log_theta"),
        )
        model = cls(table, features)
        model._classes = classes
        return model

    @property
    def labels(self) -> list:
        """The class labels in ascending order."""
        return [params.label for params in self._classes]

    def predict(self, cells: DataFrame) -> DataFrame:
        """Return one row per example: its columns, ``scores`` in :attr:`labels` order, the highest ``score``
        and its label as ``predicted``. Ties go to the lowest label; a model with no classes predicts null.
        """
        summed_df = self._per_class(
            cells, _example_columns(cells), lambda theta: F.sum(col("value") * theta)
        )
        priors = vectors.vector_literal(params.log_prior for params in self._classes)
        scores = zip_with(
            priors,
            "_per_class",
            lambda prior, log_likelihood: prior + coalesce(log_likelihood, lit(0.0)),
        )
        scored_df = summed_df.withColumn("scores", scores).drop("_per_class")
        return _with_prediction(scored_df, _label_array(self._classes, self.table))

    def probability(self, label: Any) -> Column:
        """Return the posterior probability of ``label``, from the ``scores`` and ``score`` of :meth:`predict`."""
        if label not in self.labels:
            return when(col("score").isNotNull(), 0.0)
        odds = transform("scores", lambda score: exp(score - col("score")))
        return odds[self.labels.index(label)] / vectors.total(odds)

    def margins(self, candidates: DataFrame) -> DataFrame:
        """Return each distinct ``feature`` row once per ``label``, with its ``margin`` over the best other class."""
        max_other_theta = array_max(
            F.filter("_per_class", lambda _, index: index != col("_class"))
        )
        label = _label_array(self._classes, self.table)[col("_class")]
        return (
            self._per_class(candidates, candidates.columns, F.max)
            .select("*", posexplode("_per_class").alias("_class", "_theta"))
            .select(
                *candidates.columns,
                label.alias("label"),
                (col("_theta") - max_other_theta).alias("margin"),
            )
            .filter(col("margin").isNotNull())
        )

    @cached_property
    def _classes(self) -> list[_ClassParams]:
        classes_df = self.table.filter(col("feature") == UNSEEN).select(
            "label", "log_prior", "log_theta"
        )
        return [_ClassParams(*row) for row in collect_classes(classes_df)]

    @property
    def _columns(self) -> int:
        return max(1, min(CLASS_COLUMNS, len(self._classes)))

    @property
    def _groups(self) -> int:
        return max(1, math.ceil(len(self._classes) / self._columns))

    @cached_property
    def _thetas(self) -> DataFrame:
        """The model pivoted to one row per feature and ``_group``, with an array entry per class in the group."""
        class_idx = (
            array_position(_label_array(self._classes, self.table), col("label")) - 1
        )
        indexed_df = self.table.withColumns(
            {
                "_group": floor(class_idx / self._columns),
                "_column": class_idx % self._columns,
            }
        )
        theta_aggs = [
            F.max(when(col("_column") == column, col("log_theta")))
            for column in range(self._columns)
        ]
        return _pivot_wide(
            indexed_df,
            ["feature", "_group"],
            theta_aggs,
            "_thetas",
            self._features * self._groups,
        )

    def _per_class(
        self, df: DataFrame, key: list[str], aggregate: Callable[[Column], Column]
    ) -> DataFrame:
        """Join the model on ``feature`` and aggregate each class's ``log_theta`` by ``key`` into ``_per_class``."""
        unseen = vectors.vector_literal(params.unseen for params in self._classes)
        group = (
            explode(sequence(lit(0), lit(self._groups - 1)))
            if self._groups > 1
            else lit(0)
        )
        joined_df = (
            df.withColumn("_group", group)
            .join(self._thetas, ["feature", "_group"], "left")
            .withColumn("_unseen", unseen)
        )
        thetas = [
            coalesce(
                col("_thetas")[column],
                get("_unseen", col("_group") * self._columns + column),
            )
            for column in range(self._columns)
        ]
        agg_df = joined_df.groupBy(*key, "_group").agg(
            _double_array([aggregate(theta) for theta in thetas]).alias("_own")
        )
        if self._groups > 1:
            sorted_groups = sort_array(collect_list(struct("_group", "_own")))
            agg_df = agg_df.groupBy(*key).agg(
                flatten(sorted_groups["_own"]).alias("_own")
            )
        return agg_df.select(
            *key, F.slice("_own", 1, len(self._classes)).alias("_per_class")
        )


def cross_predict(
    cells: DataFrame,
    totals: DataFrame,
    features: int,
    num_folds: int,
    smoothing_values: Sequence[float],
) -> DataFrame:
    """Return an out-of-fold prediction for every example and ``smoothing`` value.

    ``cells`` and ``totals`` must also have a zero-based ``fold``. No model table is built: one lookup per cell
    fetches the training folds' totals, which are reused for every smoothing value.
    The output follows :meth:`NaiveBayesModel.predict`; a class missing from the training folds has a null score.
    """
    totals = checkpoint(totals)
    class_sizes = collect_classes(_class_sizes(totals, "fold"))
    all_classes = _fit_classes(class_sizes, features, 1.0)
    labels = [params.label for params in all_classes]
    fold = col("fold")
    value = col("value")
    train_totals = [
        F.sum(when((fold != held_out) & (col("label") == label), col("total")))
        for held_out in range(num_folds)
        for label in labels
    ]

    def build_scores(smoothing: float) -> Column:
        train_sizes = (
            [row for row in class_sizes if row.fold != held_out]
            for held_out in range(num_folds)
        )
        models = [
            {params.label: params for params in _fit_classes(rows, features, smoothing)}
            for rows in train_sizes
        ]

        def score_class(index: int, label: Any) -> Column:
            per_fold = [
                model.get(label, _ClassParams(label, math.nan, math.nan))
                for model in models
            ]
            unseen = vectors.vector_literal(params.unseen for params in per_fold)[fold]
            log_ratio = log1p(
                coalesce(col("_totals")[fold * len(labels) + index], lit(0.0))
                / smoothing
            )
            log_likelihood = coalesce(
                F.sum(value) * unseen + F.sum(value * log_ratio), lit(0.0)
            )
            return nanvl(
                vectors.vector_literal(params.log_prior for params in per_fold)[fold]
                + log_likelihood,
                lit(None),
            )

        class_scores = _double_array(
            [score_class(index, label) for index, label in enumerate(labels)]
        )
        return struct(
            lit(float(smoothing)).alias("smoothing"), class_scores.alias("scores")
        )

    example_cols = _example_columns(cells)
    scored_df = (
        cells.join(
            _pivot_wide(totals, ["feature"], train_totals, "_totals", features),
            "feature",
            "left",
        )
        .groupBy(*example_cols)
        .agg(array(*map(build_scores, smoothing_values)).alias("_variants"))
    )
    return _with_prediction(
        scored_df.select(*example_cols, inline("_variants")),
        _label_array(all_classes, totals),
    )


def collect_classes(classes_df: DataFrame) -> list[Row]:
    """Collect and sort a per-class table on the driver. Its size is bounded by the model, not the data."""
    return sorted(classes_df.collect())


def _feature_mass() -> Column:
    return when(col("feature") == UNSEEN, 0.0).otherwise(col("total"))


def _class_sizes(totals: DataFrame, *group_cols: str) -> DataFrame:
    example_count = F.sum(when(col("feature") == UNSEEN, col("total")))
    return totals.groupBy("label", *group_cols).agg(
        example_count.alias("examples"), F.sum(_feature_mass()).alias("mass")
    )


def _fit_classes(
    class_sizes: list[Row], features: int, smoothing: float
) -> list[_ClassParams]:
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    counts, mass = {}, {}
    for row in class_sizes:
        counts[row.label] = counts.get(row.label, smoothing) + row.examples
        mass[row.label] = mass.get(row.label, smoothing * features) + row.mass
    total_count = sum(counts.values())
    return [
        _ClassParams(
            label, math.log(n / total_count), math.log(smoothing / mass[label])
        )
        for label, n in counts.items()
    ]


def _pivot_wide(
    table: DataFrame,
    key: list[str],
    aggregates: list[Column],
    output_col: str,
    max_rows: int,
) -> DataFrame:
    wide_df = table.groupBy(*key).agg(_double_array(aggregates).alias(output_col))
    return broadcast_if_small(
        wide_df, max_bytes=max_rows * 8 * (len(aggregates) + len(key) + 3)
    )


def _example_columns(cells: DataFrame) -> list[str]:
    return [name for name in cells.columns if name not in ("feature", "value")]


def _double_array(entries: list[Column]) -> Column:
    return array(*entries).cast("array<double>")


def _label_array(classes: list[_ClassParams], table: DataFrame) -> Column:
    return array(*[lit(params.label) for params in classes]).cast(
        ArrayType(table.schema["label"].dataType)
    )


def _with_prediction(scored_df: DataFrame, labels: Column) -> DataFrame:
    argmax = array_position("scores", col("score")).cast("int") - 1
    return scored_df.withColumn("score", array_max("scores")).withColumn(
        "predicted", get(labels, argmax)
    )
