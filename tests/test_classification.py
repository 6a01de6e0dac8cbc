import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF

from tests import brute_force
from tests.compare import assert_same_rows, assert_well_calibrated
from tests.frames import create_df
from textlens.operators import naive_bayes, rating, reviews, topics
from textlens.operators.naive_bayes import UNSEEN, NaiveBayesModel
from textlens.operators.rating import RatingModel
from textlens.operators.segmentation import Segmenter
from textlens.queries import concepts, ratings
from textlens.sources.tables import SCHEMAS

TOTALS_SCHEMA = "label int, feature int, total double"
FEATURES_SCHEMA = "id int, feature int, value double"


def test_naive_bayes_matches_hand_computed_example(spark, either_route):
    totals = [
        (1, UNSEEN, 1.0),
        (1, 0, 3.0),
        (2, UNSEEN, 1.0),
        (2, 1, 3.0),
        (5, UNSEEN, 2.0),
        (5, 2, 3.5),
    ]
    model = NaiveBayesModel.fit(create_df(spark, totals, TOTALS_SCHEMA), features=3)
    expected_rows = [
        (5, UNSEEN, math.log(3 / 7), math.log(1 / 6.5)),
        (5, 2, math.log(3 / 7), math.log(4.5 / 6.5)),
    ]
    assert_same_rows(model.table.filter("label = 5").collect(), expected_rows)
    feature_rows = [
        (0, 0, 3.0),
        (1, 1, 3.0),
        (2, 2, 2.5),
        (3, None, None),
        (4, 0, 2.0),
        (4, 1, 2.0),
    ]
    predictions = model.predict(create_df(spark, feature_rows, FEATURES_SCHEMA))
    assert dict(predictions.select("id", "predicted").collect()) == {
        0: 1,
        1: 2,
        2: 5,
        3: 5,
        4: 1,
    }


def test_probabilities_are_numerically_stable_for_long_texts(spark):
    totals = [(1, UNSEEN, 1.0), (1, 0, 3.0), (5, UNSEEN, 1.0), (5, 1, 3.0)]
    model = NaiveBayesModel.fit(create_df(spark, totals, TOTALS_SCHEMA), features=2)
    predictions = model.predict(create_df(spark, [(0, 1, 1e9)], FEATURES_SCHEMA))
    assert predictions.select(*map(model.probability, (1, 5, 3))).first() == (
        0.0,
        1.0,
        0.0,
    )


def test_empty_training_set_yields_null_predictions(spark):
    model = NaiveBayesModel.fit(create_df(spark, [], TOTALS_SCHEMA), features=3)
    predictions = model.predict(create_df(spark, [(0, 1, 1.0)], FEATURES_SCHEMA))
    assert predictions.select(
        "id", "predicted", "score", model.probability(1)
    ).collect() == [(0, None, None, None)]


def test_cross_predict_excludes_classes_seen_only_in_held_out_fold(spark):
    def predict_labels(totals):
        features = create_df(
            spark, [(0, 0, 0, 9.0), (1, 1, 1, 9.0)], f"fold int, {FEATURES_SCHEMA}"
        )
        result = naive_bayes.cross_predict(
            features,
            create_df(spark, totals, f"fold int, {TOTALS_SCHEMA}"),
            2,
            2,
            [1.0],
        )
        return dict(result.select("id", "predicted").collect())

    first_fold = [(0, 1, UNSEEN, 1.0), (0, 1, 0, 9.0)]
    assert predict_labels([*first_fold, (1, 5, UNSEEN, 1.0), (1, 5, 1, 9.0)]) == {
        0: 5,
        1: 1,
    }
    assert predict_labels(first_fold) == {0: None, 1: 1}


def test_supports_thousands_of_classes(spark):
    examples = [(label, {label: 5.0, label % 7: 1.0}) for label in range(5_100)]
    totals = [
        (label, *entry)
        for label, features in examples
        for entry in (*features.items(), (UNSEEN, 1.0))
    ]
    model = NaiveBayesModel.fit(create_df(spark, totals, TOTALS_SCHEMA), 6_000)
    ref = brute_force.Bayes(examples, 6_000)
    inputs = [{5_099: 2.0, 3: 1.0}, {40: 1.0}, {5_999: 1.0}, {}]
    feature_rows = [
        (n, *entry)
        for n, features in enumerate(inputs)
        for entry in features.items() or [(None, None)]
    ]
    actual = model.predict(create_df(spark, feature_rows, FEATURES_SCHEMA)).select(
        "id", "predicted", "score", "scores"
    )
    assert_same_rows(
        actual.collect(),
        [(n, *ref.predict(x), ref.scores(x)) for n, x in enumerate(inputs)],
    )


@pytest.mark.parametrize("idf_from_test_side", [True, False])
def test_saved_rating_model_matches_mllib(spark, tmp_path, idf_from_test_side):
    # Synthetic space-delimited reviews whose words correlate with the rating.
    rng = random.Random(0)
    stars = rng.choices(reviews.RATINGS, k=120)
    lines = [
        (f"{n} " + " ".join(f"w{n * 3 + rng.randrange(12)}" for _ in range(6)),)
        for n in stars
    ]
    labelled = reviews.labelled_reviews(
        create_df(spark, lines, "line string"), strict=False
    )
    segmenter = Segmenter(create_df(spark, [], "word string"))
    features = rating.featurize(labelled, segmenter).checkpoint()
    statistics = rating.rating_statistics(features).checkpoint()
    RatingModel.fit(statistics, segmenter, idf_from_test_side=idf_from_test_side).save(
        str(tmp_path)
    )
    actual_df = (
        RatingModel.load(spark, str(tmp_path))
        .predict(features, "review_id")
        .select("review_id", "scores")
    )

    words = (
        reviews.split(segmenter.segment(labelled, ["review_id"]))
        .coalesce(1)
        .checkpoint()
    )
    counts = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 20).transform(
        words
    )
    idf_input = counts if idf_from_test_side else rating.on_side(counts, "train")
    examples = IDF(inputCol="tf", outputCol="features").fit(idf_input).transform(counts)
    mllib_df = (
        NaiveBayes(labelCol="rating")
        .fit(rating.on_side(examples, "train"))
        .transform(examples)
    )
    assert_same_rows(
        actual_df.collect(),
        [(row.review_id, row.rawPrediction.toArray()) for row in mllib_df.collect()],
    )


def test_polarity_calibration_on_large_sample(spark, sample_data):
    rows = ratings.calibrated_polarity(spark, str(sample_data / "sf0.01")).collect()
    assert len(rows) >= 1_000
    assert_well_calibrated(rows)


def test_concept_classifier_accuracy_on_large_sample(spark, sample_data):
    rows = (
        concepts.concept_topic_classifier(spark, str(sample_data / "sf0.1"))
        .filter("side = 'test'")
        .collect()
    )
    assert (
        len(rows) >= 1_000
        and np.mean([row.predicted == row.topic for row in rows]) >= 0.75
    )


@pytest.fixture(scope="module")
def embedded(spark):
    """Return embeddings clustered around four directions, with widely varying norms, plus one zero vector."""
    rng = np.random.default_rng(0)
    points = (
        np.eye(4, 6)[np.arange(400) % 4] + 0.1 * rng.normal(size=(400, 6))
    ) * rng.lognormal(0, 2, (400, 1))
    rows = [
        (n, point.tolist(), float(np.linalg.norm(point)))
        for n, point in enumerate([*points, np.zeros(6)])
    ]
    return (
        create_df(spark, rows, "doc_id bigint, embedding array<double>, norm double")
        .coalesce(2)
        .checkpoint()
    )


def test_concept_classifier_predicts_topics_of_held_out_documents(spark, embedded):
    labels = create_df(
        spark, [(n, "abcd"[n % 4], None) for n in range(300)], SCHEMAS["doc_topics"]
    )
    rows = topics.classify_by_concepts(embedded, labels).collect()
    assert len(rows) == 401 and all(row.predicted for row in rows)
    assert (
        np.mean([row.predicted == row.topic for row in rows if row.side == "test"])
        > 0.95
    )
    single_topic = topics.classify_by_concepts(embedded, labels.filter("topic = 'a'"))
    assert {row.predicted for row in single_topic.collect()} == {"a"}


def test_clustering_ignores_vector_magnitude(embedded):
    rows = topics.cluster(embedded, themes=4).collect()
    assert len(rows) == 400
    assert (
        len({(row.doc_id % 4, row.cluster) for row in rows})
        == len({row.cluster for row in rows})
        == 4
    )
