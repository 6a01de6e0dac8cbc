"""End-to-end LSA tests, from term lists to search results, on a corpus small enough to verify by hand."""

import pytest
from pyspark.ml.feature import IDF, CountVectorizerModel

from tests.compare import assert_same_rows
from tests.frames import create_df
from textlens.operators import analysis, search, tfidf
from textlens.operators.lsa import ConceptModel

TEXTS = [
    "cat cat cat dog",
    "cat dog dog fish",
    "graph graph matrix",
    "graph matrix matrix cat",
    "yak zebra",
    "cat",
]


def create_terms_df(spark, texts=TEXTS):
    rows = [
        (doc_id, f"doc {doc_id}", text.split())
        for doc_id, text in enumerate(texts, start=1)
    ]
    return create_df(spark, rows, "doc_id bigint, title string, terms array<string>")


@pytest.fixture(scope="module")
def matrix(spark):
    return tfidf.fit_tfidf_matrix(analysis.count_terms(create_terms_df(spark)), size=5)


@pytest.fixture(scope="module")
def model_folder(matrix, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    ConceptModel.fit(matrix, k=2).save(folder)
    return folder


def test_vocabulary(matrix):
    expected_rows = [
        (0, "cat", 5, 3, 0.405465),
        (1, "dog", 3, 2, 0.693147),
        (2, "graph", 3, 2, 0.693147),
        (3, "matrix", 3, 2, 0.693147),
        (4, "fish", 1, 1, 1.098612),
    ]
    assert_same_rows(matrix.vocabulary.collect(), expected_rows, 1e-6)
    assert (matrix.analysed, matrix.rows.count()) == (6, 5)


def test_tfidf_weights_match_mllib(spark, matrix):
    vectorizer = CountVectorizerModel.from_vocabulary(
        ["cat", "dog", "graph", "matrix", "fish"], "terms", "tf"
    )
    counts_df = vectorizer.transform(analysis.filter_min_terms(create_terms_df(spark)))
    mllib_rows = (
        IDF(inputCol="tf", outputCol="weights")
        .fit(counts_df)
        .transform(counts_df)
        .collect()
    )
    expected_rows = [
        (row.doc_id, row.weights.indices, row.weights.values) for row in mllib_rows
    ]
    assert_same_rows(
        matrix.rows.select("doc_id", "term_ids", "weights").collect(), expected_rows
    )


def test_svd_factors(matrix, either_route):
    model = ConceptModel.fit(matrix, k=2)
    assert model.sigmas == pytest.approx([2.154280, 2.007723], abs=1e-6)
    v = [
        [0.410450, 0.303254],
        [0.420849, 0.618083],
        [0.532252, -0.448140],
        [0.559978, -0.424136],
        [0.239894, 0.381169],
    ]
    u = [
        [0.367167, 0.397116],
        [0.470410, 0.696590],
        [0.522683, -0.455861],
        [0.608856, -0.386331],
        [0.0, 0.0],
    ]
    assert_same_rows(
        model.terms.select("term_id", "direction").collect(), enumerate(v), 1e-6
    )
    assert_same_rows(
        model.doc_factors().select("doc_id", "u").collect(), enumerate(u, start=1), 1e-6
    )


def test_fold_in_reproduces_training_embeddings(spark, model_folder):
    model = ConceptModel.load(spark, model_folder)
    folded_df = model.fold_in(analysis.count_terms(create_terms_df(spark, TEXTS[:5])))
    columns = ["doc_id", "embedding"]
    assert_same_rows(
        folded_df.select(columns).collect(), model.documents.select(columns).collect()
    )
    assert folded_df.filter("doc_id = 5").select(
        "known_count", "unknown_count", "fit"
    ).first() == (0, 2, None)


def test_zero_weight_matrix_has_no_concepts(spark):
    model = ConceptModel.fit(
        tfidf.fit_tfidf_matrix(
            analysis.count_terms(create_terms_df(spark, ["cat dog"] * 3))
        )
    )
    assert model.sigmas == [] and model.report().isEmpty()
    assert model.documents.select("embedding", "norm").distinct().collect() == [
        ([], 0.0)
    ]
    request_df = create_df(spark, [(1, "cat")], "probe_id int, phrase string")
    results_df = search.docs_for_term(model, request_df, "probe_id").select(
        "rank", "doc_id", "score"
    )
    assert sorted(results_df.collect()) == [(1, 3, 0.0), (2, 2, 0.0), (3, 1, 0.0)]
