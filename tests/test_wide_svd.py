import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.frames import create_df
from tests.test_svd import to_sparse_rows_df, random_sparse_matrix
from textlens import runtime
from textlens.operators import analysis, lsa, search, tfidf, wide_svd
from textlens.operators.dense import pack_rows
from textlens.operators.lsa import ConceptModel
from textlens.operators.sparse import StripedMatrix
from textlens.sources import filesystem


def run_svd(spark, dense, k):
    with StripedMatrix.held(
        to_sparse_rows_df(spark, dense), ["id"], dense.shape[1]
    ) as matrix:
        sigmas, right_vectors_df = wide_svd.wide_svd(matrix, k)
    return sigmas, np.array(
        [vector for _, vector in sorted(right_vectors_df.collect())]
    )


def test_tall_skinny_qr_tree_reduction_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(wide_svd, "_TRIANGLES_PER_TASK", 2)
    tall_matrix = np.random.default_rng(0).normal(size=(300, 6)) * np.logspace(
        0, -10, 6
    )
    r_factor = wide_svd.tall_skinny_qr(
        spark.createDataFrame(
            pa.table({"entries": pack_rows(tall_matrix)})
        ).repartition(8)
    )
    np.testing.assert_allclose(
        np.abs(r_factor), np.abs(np.linalg.qr(tall_matrix, mode="r")), rtol=1e-9
    )


def test_factors_match_numpy_and_panel_files_are_cleaned_up(spark):
    dense = random_sparse_matrix(150, 500) * 0.98 ** np.arange(500)
    dense[:, 7], dense[3] = 0, 0
    sigmas, right_vectors = run_svd(spark, dense, 5)
    _, expected_sigmas, vt = np.linalg.svd(dense, full_matrices=False)
    np.testing.assert_allclose(sigmas, expected_sigmas[:5], rtol=1e-9)
    np.testing.assert_allclose(
        right_vectors.T,
        [row * np.sign(row[np.abs(row).argmax()]) for row in vt[:5]],
        atol=1e-5,
    )
    assert not any(
        name.startswith("panel")
        for name in filesystem.list_names(spark, runtime.get_shared_folder(spark))
    )


@pytest.mark.parametrize(
    ("dense", "sigmas"),
    [
        (np.zeros((3, 4)), []),
        (np.ones((4, 25)), [10.0]),
        (2 * np.identity(3), [2.0] * 3),
    ],
    ids=["zero", "rank one", "narrow and tied"],
)
def test_low_rank_matrix_yields_fewer_than_k_concepts(spark, dense, sigmas):
    actual_sigmas, right_vectors = run_svd(spark, dense, 5)
    assert actual_sigmas == pytest.approx(sigmas) and right_vectors.shape == (
        dense.shape[1],
        len(sigmas),
    )
    np.testing.assert_allclose(
        right_vectors.T @ right_vectors, np.identity(len(sigmas)), atol=1e-9
    )


def test_large_model_fit_save_and_search_do_not_collect_vocabulary(
    spark, monkeypatch, tmp_path
):
    # Synthetic data: a few documents with many distinct terms.
    documents = [
        (n, None, [f"t{term}" for term in range(0, 2_000 + 90 * n, n + 1)])
        for n in range(8)
    ]
    term_counts_df = analysis.count_terms(
        create_df(spark, documents, "doc_id bigint, title string, terms array<string>")
    )
    matrix = tfidf.fit_tfidf_matrix(term_counts_df, size=None)
    requests_df = create_df(spark, [(1, ["t6", "t35"])], "key int, terms array<string>")
    assert_same_rows(
        matrix.vocabulary.collect(),
        tfidf.fit_tfidf_matrix(term_counts_df).vocabulary.collect(),
    )
    expected = search.docs_for_query(
        ConceptModel.fit(matrix, 3), requests_df, "key"
    ).collect()

    def spy_on(action):
        return lambda df: row_counts.append(len(rows := action(df))) or rows

    df_class, row_counts = type(requests_df), []
    for name in ("toArrow", "collect"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    monkeypatch.setattr(lsa, "LOCAL_BYTES", 1_000)
    ConceptModel.fit(matrix, 3).save(str(tmp_path))
    loaded_model = ConceptModel.load(spark, str(tmp_path))
    assert_same_rows(
        search.docs_for_query(loaded_model, requests_df, "key").collect(),
        expected,
        1e-6,
    )
    assert max(row_counts) < matrix.vocabulary.count() / 3
    with pytest.raises(ValueError, match="too large"):
        loaded_model.updated(term_counts_df)


def test_converges_quickly_on_clustered_singular_values_and_finds_rare_term_concept(
    spark, caplog
):
    caplog.set_level("INFO", wide_svd.__name__)
    rng = np.random.default_rng(0)
    dense = np.zeros((81, 1_000))
    dense[:80, :200] = (
        np.linalg.qr(rng.normal(size=(200, 80))).Q.T * 0.995 ** np.arange(80)[:, None]
    )
    dense[:80, 200:900] = (
        0.001 * rng.normal(size=(80, 700)) * (rng.random((80, 700)) < 0.1)
    )
    dense[80, 900:] = 0.2
    sigmas, _ = run_svd(spark, dense, 5)
    np.testing.assert_allclose(
        sigmas, np.linalg.svd(dense, compute_uv=False)[:5], rtol=1e-9
    )
    assert caplog.records[-1].args[0] <= 14
