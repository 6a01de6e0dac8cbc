import numpy as np
import pytest
from pyspark.mllib.linalg.distributed import RowMatrix

from tests.frames import create_df
from textlens.operators import sparse, svd
from textlens.operators.sparse import Basis, SparseMatrix


class LocalMatrix:
    """In-memory test double for a distributed matrix, used to test the solver in isolation."""

    def __init__(self, dense):
        self.dense = dense
        self.width = dense.shape[1]
        self.passes = 0

    def gram_times(self, block):
        self.passes += 1
        return self.dense.T @ (self.dense @ block)


def random_sparse_matrix(num_rows, num_cols, seed=0):
    rng = np.random.default_rng(seed)
    return rng.random((num_rows, num_cols)) * (
        rng.random((num_rows, num_cols)) < rng.random((num_rows, 1)) ** 3
    )


def matrix_with_spectrum(sigmas, num_cols):
    return (
        sigmas[:, None]
        * np.linalg.qr(
            np.random.default_rng(1).standard_normal((num_cols, len(sigmas)))
        )[0].T
    )


def to_sparse_rows_df(spark, dense, partitions=3):
    rows = [
        (n, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for n, row in enumerate(dense)
    ]
    return create_df(
        spark, rows, "id int, term_ids array<int>, weights array<double>"
    ).repartition(partitions)


def assert_leading_factors(factors, dense, k):
    expected_sigmas = np.linalg.svd(dense, compute_uv=False)[:k]
    expected_sigmas = expected_sigmas[
        expected_sigmas > svd.RANK_CUTOFF * expected_sigmas.max(initial=0)
    ]
    sigmas, v = factors
    np.testing.assert_allclose(sigmas, expected_sigmas, rtol=1e-6)
    np.testing.assert_allclose(v.T @ v, np.eye(len(expected_sigmas)), atol=1e-9)
    np.testing.assert_allclose(
        dense.T @ (dense @ v),
        v * sigmas**2,
        atol=1e-9 * expected_sigmas.max(initial=1) ** 2,
    )
    assert all(column.max() >= -column.min() - 1e-9 for column in v.T)


@pytest.mark.parametrize(
    ("dense", "k"),
    [
        pytest.param(random_sparse_matrix(400, 1_000), 100, id="wide"),
        pytest.param(random_sparse_matrix(2_000, 150), 100, id="basis fills the space"),
        pytest.param(random_sparse_matrix(30, 500), 100, id="rank below k"),
        pytest.param(
            np.repeat(random_sparse_matrix(5, 300), 40, axis=0), 20, id="copies"
        ),
        pytest.param(random_sparse_matrix(50, 7), 100, id="fewer terms than k"),
        pytest.param(np.ones((3, 1)), 2, id="one term"),
        pytest.param(np.zeros((4, 200)), 100, id="all zero"),
        pytest.param(np.zeros((4, 0)), 100, id="no terms"),
        pytest.param(np.eye(600), 100, id="all equal"),
        pytest.param(
            np.diag([5] * 80 + list(np.linspace(4.9, 1, 40)) + [1e-3] * 500),
            100,
            id="repeated",
        ),
        pytest.param(
            matrix_with_spectrum(np.linspace(1, 0.9, 900), 900),
            10,
            id="flat spectrum needs restarts",
        ),
        pytest.param(
            matrix_with_spectrum(np.logspace(0, -4, 60), 400), 50, id="steep spectrum"
        ),
    ],
)
def test_solver_matches_dense_svd(dense, k):
    assert_leading_factors(svd.truncated_svd(LocalMatrix(dense), k), dense, k)


def test_approximate_svd_needs_few_passes():
    sigmas = np.arange(1, 801) ** -0.5
    matrix = LocalMatrix(matrix_with_spectrum(sigmas, 2_000))
    np.testing.assert_allclose(
        svd.approximate_svd(matrix, 100).sigmas, sigmas[:100], rtol=0.05
    )
    assert matrix.passes <= 6


def test_update_svd_is_exact_when_previous_factors_are_not_truncated():
    old_rows = random_sparse_matrix(20, 300)
    new_rows = random_sparse_matrix(25, 300, seed=1)
    factors = svd.update_svd(
        svd.truncated_svd(LocalMatrix(old_rows), 100), LocalMatrix(new_rows), 100
    )
    assert_leading_factors(factors, np.vstack([old_rows, new_rows]), 100)


def test_distributed_svd_matches_mllib(spark):
    dense = random_sparse_matrix(200, 60)
    factors = svd.truncated_svd(
        SparseMatrix(to_sparse_rows_df(spark, dense).checkpoint(), 60), 5
    )
    mllib_svd = RowMatrix(spark.sparkContext.parallelize(dense.tolist(), 2)).computeSVD(
        5
    )
    np.testing.assert_allclose(factors.sigmas, mllib_svd.s.toArray(), rtol=1e-9)
    np.testing.assert_allclose(
        np.abs(factors.directions), np.abs(mllib_svd.V.toArray()), atol=1e-8
    )


def test_partial_sums_from_many_tasks_are_merged_on_executors(
    spark, monkeypatch, either_route
):
    monkeypatch.setattr(sparse, "_MAX_CELLS_PER_TASK", 40)
    monkeypatch.setattr(sparse, "_SUMS_PER_TASK", 2)
    monkeypatch.setattr(sparse, "_MIN_PASS_BYTES", 1)
    dense = random_sparse_matrix(100, 30)
    block = random_sparse_matrix(30, 2, seed=1) + 1
    matrix = SparseMatrix(to_sparse_rows_df(spark, dense, partitions=20), 30)
    np.testing.assert_allclose(matrix.gram_times(block), dense.T @ dense @ block)
    assert matrix.energy == pytest.approx(np.sum(dense**2))


def test_projection_matches_dense_product(spark, either_route):
    dense = np.vstack([random_sparse_matrix(60, 400), np.zeros(400)])
    basis = np.random.default_rng(0).normal(size=(400, 7))
    projected = sorted(
        Basis(spark, basis).project(to_sparse_rows_df(spark, dense), ["id"]).collect()
    )
    np.testing.assert_allclose(
        [row.embedding for row in projected], dense @ basis, atol=1e-12
    )
    np.testing.assert_allclose(
        [row.norm for row in projected],
        np.linalg.norm(dense @ basis, axis=1),
        atol=1e-12,
    )
