import math
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.frames import create_df
from textlens.llm import exact_spectrum, queries
from textlens.llm.whitening import Whitening, quantize_embeddings

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm in exact integer arithmetic."""
    coefficients, power = [1], 0 * matrix
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.identity(len(matrix), object))
        coefficients.append(-power.trace() // step)
    return coefficients


def polynomial_from_roots(roots):
    coefficients = [1]
    for root in roots:
        coefficients = [
            high - root * low
            for high, low in zip([*coefficients, 0], [0, *coefficients])
        ]
    return coefficients


def quantize_vectors(vectors):
    return np.array(
        [
            [math.floor(64 * entry) + 1_000_000 for entry in vector]
            for vector in vectors
        ],
        object,
    )


def fit_whitening(spark, vectors):
    quantized_df = quantize_embeddings(
        create_df(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    )
    return Whitening.fit(quantized_df), quantized_df


@pytest.mark.parametrize("prime", [2, 3, 7, 2**31 - 1])
def test_hessenberg_reduction_preserves_polynomial_with_zero_pivots(prime):
    for size in range(1, 9):
        matrix = (
            np.random.default_rng(size).integers(-2, 3, (size, size)).astype(object)
        )
        expected = [
            coefficient % prime
            for coefficient in reference_characteristic_polynomial(matrix)
        ]
        assert exact_spectrum.polynomial_modulo(matrix, prime).tolist() == expected


def test_characteristic_polynomial_is_exact_beyond_64_bits(spark):
    factor = np.random.default_rng(0).integers(-(10**15), 10**15, (9, 7)).astype(object)
    assert exact_spectrum.characteristic_polynomial(
        spark, factor @ factor.T
    ) == reference_characteristic_polynomial(factor @ factor.T)


def test_isolates_roots_with_multiplicities():
    polynomial = polynomial_from_roots([0, 0, 1, 7, 7, 7, 64, 10**30, 10**30 + 1])
    roots = exact_spectrum.largest_roots(polynomial, 16)
    assert [(round(root), multiplicity) for root, multiplicity in roots] == [
        (10**30 + 1, 1),
        (10**30, 1),
        (64, 1),
        (7, 3),
        (1, 1),
    ]
    assert exact_spectrum.largest_roots(polynomial, 4) == roots[:4]
    ((irrational_root, _),) = exact_spectrum.largest_roots([1, -4, 2], 1)
    assert abs((irrational_root - 2) ** 2 - 2) < Fraction(1, 10**36)


def test_query_matches_numpy_reference(spark, corpus):
    table = pq.read_table(f"{corpus}/embeddings.parquet").sort_by("vec_id").to_pydict()
    valid_rows = [
        row
        for row in zip(table["vec_id"], table["embedding"])
        if row[1] and None not in row[1]
    ]
    quantized = quantize_vectors(vector for _, vector in valid_rows).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov((distinct - 1_000_000).T, bias=True)
    )
    whitened = (
        (n * quantized - sums)
        / n
        @ eigenvectors[:, :-17:-1]
        / np.sqrt(eigenvalues[:-17:-1])
    )

    result = (
        queries.whiten_embeddings(spark, corpus)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(valid_rows), 16)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 17)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == np.square(n * quantized - sums).sum(axis=1)).all()
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * whitened[0]),
        whitened,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][-1], eigenvalues[:-17:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_drops_invalid_rows_and_fits_on_distinct_vectors(spark):
    valid_rows = [
        (1, [0.0, 0.0]),
        (1, [0.0, 0.0]),
        (None, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (4, [0.001, 2.001]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e30, 0.0],
    ]
    df = create_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10)], EMBEDDING_SCHEMA
    )
    quantized_df = quantize_embeddings(
        df.selectExpr("*", "'mine' AS point", "'mine' AS whitened", "'mine' AS length")
    )
    model = Whitening.fit(quantized_df)
    assert (model.n, model.sums.tolist(), len(model.components)) == (
        3,
        [3_000_064, 3_000_128],
        2,
    )
    rows = model.transform(quantized_df).collect()
    assert [(row.vec_id, row.length) for row in rows] == [
        (vec_id, "mine") for vec_id, _ in valid_rows
    ]
    assert rows[0].deviation == 64**2 + 128**2 and rows[
        3
    ].whitened == pytest.approx(rows[4].whitened)


def test_tied_components_are_orthogonal_and_zero_variance_directions_are_dropped(spark):
    vectors = [
        [*(sign * axis).tolist(), 0.5] for axis in np.identity(4) for sign in (1, -1)
    ]
    model, _ = fit_whitening(spark, vectors)
    assert model.explained.tolist() == [0.25] * 4 and model.identity_error < 1e-14
    np.testing.assert_allclose(
        model.components.T @ model.components, np.diag([1, 1, 1, 1, 0]), atol=1e-15
    )


def test_preserves_small_variance_with_ill_conditioned_covariance(spark):
    vectors = [
        [large + small, large - small]
        for large in (-(2.0**30), 2.0**30)
        for small in (-1 / 64, 1 / 64)
    ]
    model, quantized_df = fit_whitening(spark, vectors)
    assert model.variances.tolist() == [2.0**73, 2.0] and model.identity_error < 1e-4
    deviations = np.square(4 * quantize_vectors(vectors) - model.sums).sum(axis=1)
    assert [
        row.deviation for row in model.transform(quantized_df).collect()
    ] == deviations.tolist()


@pytest.mark.parametrize(
    "vectors", [[], [None], [[1.0, 2.0]] * 3], ids=["empty", "unusable", "all equal"]
)
def test_degenerate_input_returns_no_rows(spark, tmp_path, vectors):
    create_df(spark, enumerate(vectors), EMBEDDING_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whiten_embeddings(spark, str(tmp_path)).collect() == []
