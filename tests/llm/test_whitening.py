"""Test whitening against the singular value decomposition (SVD) of the full centred matrix."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from purchase_cadence.llm.whitening import (
    divide_by_triangle,
    fit_whitening,
    covariance_identity_error,
)
from tests.building import table
from tests.llm.corpora import CLASHING_NAMES


def embeddings(spark, vectors, element_type="double"):
    vectors = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    df = table(
        spark, f"vec_id long, embedding array<{element_type}>", enumerate(vectors)
    ).repartition(5)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CLASHING_NAMES, "vector", "cell", "whitened")
        ),
    )


def make_vectors_with_stds(stds, n_rows=600, seed=0):
    """Generate centred vectors with exactly the given standard deviations along random orthogonal directions."""
    rng = np.random.default_rng(seed)
    samples = rng.normal(size=(n_rows, len(stds)))
    left, right = (
        np.linalg.qr(matrix)[0]
        for matrix in (samples - samples.mean(axis=0), samples[: len(stds)].T)
    )
    return math.sqrt(n_rows) * left * stds @ right.T


def scores(model, df):
    return [row.whitened for row in model.apply(df).orderBy("vec_id").collect()]


@pytest.mark.parametrize("offset", [0, 1e6])
def test_components_and_scores_match_svd(spark, offset):
    matrix = make_vectors_with_stds(np.linspace(3, 1, 12)) + offset
    df = embeddings(spark, matrix)
    model = fit_whitening(df, 5)
    left, singular_values, right = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign((model.components * right[:5]).sum(axis=1))
    assert model.components == pytest.approx(signs[:, None] * right[:5], abs=1e-12)
    assert model.explained == pytest.approx(
        (singular_values**2 / (singular_values**2).sum())[:5], rel=1e-12
    )
    assert np.array(scores(model, df)) == pytest.approx(
        signs * left[:, :5] * math.sqrt(len(matrix)), abs=1e-8
    )
    assert (model.components.max(axis=1) == np.abs(model.components).max(axis=1)).all()


def test_recovers_components_when_covariance_is_ill_conditioned(spark):
    stds = np.logspace(0, -11, 12)
    matrix = make_vectors_with_stds(stds)
    df = embeddings(spark, matrix)
    model = fit_whitening(df)
    assert model.deviations / stds == pytest.approx(1, abs=1e-4)
    assert covariance_identity_error(model.apply(df)) < 1e-4
    assert abs(np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[0] / stds[-1] ** 2) > 100


@pytest.mark.parametrize("size", [1e-200, 1e200])
def test_handles_values_whose_squares_overflow_or_underflow(spark, size):
    df = embeddings(spark, size * make_vectors_with_stds([3, 2, 1], 50))
    model = fit_whitening(df)
    assert model.deviations / size == pytest.approx([3, 2, 1])
    assert covariance_identity_error(model.apply(df)) < 1e-12


@pytest.mark.parametrize(
    ("vectors", "rank"),
    [
        ([[a, b, a + b, 0.1, 2 * a] for a in range(9) for b in range(7)], 2),
        ((np.random.default_rng(1).integers(0, 99, (4, 64)) + 100_000).tolist(), 3),
        ([[0.1, 0.7, 1e5 / 3]] * 700, 0),
        ([[0, 0]], 0),
    ],
)
def test_drops_zero_variance_components(spark, vectors, rank):
    df = embeddings(spark, vectors)
    model = fit_whitening(df, 8)
    assert [len(vector) for vector in scores(model, df)] == [rank] * len(vectors)
    assert model.explained.sum() == pytest.approx(min(rank, 1))
    assert covariance_identity_error(model.apply(df)) < 1e-9


@pytest.mark.parametrize("kind", ["float", "double"])
def test_excludes_invalid_vectors_and_counts_duplicates(spark, kind):
    valid = [[1, 0], [1, 0], [0, 0], [-2, 3], [0, -4]]
    df = embeddings(
        spark,
        [*valid, None, [], [1, None], [math.nan, 1], [1, -math.inf], [1, 2, 3]],
        kind,
    )
    model = fit_whitening(df)
    assert model.n_rows == len(valid)
    assert model.deviations**2 == pytest.approx(
        np.linalg.eigvalsh(np.cov(np.array(valid).T, bias=True))[::-1]
    )
    assert [vector is not None for vector in scores(model, df)] == [True] * 5 + [
        False
    ] * 6
    assert model.apply(df).columns == df.columns


def test_handles_equal_variances_and_integer_vectors(spark):
    df = embeddings(spark, [[1, 0], [-1, 0], [0, 1], [0, -1]], "long")
    assert covariance_identity_error(df, "embedding") == 0.5
    assert covariance_identity_error(fit_whitening(df).apply(df)) < 1e-14


@pytest.mark.parametrize("vectors", [[], [None, []]])
def test_handles_input_without_valid_vectors(spark, vectors):
    df = embeddings(spark, vectors)
    model = fit_whitening(df)
    assert (
        model.n_rows,
        scores(model, df),
        covariance_identity_error(model.apply(df)),
    ) == (0, [None] * len(vectors), 0)


def test_solves_upper_triangular_system():
    rng = np.random.default_rng(2)
    upper = np.triu(rng.normal(size=(13, 13))) + 5 * np.eye(13)
    expected = rng.normal(size=(7, 13))
    assert divide_by_triangle(expected @ upper, upper) == pytest.approx(expected)
