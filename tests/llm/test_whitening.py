import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.queries import read_corpus_table, whitened_embeddings
from airledger.llm.spectrum import (
    count_eigenvalues_above,
    leading_eigenpairs,
    tridiagonalize,
)
from airledger.llm.whitening import fit_whitening, whiten
from tests.llm.support import write_embeddings, make_vectors_df, add_conflicting_columns
from tests.support import collect_sorted_rows

SPECTRA = st.lists(
    st.sampled_from([0, 1e-6, 1, 1 + 1e-14, 1 + 1e-12, 1 + 1e-9, 1.001, 2, 50]),
    min_size=1,
    max_size=24,
)


def make_symmetric_matrix(eigenvalues: list[float], seed: int) -> np.ndarray:
    """Return a symmetric matrix with the given eigenvalues. Seed 0 yields a diagonal matrix."""
    random_matrix = np.random.default_rng(seed).standard_normal(
        (len(eigenvalues), len(eigenvalues))
    )
    basis = np.linalg.qr(random_matrix)[0] if seed else np.eye(len(eigenvalues))
    return basis * eigenvalues @ basis.T


@given(SPECTRA, st.integers(0, 9), st.sampled_from([-1, 0.5, 1.0005, 1.5, 3, 60]))
def test_pivots_count_eigenvalues_above_shift(eigenvalues, seed, shift):
    tridiagonal, basis = tridiagonalize(
        matrix := make_symmetric_matrix(eigenvalues, seed)
    )
    assert np.allclose(basis @ tridiagonal @ basis.T, matrix, atol=1e-11)
    assert count_eigenvalues_above(tridiagonal, shift) == sum(
        value > shift for value in eigenvalues
    )


@settings(max_examples=300, deadline=None)
@given(SPECTRA, st.integers(0, 9))
def test_leading_eigenpairs_handles_clustered_repeated_and_zero_eigenvalues(
    eigenvalues, seed
):
    actual, eigenvectors = leading_eigenpairs(
        matrix := make_symmetric_matrix(eigenvalues, seed), 16
    )
    expected = sorted(filter(None, eigenvalues), reverse=True)[:16]
    tolerance = 2e-13 * sum(eigenvalues)
    assert actual == pytest.approx(expected, rel=0, abs=tolerance)
    assert np.allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvectors)), rtol=0, atol=1e-13
    )
    assert np.allclose(
        eigenvectors @ matrix, actual[:, None] * eigenvectors, rtol=0, atol=tolerance
    )


def test_corpus_query_matches_dense_eigendecomposition(spark, small_tables):
    rows = sorted(read_corpus_table(spark, small_tables, "embeddings").collect())
    vectors = (
        np.floor(64 * np.array([row.embedding for row in rows])).astype(int) + 10**6
    )
    unique_vectors = np.unique(vectors, axis=0)
    scaled_deviations = len(unique_vectors) * vectors - unique_vectors.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov(unique_vectors.T - 10**6, bias=True)
    )
    expected = (
        scaled_deviations
        / len(unique_vectors)
        @ eigenvectors[:, :-17:-1]
        / np.sqrt(eigenvalues[:-17:-1])
    )

    actual = (
        whitened_embeddings(spark, small_tables)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: actual[name].to_numpy().reshape(len(rows), 16)
        for name in actual.column_names
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.allclose(actual["whitened"] * signs, expected, rtol=0, atol=1e-9)
    assert np.allclose(
        actual["explained"],
        eigenvalues[:-17:-1] / eigenvalues.sum(),
        rtol=1e-12,
        atol=0,
    )
    assert (actual["deviation"] == (scaled_deviations**2).sum(axis=1)[:, None]).all()
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == len(unique_vectors)
    ).all()
    assert 0 < actual["identity_error"].max() < 1e-12


def test_whitening_is_invariant_to_duplicates_and_large_mean_shift(spark):
    vectors = np.random.default_rng(0).integers(-9, 9, (50, 4))
    baseline_model = fit_whitening(make_vectors_df(spark, vectors.tolist()))
    shifted_vectors = np.concatenate([vectors, vectors[[0] * 500]]) + 2**61
    shifted_model = fit_whitening(make_vectors_df(spark, shifted_vectors.tolist()))
    assert (
        shifted_model.n == baseline_model.n == 50
        and shifted_model.identity_error < 1e-13
    )
    assert np.allclose(
        shifted_model.whitened(shifted_vectors[:50]),
        baseline_model.whitened(vectors),
        rtol=0,
        atol=1e-12,
    )


def test_drops_invalid_vectors_and_zero_variance_components(spark, tmp_path):
    invalid_vectors = [None, [], [0.0], *([x, 0.0] for x in (None, np.nan, np.inf))]
    folder = write_embeddings(
        spark, tmp_path, [[0.0, 0.0], [0.0, 0.001], [0.5, 0.5], *invalid_vectors]
    )
    whitened_df = whitened_embeddings(spark, folder)
    assert collect_sorted_rows(
        whitened_df, "vec_id", "component", "n", "deviation"
    ) == [(id, 1, 2, 2 * 32**2) for id in range(3)]
    assert np.allclose(
        collect_sorted_rows(whitened_df, "whitened", "explained"),
        [(-1, 1), (-1, 1), (1, 1)],
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, tmp_path):
    vectors_df = add_conflicting_columns(
        make_vectors_df(spark, [[0], [0], [2], None], [1, 1, None, 2])
    )
    model = fit_whitening(vectors_df)
    whitened_df = whiten(vectors_df.selectExpr("*", "'extra' AS Whitened"), model)
    assert collect_sorted_rows(whitened_df, "vec_id", "whitened", "row") == [
        (None, [1.0], "extra"),
        (1, [-1.0], "extra"),
        (1, [-1.0], "extra"),
    ]
    assert whiten(vectors_df.select("vector"), model).count() == 3
    assert whiten(vectors_df.limit(0), model).isEmpty()
    for i, vectors in enumerate([[], [[0.5]]]):
        folder = write_embeddings(spark, tmp_path / str(i), vectors)
        assert whitened_embeddings(spark, folder).isEmpty()
