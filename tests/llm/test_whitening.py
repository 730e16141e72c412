"""Test whitening and its eigensolver against dense linear algebra."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from spendlens.llm.davidson import NotConvergedError, compute_top_eigenpairs, minres
from spendlens.llm.queries import embedding_whitening, whitening_report
from spendlens.llm.whitening import Whitening, fit_whitening, whiten
from tests.llm.corpora import read_table_tuples, table

SPECTRA = {
    "falling": 1 / np.arange(1, 501),
    "nearly flat": np.linspace(1.2, 0.8, 300),
    "repeated": np.repeat([3.0, 2.0, 1.0], [5, 30, 165]),
    "one dominant": np.concatenate([[1e9], np.linspace(2, 1, 149)]),
    "rank three": np.concatenate([[5.0, 4.0, 3.0], np.zeros(97)]),
    "one by one": np.array([2.0]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    return rotation * eigenvalues @ rotation.T


def make_embeddings_df(spark, rows, num_partitions: int = 2):
    return table(
        spark, "vec_id bigint, embedding array<double>", list(rows), num_partitions
    )


def dense_whitening(
    train_vectors: np.ndarray, vectors: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened ``vectors`` and explained variance ratios from a full covariance eigendecomposition."""
    origin = train_vectors[0]
    mean = (train_vectors - origin).mean(axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(np.cov((train_vectors - origin).T, bias=True))
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(eigenvalues))]
    )
    return (vectors - origin - mean) @ eigenvectors[:, :num_components] / np.sqrt(
        eigenvalues[:num_components]
    ), eigenvalues[:num_components] / eigenvalues.sum()


@pytest.mark.parametrize("steps", [1, 3, 12])
def test_minres_minimizes_residual_over_krylov_subspace(steps):
    matrix = make_matrix_with_spectrum(np.linspace(-1, 2, 12) + 0.05)
    rhs_matrix = np.random.default_rng(2).standard_normal((12, 3))
    rhs_matrix[:, 2] = 0
    for rhs, solution in zip(
        rhs_matrix.T, minres(matrix.__matmul__, rhs_matrix, steps).T
    ):
        basis = np.linalg.qr(
            np.stack(
                [np.linalg.matrix_power(matrix, n) @ rhs for n in range(steps)], axis=1
            )
        ).Q
        assert solution == pytest.approx(
            basis @ np.linalg.lstsq(matrix @ basis, rhs)[0], abs=1e-7
        )


@pytest.mark.parametrize("name", SPECTRA)
def test_top_eigenpairs_converge_to_double_precision(name):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(spectrum)
    num_eigenpairs = min(16, len(spectrum))
    eigenvalues, eigenvectors, _ = compute_top_eigenpairs(
        matrix.__matmul__, len(spectrum), num_eigenpairs
    )
    assert eigenvalues == pytest.approx(
        spectrum[:num_eigenpairs], abs=1e-13 * spectrum[0]
    )
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        < 2e-13 * spectrum[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(num_eigenpairs)).max() < 1e-13


def test_correction_equation_speeds_up_convergence_and_non_convergence_raises():
    matrix = make_matrix_with_spectrum(SPECTRA["nearly flat"])
    compute_top_eigenpairs(
        matrix.__matmul__, len(matrix), 4, inner_steps=8, most_iterations=25
    )
    with pytest.raises(NotConvergedError):
        compute_top_eigenpairs(
            matrix.__matmul__, len(matrix), 4, inner_steps=1, most_iterations=25
        )


def test_whitening_is_stable_at_large_offsets_and_handles_duplicate_and_invalid_rows(
    spark,
):
    distinct_vectors = (
        1e12
        + np.random.default_rng(3).integers(-40, 40, (400, 30))
        * np.linspace(1, 4, 30).round()
    )
    valid_rows = [
        *enumerate(distinct_vectors.tolist()),
        *[(7, distinct_vectors[7].tolist())] * 200,
        (None, distinct_vectors[8].tolist()),
    ]
    invalid_vectors = [
        [*distinct_vectors[0, 1:].tolist(), value]
        for value in (None, np.nan, np.inf, -np.inf)
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *valid_rows,
            *(
                (-1, vector)
                for vector in [None, [], [1.0] * 29, [1.0] * 31, *invalid_vectors]
            ),
        ],
        4,
    )

    model = fit_whitening(embeddings_df, components=5)
    actual = whiten(embeddings_df, model).collect()
    assert sorted((row.vec_id for row in actual), key=str) == sorted(
        (vec_id for vec_id, _ in valid_rows), key=str
    )
    expected, variance_ratios = dense_whitening(
        distinct_vectors, np.array([row.embedding for row in actual]), 5
    )
    assert np.abs(np.array([row.whitened for row in actual]) - expected).max() < 1e-10
    assert model.variances / model.total_variance == pytest.approx(
        variance_ratios, rel=1e-12
    )
    assert (
        model.count == 400 and model.identity_error < 1e-12 and model.residual < 1e-13
    )


@pytest.mark.parametrize(
    ("points", "coordinates"),
    [
        ([None], []),
        ([[1.0, 2.0]] * 3, []),
        ([[0.0, 0.0, 5.0], [3.0, 4.0, 5.0]], [(0, 1, -1.0), (1, 1, 1.0)]),
    ],
)
def test_drops_zero_variance_components(spark, points, coordinates):
    embeddings_df = make_embeddings_df(spark, enumerate(points))
    report = whitening_report(embeddings_df, fit_whitening(embeddings_df)).collect()
    assert (
        sorted((row.vec_id, row.component, round(row.whitened, 12)) for row in report)
        == coordinates
    )


def test_saved_model_transforms_new_vectors_consistently_and_cannot_be_overwritten(
    spark, tmp_path, on_store
):
    train_vectors, new_vectors = np.split(
        1e9 + np.random.default_rng(4).integers(-40, 40, (60, 4)) * [1, 2, 3, 4], [50]
    )
    model = fit_whitening(
        make_embeddings_df(spark, enumerate(train_vectors.tolist())), 3
    )
    path = on_store(tmp_path / "model")
    model.save(spark, path)
    loaded_model = Whitening.load(spark, path)
    assert all(map(np.array_equal, loaded_model, model)) and isinstance(
        loaded_model.count, int
    )

    actual = [
        row.whitened
        for row in whiten(
            make_embeddings_df(spark, enumerate(new_vectors.tolist())), loaded_model
        ).collect()
    ]
    assert (
        np.abs(actual - dense_whitening(train_vectors, new_vectors, 3)[0]).max() < 1e-10
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(spark, path)


def test_sample_embeddings_report_matches_dense_decomposition(spark, sample_dir):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                read_table_tuples(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    expected, variance_ratios = dense_whitening(np.unique(matrix, axis=0), matrix, 16)
    report = (
        embedding_whitening(spark, sample_dir).orderBy("vec_id", "component").toPandas()
    )
    assert np.abs(report.whitened.to_numpy().reshape(-1, 16) - expected).max() < 1e-10
    assert (
        list(report.explained[:16]) == pytest.approx(variance_ratios, rel=1e-12)
        and report.identity_error.max() < 1e-12
    )
