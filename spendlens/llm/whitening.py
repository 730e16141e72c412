"""Whiten embeddings by centring them and scaling their top principal components to unit variance.

The covariance matrix is never materialised. :mod:`Jacobi-Davidson <spendlens.llm.davidson>` only needs its
products with a few vectors, each computed in one pass in which tasks centre their rows before multiplying.
A mean far larger than the spread therefore costs no precision, and task output size is independent of row count.

Rows have an integer ``vec_id`` and a numeric ``embedding``. An embedding is *invalid*, and is always skipped, if
it is null or empty, contains a null or non-finite value, or does not have the most common dimension.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.corpus import stored
from spendlens.llm.davidson import compute_top_eigenpairs, precision
from spendlens.llm.model_files import load_arrays, save_arrays

_VALUES_PER_BATCH = 1 << 20


class Whitening(NamedTuple):
    """A whitening model fitted to ``count`` distinct vectors, with its fit diagnostics.

    Attributes:
        mean: Two rows that sum to the mean. The second corrects the rounding error of the first.
        components: Unit eigenvectors of the covariance as columns, each with its largest-magnitude entry positive.
        variances: The eigenvalues in descending order. All covariances are normalised by ``count``.
        total_variance: The trace of the covariance.
        residual: The largest eigenpair residual, relative to the largest eigenvalue.
        identity_error: The maximum absolute difference between the whitened covariance and the identity matrix.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    identity_error: float = 0.0

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Centre each row, project it onto the components, and scale it to unit variance."""
        return _subtract_mean(vectors, self.mean) @ (
            self.components / np.sqrt(self.variances)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new ``path``, so that future vectors can be whitened into the same space."""
        save_arrays(spark, path, "whitening", self._asdict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load the model saved at ``path``."""
        arrays = load_arrays(spark, path, "whitening")
        return cls(
            **{
                name: array if array.ndim else array.item()
                for name, array in arrays.items()
            }
        )


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit up to ``components`` principal components to the deduplicated valid vectors.

    Zero-variance directions are dropped, so empty or very small inputs yield fewer components or none.
    Ties for the most common dimension go to the largest, and equal variances get an arbitrary orthonormal basis.
    """
    if components < 1:
        raise ValueError("components must be at least 1.")
    distinct_df = stored(
        vectors.filter(_is_finite()).select(_numbers().alias("embedding")).distinct()
    )
    dim_counts_df = distinct_df.groupBy(F.size("embedding").alias("size")).count()
    dim, count = dim_counts_df.orderBy(F.desc("count"), F.desc("size")).first() or (
        0,
        0,
    )
    if not count:
        return Whitening(0, np.zeros((2, 0)), np.zeros((0, 0)), np.zeros(0))
    valid_df = distinct_df.filter(F.size("embedding") == dim)

    def average(chunk_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _sum_over_vectors(valid_df, dim, chunk_fn) / count

    approx_mean = average(lambda rows: rows.sum(axis=0))
    mean = np.stack(
        [approx_mean, average(lambda rows: (rows - approx_mean).sum(axis=0))]
    )
    (total_variance,) = average(
        lambda rows: np.square(_subtract_mean(rows, mean)).sum()
    )

    def multiply_covariance(columns: np.ndarray) -> np.ndarray:
        return average(partial(_multiply_scatter_matrix, mean, columns)).reshape(
            columns.shape
        )

    eigenvalues, eigenvectors, residuals = compute_top_eigenpairs(
        multiply_covariance, dim, min(components, dim)
    )
    has_variance = eigenvalues > precision(dim) * total_variance
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    model = Whitening(
        count,
        mean,
        eigenvectors[:, has_variance],
        eigenvalues[has_variance],
        float(total_variance),
        float(residuals.max()),
    )
    if not has_variance.any():
        return model
    moments = average(partial(_compute_whitened_moments, model)).reshape(
        -1, has_variance.sum()
    )
    covariance = moments[1:] - np.outer(moments[0], moments[0])
    return model._replace(
        identity_error=float(np.abs(covariance - np.eye(len(covariance))).max())
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Return each valid row's ``vec_id``, ``embedding`` and ``whitened`` coordinates, without a shuffle.

    Rows with null or duplicate ids, or duplicate vectors, are preserved.
    """
    dim, num_components = model.components.shape

    @F.arrow_udf("array<double>")
    def whiten_udf(embeddings: pa.Array) -> pa.Array:
        values = [
            model.whitened(rows).ravel()
            for rows in _iter_matrix_chunks(embeddings, dim)
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(embeddings) + 1) * num_components, np.concatenate(values)
        )

    valid_df = vectors.filter(_is_finite() & (F.size("embedding") == dim))
    return valid_df.select(
        "vec_id", "embedding", whiten_udf(_numbers()).alias("whitened")
    )


def _numbers() -> Column:
    return F.col("embedding").cast("array<double>")


def _is_finite() -> Column:
    # Spark sorts NaN above infinity, so the upper bound also rejects NaN.
    in_range = (F.array_min(_numbers()) > -np.inf) & (F.array_max(_numbers()) < np.inf)
    return in_range & ~F.exists("embedding", F.isnull)


def _subtract_mean(rows: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return rows - mean[0] - mean[1]


def _multiply_scatter_matrix(
    mean: np.ndarray, columns: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    centred = _subtract_mean(rows, mean)
    return centred.T @ (centred @ columns)


def _compute_whitened_moments(model: Whitening, rows: np.ndarray) -> np.ndarray:
    whitened = model.whitened(rows)
    return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])


def _iter_matrix_chunks(embeddings: pa.Array, dim: int) -> Iterator[np.ndarray]:
    rows = embeddings.flatten().to_numpy().reshape(-1, dim)
    chunk_size = 1 + _VALUES_PER_BATCH // dim
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _sum_over_vectors(
    vectors: DataFrame, dim: int, chunk_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``chunk_fn`` over all vectors. Spark aggregates partial sums, so only the total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.ravel(chunk_fn(rows))
            for batch in batches
            for rows in _iter_matrix_chunks(batch["embedding"], dim)
        )
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return cell_sums.sort_by("cell").column(1).to_numpy()
