"""Principal component analysis and Mahalanobis distances, computed from means and covariance matrices."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr

from cytoloom.functions.arrays import from_matrix, to_matrix
from cytoloom.workspace import materialize_lookup_table

# A covariance matrix is treated as singular if the ratio of its smallest to largest eigenvalue is at most this value.
_SINGULARITY_TOLERANCE = 1e-13


class PrincipalAxes(NamedTuple):
    """PCA result: the mean, the principal axes (one per row), and each axis's explained variance ratio."""

    mean: np.ndarray
    axes: np.ndarray
    variance_shares: np.ndarray


def compute_moments(
    df: DataFrame, group_cols: Sequence[str], vector_col: str, n_dims: int
) -> DataFrame:
    """Aggregate per group: ``n``, the vector ``mean``, and the upper triangle of the sample ``covariance``."""
    means = ", ".join(f"avg({vector_col}[{i}])" for i in range(n_dims))
    pairs = combinations_with_replacement(range(n_dims), 2)
    covariances = ", ".join(
        f"coalesce(covar_samp({vector_col}[{i}], {vector_col}[{j}]), 0)"
        for i, j in pairs
    )
    return df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        expr(f"array({means}) AS mean"),
        expr(f"array({covariances}) AS covariance"),
    )


def principal_axes(
    df: DataFrame, vector_col: str, n_dims: int, n_axes: int
) -> PrincipalAxes:
    """Compute the top ``n_axes`` principal axes as unit row vectors whose largest-magnitude entry is positive."""
    n, mean, upper_triangle = compute_moments(df, [], vector_col, n_dims).first()
    eigvals, eigvecs = np.linalg.eigh(
        _to_symmetric_matrices(np.array(upper_triangle), n_dims)
    )
    axes = eigvecs.T[::-1][:n_axes]
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    variance_ratios = eigvals[::-1][:n_axes] / (eigvals.sum() or 1)
    return PrincipalAxes(
        np.array(mean) if n else np.zeros(n_dims), axes * signs, variance_ratios
    )


def with_mahalanobis(
    df: DataFrame,
    group_cols: Sequence[str],
    vector_col: str,
    n_dims: int,
    min_rows: int,
) -> DataFrame:
    """Add a ``score`` column with each row's squared Mahalanobis distance from its group mean.

    Groups with fewer than ``min_rows`` rows are dropped. The score is null if the group's covariance is singular.
    """

    @arrow_udf("array<double>")
    def compute_whitening(upper_triangles: pa.Array) -> pa.Array:
        eigvals, eigvecs = np.linalg.eigh(
            _to_symmetric_matrices(
                to_matrix(upper_triangles, n_dims * (n_dims + 1) // 2), n_dims
            )
        )
        is_invertible = eigvals[:, 0] > _SINGULARITY_TOLERANCE * eigvals[:, -1]
        whitening_matrices = (
            eigvecs / np.sqrt(np.where(is_invertible[:, None], eigvals, 1))[:, None, :]
        )
        return pc.if_else(
            is_invertible,
            from_matrix(whitening_matrices.reshape(-1, n_dims * n_dims)),
            None,
        )

    moments = compute_moments(df, group_cols, vector_col, n_dims).filter(
        col("n") >= min_rows
    )
    models = materialize_lookup_table(
        moments.select(
            *group_cols, "mean", compute_whitening("covariance").alias("whitening")
        )
    )
    whitened_exprs = (
        " + ".join(
            f"({vector_col}[{i}] - mean[{i}]) * whitening[{i * n_dims + j}]"
            for i in range(n_dims)
        )
        for j in range(n_dims)
    )
    score_expr = " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened_exprs)
    return df.join(models, list(group_cols)).selectExpr(
        *df.columns, f"{score_expr} AS score"
    )


def _to_symmetric_matrices(upper_triangles: np.ndarray, n_dims: int) -> np.ndarray:
    matrices = np.zeros((*upper_triangles.shape[:-1], n_dims, n_dims))
    row_idx, col_idx = np.triu_indices(n_dims)
    matrices[..., row_idx, col_idx] = matrices[..., col_idx, row_idx] = upper_triangles
    return matrices
