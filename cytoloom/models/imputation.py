"""Multiple imputation of missed visits in a two-arm study.

A unit's outcome vector at a visit is the arm's mean for that visit, plus a normal random intercept per unit,
plus normal noise. Means are estimated by generalized least squares, so they stay unbiased when dropout depends
on earlier observations. A trajectory (the ``course`` column) is a flat array in visit order, with NaN for
missed visits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame

from cytoloom.functions.arrays import to_matrix
from cytoloom.models.fitting import sum_over_batches

_N_REFITS = 8
_FLOOR = 1e-6


@dataclass(frozen=True)
class VisitModel:
    """Fitted imputation model.

    ``means`` is indexed by arm, visit and outcome, and ``uncertainty`` is their covariance matrix per arm.
    ``between`` and ``within`` are the between-unit and within-unit covariance matrices.
    """

    means: np.ndarray
    uncertainty: np.ndarray
    between: np.ndarray
    within: np.ndarray

    def draw_means(self, rng: np.random.Generator) -> np.ndarray:
        """Sample the means for one imputation, so that imputations also reflect parameter uncertainty."""
        errors = [
            _matrix_sqrt(covariance) @ rng.standard_normal(len(covariance))
            for covariance in self.uncertainty
        ]
        return self.means + np.reshape(errors, self.means.shape)

    def complete(
        self, trajectories: np.ndarray, means: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Impute missing values in ``trajectories`` given ``means``, both indexed by unit, visit and outcome.

        A unit's random draws depend only on its seed, not on the task or batch that processes it.
        """
        _, n_visits, n_outcomes = trajectories.shape
        normals = _sample_standard_normals(seeds, (n_visits + 1) * n_outcomes).reshape(
            -1, n_visits + 1, n_outcomes
        )
        n_observed = np.isfinite(trajectories[:, :, 0]).sum(axis=1)
        intercepts = np.nansum(trajectories - means, axis=1) / n_observed[:, None]
        for count in np.unique(n_observed):
            gain = self.between @ np.linalg.inv(self.between + self.within / count)
            mask = n_observed == count
            intercepts[mask] = intercepts[mask] @ gain.T + normals[
                mask, -1
            ] @ _matrix_sqrt(self.between - gain @ self.between)
        return np.where(
            np.isnan(trajectories),
            means + intercepts[:, None] + normals[:, :-1] @ _matrix_sqrt(self.within),
            trajectories,
        )


def fit_visit_model(units_df: DataFrame, n_visits: int, n_outcomes: int) -> VisitModel:
    """Fit the model to rows of ``arm`` (0 or 1) and ``course``.

    A single pass aggregates cross-products per arm and visit pattern.
    """
    width = n_visits * n_outcomes
    n_patterns = 2**n_visits
    shape = (2, n_patterns, width + 1, width + 1)

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        trajectories = to_matrix(batch["course"], width)
        group_ids = batch["arm"].to_numpy() * n_patterns + np.isfinite(
            trajectories[:, ::n_outcomes]
        ) @ 2 ** np.arange(n_visits)
        augmented = np.column_stack(
            [np.ones(len(trajectories)), np.nan_to_num(trajectories)]
        )
        cross_products = np.zeros(shape)
        for group_id in np.unique(group_ids):
            cross_products[divmod(group_id, n_patterns)] = (
                augmented[group_ids == group_id].T @ augmented[group_ids == group_id]
            )
        return cross_products

    # Drop pattern 0, which represents units with no observed visits.
    pattern_stats = _VisitPatternStats(
        sum_over_batches(units_df.select("arm", "course"), compute_batch_stats, shape)[
            :, 1:
        ],
        n_visits,
        n_outcomes,
    )
    between = np.zeros((n_outcomes, n_outcomes))
    within = np.eye(n_outcomes)
    for _ in range(_N_REFITS):
        means, mean_covariance = pattern_stats.means_given(between, within)
        between, within = pattern_stats.covariances_given(means)
    return VisitModel(
        means.reshape(2, n_visits, n_outcomes), mean_covariance, between, within
    )


class _VisitPatternStats:
    """Sufficient statistics (count, sum, sum of outer products) by arm (``a``) and attendance pattern (``p``)."""

    def __init__(self, cross_products: np.ndarray, n_visits: int, n_outcomes: int):
        self.n_visits = n_visits
        self.n_outcomes = n_outcomes
        self.sizes = cross_products[..., 0, 0]
        self.sums = cross_products[..., 0, 1:]
        self.squares = cross_products[..., 1:, 1:]
        attended = (np.arange(1, 2**n_visits)[:, None] >> np.arange(n_visits)) & 1
        self.n_attended = attended.sum(axis=1)
        self.seen = np.repeat(attended, n_outcomes, axis=1)

    def means_given(
        self, between: np.ndarray, within: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each arm's generalized least-squares mean trajectory and its covariance matrix."""
        visit_identity = np.eye(self.n_visits)
        identity = np.eye(self.n_visits * self.n_outcomes)
        covariance = np.kron(np.ones_like(visit_identity), between) + np.kron(
            visit_identity, within
        )
        # For each pattern, invert the observed submatrix of the covariance and pad it with zeros.
        both_observed = self.seen[:, :, None] * self.seen[:, None, :]
        precisions = (
            np.linalg.inv(np.where(both_observed, covariance, identity)) * both_observed
        )
        # A weak smoothing prior on successive visits defines the mean of a visit that no unit in the arm attended.
        differences = np.kron(np.diff(visit_identity, axis=0), np.eye(self.n_outcomes))
        prior_precision = differences.T @ differences + _FLOOR * identity

        mean_covariance = np.linalg.inv(
            np.einsum("ap,pij->aij", self.sizes, precisions) + prior_precision
        )
        weighted_sums = np.einsum("pij,apj->ai", precisions, self.sums)
        return np.einsum("aij,aj->ai", mean_covariance, weighted_sums), mean_covariance

    def covariances_given(self, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the between-unit and within-unit covariances by an analysis of variance of the residuals."""
        expected = means[:, None] * self.seen
        cross_term = np.einsum(
            "api,apj->pij", self.sums - self.sizes[..., None] * expected / 2, expected
        )
        scatter = (self.squares.sum(axis=0) - cross_term - cross_term.mT).reshape(
            -1, *[self.n_visits, self.n_outcomes] * 2
        )
        between_scatter = scatter.sum(axis=(1, 3)) / self.n_attended[:, None, None] ** 2
        within_scatter = np.einsum("pvivj->ij", scatter) - np.einsum(
            "p,pij->ij", self.n_attended, between_scatter
        )

        n_units = self.sizes.sum(axis=0)
        within = within_scatter / max(
            n_units @ (self.n_attended - 1), 1
        ) + _FLOOR * np.eye(self.n_outcomes)
        between_sqrt = _matrix_sqrt(
            (between_scatter.sum(axis=0) - within * (n_units / self.n_attended).sum())
            / max(n_units.sum(), 1)
        )
        return between_sqrt @ between_sqrt, within


def _matrix_sqrt(covariance: np.ndarray) -> np.ndarray:
    """Return the symmetric matrix square root, clipping negative eigenvalues to 0."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return eigenvectors * np.sqrt(eigenvalues.clip(0)) @ eigenvectors.T


def _sample_standard_normals(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` standard normal values per seed, using the Box-Muller transform on hashed counters."""
    counters = hash_array(seeds)[:, None] + np.arange(2 * count, dtype=np.uint64)
    uniform = ((hash_array(counters.ravel()) >> np.uint64(11)) + 0.5).reshape(
        -1, 2, count
    ) / 2**53
    return np.sqrt(-2 * np.log(uniform[:, 0])) * np.cos(2 * np.pi * uniform[:, 1])
