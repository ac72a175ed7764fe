"""Latent classes of time courses: a mixture of multivariate regressions, fitted by EM.

Within a class, outcomes are a linear function of the time terms plus a unit-specific intercept. Each unit is
summarized by the centred scatter matrix of its terms and outcomes, so it may have any number of observations at
arbitrary times. Noise follows a Student's t distribution, because with Gaussian noise a few outlier samples would
form their own classes.
"""

from collections import deque
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr

from cytoloom.functions.arrays import from_matrix, to_matrix
from cytoloom.models.fitting import sum_over_batches

_STARTS = 4
_MAX_PASSES = 1000

# A run has converged once its per-unit log-likelihood improves by less than _TOLERANCE in total over _PATIENCE passes.
_TOLERANCE = 1e-6
_PATIENCE = 3

# History length for Anderson acceleration, and step multipliers for extrapolating along the recent update direction.
_MEMORY = 6
_STRIDES = (1, 4)

# Degrees of freedom of the Student's t noise.
_TAILS = 8

# Keeps the estimates finite for empty classes or noise-free outcomes.
_FLOOR = 1e-6

# Column indices of the per-class sufficient statistics returned by the E-step.
_UNITS, _FREEDOM, _LIKELIHOOD, _SCATTER = range(4)


@dataclass(frozen=True)
class CourseMixture:
    """Mixing proportions (``shares``), ``slopes`` (class, term, outcome), and the shared ``noise`` covariance."""

    shares: np.ndarray
    slopes: np.ndarray
    noise: np.ndarray

    @property
    def width(self) -> int:
        """The dimension of a scatter matrix: the number of terms plus the number of outcomes."""
        return sum(self.slopes.shape[1:])

    def memberships(
        self, scatters: np.ndarray, dof: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each unit's posterior class probabilities, per-class robustness weights, and log-likelihood.

        ``dof`` is each unit's observation count minus one. Weights decrease as the Mahalanobis distance grows.
        """
        contrasts = _contrasts(self.slopes)
        quadratic_forms = contrasts @ np.linalg.inv(self.noise) @ contrasts.mT
        sq_distances = scatters @ quadratic_forms.reshape(len(self.shares), -1).T
        posterior_dof = _TAILS + len(self.noise) * dof[:, None]
        log_joint = np.log(self.shares) - posterior_dof / 2 * np.log1p(
            sq_distances / _TAILS
        )
        log_norm = np.logaddexp.reduce(log_joint, axis=1)
        log_likelihoods = log_norm - dof * np.linalg.slogdet(self.noise).logabsdet / 2
        return (
            np.exp(log_joint - log_norm[:, None]),
            posterior_dof / (_TAILS + sq_distances),
            log_likelihoods,
        )

    def membership_column(self) -> Column:
        """Return an array column of class probabilities for the output of :func:`unit_scatter_matrices`."""

        @arrow_udf("array<double>")
        def predict_proba(scatters: pa.Array, n_observations: pa.Array) -> pa.Array:
            posteriors, _, _ = self.memberships(
                to_matrix(scatters, self.width**2), n_observations.to_numpy() - 1
            )
            return from_matrix(posteriors.round(9))

        return predict_proba("scatter", "n")

    def expected_sums(self, units: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Run the E-step: sum membership-weighted counts, degrees of freedom, log-likelihood and scatter per class."""
        scatters = _quantize(to_matrix(units["scatter"], self.width**2))
        dof = units["n"].to_numpy() - 1
        posteriors, weights, log_likelihoods = self.memberships(scatters, dof)
        counts_and_dof = _quantize(posteriors).T @ np.column_stack(
            [np.ones(len(units)), dof]
        )
        class_log_likelihoods = _quantize(
            posteriors * log_likelihoods[:, None], 30
        ).sum(axis=0)
        return np.column_stack(
            [
                counts_and_dof,
                class_log_likelihoods,
                _quantize(posteriors * weights).T @ scatters,
            ]
        )

    def by_falling_share(self) -> "CourseMixture":
        order = np.argsort(-self.shares, kind="stable")
        return CourseMixture(self.shares[order], self.slopes[order], self.noise)

    def coordinates(self) -> np.ndarray:
        """Return the parameters as an unconstrained vector."""
        eigvals, eigvecs = np.linalg.eigh(self.noise)
        return np.concatenate(
            [
                np.log(self.shares),
                self.slopes.ravel(),
                (eigvecs * np.log(eigvals) @ eigvecs.T).ravel(),
            ]
        )

    def moved_to(self, coordinates: np.ndarray) -> "CourseMixture":
        """Return the mixture after a step to the given :meth:`coordinates`, with the step's max norm capped at 1."""
        step = coordinates - self.coordinates()
        coordinates = self.coordinates() + step / max(np.abs(step).max(), 1)
        logits, slopes, log_covariance = np.split(
            coordinates, np.cumsum([self.shares.size, self.slopes.size])
        )
        eigvals, eigvecs = np.linalg.eigh(log_covariance.reshape(self.noise.shape))
        proportions = np.exp(logits - np.logaddexp.reduce(logits))
        return CourseMixture(
            proportions,
            slopes.reshape(self.slopes.shape),
            eigvecs * np.exp(eigvals) @ eigvecs.T,
        )

    def refitted(self, stats: np.ndarray) -> "CourseMixture":
        """Run the M-step: estimate a new mixture from the output of :meth:`expected_sums`."""
        n_terms = self.slopes.shape[1]
        scatters = stats[:, _SCATTER:].reshape(-1, self.width, self.width)
        term_scatter = scatters[:, :n_terms, :n_terms]
        cross_scatter = scatters[:, :n_terms, n_terms:]
        slopes = np.linalg.solve(term_scatter + _FLOOR * np.eye(n_terms), cross_scatter)
        contrasts = _contrasts(slopes)
        noise = (contrasts.mT @ scatters @ contrasts).sum(axis=0) / max(
            stats[:, _FREEDOM].sum(), 1
        )
        class_sizes = stats[:, _UNITS] + _FLOOR
        return CourseMixture(
            class_sizes / class_sizes.sum(), slopes, noise + _FLOOR * np.eye(len(noise))
        )


def unit_scatter_matrices(
    df: DataFrame,
    unit_cols: list[str],
    vector_col: str,
    width: int,
    weight: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate per unit: ``n``, the flattened weighted ``scatter`` matrix of ``vector_col``, and ``extra_aggs``."""
    sum_exprs = [
        expr(f"sum({weight} * {vector_col}[{i}]) AS s{i}") for i in range(width)
    ]
    sum_exprs += [
        expr(f"sum({weight} * {vector_col}[{i}] * {vector_col}[{j}]) AS s{i}_{j}")
        for i, j in combinations_with_replacement(range(width), 2)
    ]
    totals = df.groupBy(unit_cols).agg(
        count("*").alias("n"), *extra_aggs, F.sum(weight).alias("s"), *sum_exprs
    )
    entries = ", ".join(
        f"s{min(i, j)}_{max(i, j)} - s{i} * s{j} / s"
        for i, j in product(range(width), repeat=2)
    )
    return totals.selectExpr(
        *totals.columns[: -len(sum_exprs) - 1], f"array({entries}) AS scatter"
    )


def fit_course_mixture(
    units: DataFrame, n_terms: int, n_outcomes: int, n_classes: int
) -> CourseMixture:
    """Fit a mixture to the checkpointed output of :func:`unit_scatter_matrices`.

    The input vectors must hold the time terms followed by the outcomes. Several randomly initialized EM runs share
    each pass over all units, and the fit with the highest likelihood is returned. Raises ``ArithmeticError`` if any
    run fails to converge.
    """
    rng = np.random.default_rng(0)
    uniform_proportions = np.full(n_classes, 1 / n_classes)
    n_units = units.count()
    initial_slopes = rng.normal(0, 0.3, (_STARTS, n_classes, n_terms, n_outcomes))
    runs = [
        _EMState(CourseMixture(uniform_proportions, slopes, 0.05 * np.eye(n_outcomes)))
        for slopes in initial_slopes
    ]
    for _ in range(_MAX_PASSES):
        active_runs = [run for run in runs if run.trials]
        if not active_runs:
            return max(runs, key=lambda run: run.likelihoods[-1]).best
        stats = iter(
            _expected_sufficient_stats(
                units, [trial for run in active_runs for trial in run.trials]
            )
        )
        for run in active_runs:
            run.advance([next(stats) for _ in run.trials], n_units)
    raise ArithmeticError(
        f"The course classes did not converge in {_MAX_PASSES} passes."
    )


def _expected_sufficient_stats(
    units: DataFrame, mixtures: list[CourseMixture]
) -> np.ndarray:
    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        return np.stack([mixture.expected_sums(batch) for mixture in mixtures])

    shape = (len(mixtures), len(mixtures[0].shares), _SCATTER + mixtures[0].width ** 2)
    return sum_over_batches(units.select("n", "scatter"), compute_batch_stats, shape)


class _EMState:
    """State of one EM run. ``trials`` holds the mixtures to evaluate in the next pass and is empty once converged.

    Standard EM converges slowly when classes overlap. Each pass therefore evaluates the EM update, an Anderson
    acceleration (1965) of recent updates and a few longer steps, then continues from the highest-likelihood trial.
    """

    def __init__(self, start: CourseMixture):
        self.trials = [start]
        self.best = start
        self.likelihoods = []
        self._steps = deque(maxlen=_MEMORY)

    def advance(self, trial_stats: list[np.ndarray], n_units: int) -> None:
        best_trial, best_stats = max(
            zip(self.trials, trial_stats),
            key=lambda pair: pair[1][:, _LIKELIHOOD].sum(),
        )
        self.likelihoods.append(best_stats[:, _LIKELIHOOD].sum() / max(n_units, 1))
        refitted = best_trial.refitted(best_stats)
        self.best = refitted.by_falling_share()
        if (
            len(self.likelihoods) > _PATIENCE
            and self.likelihoods[-1] - self.likelihoods[-1 - _PATIENCE] < _TOLERANCE
        ):
            self.trials = []
            return
        self._steps.append((best_trial.coordinates(), refitted.coordinates()))
        starts, ends = np.array(self._steps).swapaxes(0, 1)
        coefficients = np.linalg.lstsq(
            np.diff(ends - starts, axis=0).T, ends[-1] - starts[-1]
        )[0]
        direction = ends[-1] - starts[max(len(starts) - 2, 0)]
        extrapolated = [
            ends[-1] - coefficients @ np.diff(ends, axis=0),
            *(ends[-1] + step_size * direction for step_size in _STRIDES),
        ]
        self.trials = [refitted, *map(refitted.moved_to, extrapolated)]


def _quantize(values: np.ndarray, bits: int = 17) -> np.ndarray:
    """Round to ``bits`` fractional bits so that sums are exact and the fit does not depend on row order."""
    return np.rint(values * 2**bits) / 2**bits


def _contrasts(slopes: np.ndarray) -> np.ndarray:
    """Build the per-class matrices that map a vector of terms and outcomes to residuals."""
    n_classes, _, n_outcomes = slopes.shape
    return np.concatenate(
        [-slopes, np.tile(np.eye(n_outcomes), (n_classes, 1, 1))], axis=1
    )
