"""Utilities for iterative model fitting: distributed aggregation and Newton's method."""

import math
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_PASSES = 200

# The Hessian is treated as singular if the curvature in any direction is below this fraction of the initial curvature.
_CURVATURE_TOLERANCE = 1e-11
_STEP_TOLERANCE = 1e-6


def sum_over_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``statistic`` to each record batch and sum the resulting arrays of fixed ``shape``.

    Each partition computes a partial sum and Spark aggregates them, so only one array is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(statistic, batches), np.zeros(shape)).ravel()
        nonzero_idx = np.flatnonzero(partial_sum)
        yield pa.record_batch({"place": nonzero_idx, "value": partial_sum[nonzero_idx]})

    sums = (
        df.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(math.prod(shape))
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total.reshape(shape)


@dataclass(frozen=True)
class Fit:
    """The log-likelihood, gradient and observed information (negative Hessian) at ``parameters``."""

    parameters: np.ndarray
    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray


TrialPoints = Mapping[Hashable, np.ndarray]


def maximize(
    evaluate: Callable[[TrialPoints], Mapping[Hashable, Fit | None]],
    initial_params: TrialPoints,
    tolerance: float,
    longest_step: float = math.inf,
) -> dict[Hashable, Fit | None]:
    """Maximize several likelihoods with Newton's method, sharing one pass over the data per iteration.

    A model maps to ``None`` if it has no unique finite maximum: its likelihood is flat in some direction,
    it plateaus as the parameters diverge, or ``evaluate`` returns ``None`` for it.
    """
    states = {
        name: _OptimizerState(params, tolerance, longest_step)
        for name, params in initial_params.items()
    }
    for _ in range(_MAX_PASSES):
        trials = {
            name: state.trial
            for name, state in states.items()
            if state.trial is not None
        }
        if not trials:
            return {name: state.best for name, state in states.items()}
        for name, fit in evaluate(trials).items():
            states[name].advance(fit)
    raise ArithmeticError(
        f"The fits {list(trials)} did not converge in {_MAX_PASSES} passes."
    )


@dataclass
class _OptimizerState:
    """Optimizer state for one model. ``trial`` is the next point to evaluate, or None once ``best`` is final."""

    trial: np.ndarray | None
    tolerance: float
    longest_step: float
    best: Fit | None = None
    scale: np.ndarray | None = None
    last_move: float = math.inf

    def advance(self, fit: Fit | None) -> None:
        if fit and self.best and not _improves(fit, self.best):
            self.trial = (fit.parameters + self.best.parameters) / 2
            return
        if fit and self.scale is None:
            self.scale = np.sqrt(np.abs(fit.information.diagonal()))
        step = _newton_step(fit, self.scale) if fit else None
        if step is None:
            self.trial = self.best = None
            return

        step_norm = np.abs(step).max()
        relative_step = step_norm / (1 + np.abs(fit.parameters).max())
        # Steps shrink rapidly near a maximum, so small steps that stop shrinking are floating-point noise.
        has_converged = (
            relative_step < self.tolerance
            or self.last_move / 2 < relative_step < _STEP_TOLERANCE
        )
        self.trial = (
            None
            if has_converged
            else fit.parameters + step * min(1, self.longest_step / step_norm)
        )
        self.best, self.last_move = fit, relative_step


def _improves(fit: Fit, previous: Fit) -> bool:
    """Check that the log-likelihood did not decrease, allowing for accumulated rounding error."""
    return fit.log_likelihood >= previous.log_likelihood - 1e-11 * abs(
        previous.log_likelihood
    )


def _newton_step(fit: Fit, scale: np.ndarray) -> np.ndarray | None:
    """Return the Newton step, using absolute eigenvalues to ensure ascent, or None if the Hessian is singular."""
    if not scale.all():
        return None
    eigvals, eigvecs = np.linalg.eigh(fit.information / np.outer(scale, scale))
    if np.abs(eigvals).min() < _CURVATURE_TOLERANCE:
        return None
    return eigvecs @ (eigvecs.T @ (fit.gradient / scale) / np.abs(eigvals)) / scale
