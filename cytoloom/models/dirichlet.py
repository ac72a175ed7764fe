"""Maximum-likelihood estimation for the Dirichlet-multinomial distribution.

The likelihood depends only on the frequencies of the category counts and row totals. Spark aggregates
the rows into that histogram once, and each optimization pass reads only the histogram.
"""

from collections.abc import Hashable, Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from cytoloom.models.fitting import Fit, TrialPoints, maximize, sum_over_batches
from cytoloom.workspace import checkpoint

# Candidate precisions (sums of the alphas) for the initial grid search.
_PRECISIONS = np.logspace(-2, 10, 25)

# Stirling's series is accurate to double precision for arguments at or above this value.
_STIRLING_FROM = 20


class _GroupSummary(NamedTuple):
    """Summary statistics for one group. Its limit is the multinomial obtained as the alphas tend to infinity."""

    sums: np.ndarray
    mean_shares: np.ndarray
    is_mixed: bool
    largest_total: int

    def grid(self) -> np.ndarray:
        return np.vstack(
            [
                np.outer(_PRECISIONS, proportions)
                for proportions in (self.sums / self.sums.sum(), self.mean_shares)
            ]
        )

    def beats_limit(self, fit: Fit) -> bool:
        multinomial_log_likelihood = self.sums @ np.log(self.sums / self.sums.sum())
        return fit.log_likelihood - multinomial_log_likelihood > 1e-13 * abs(
            multinomial_log_likelihood
        )

    def drifts_to_limit(self, fit: Fit) -> bool:
        return np.exp(
            fit.parameters
        ).sum() > 100 * self.largest_total and not self.beats_limit(fit)


def fit_dirichlet_multinomial(
    df: DataFrame, group_col: str, count_cols: Sequence[str]
) -> dict[Hashable, np.ndarray | None]:
    """Estimate the alphas for each group. ``group_col`` must have low cardinality and ``df`` must be checkpointed.

    A group maps to ``None`` if its likelihood has no maximum at finite positive alphas: a category never occurs,
    no row contains multiple categories, or the counts are not overdispersed relative to a multinomial.
    """
    total_expr = " + ".join(count_cols)
    summaries = df.groupBy(group_col).agg(
        array(*[F.sum(col(name).cast("double")) for name in count_cols]).alias("sums"),
        array(*[expr(f"avg({name} / ({total_expr}))") for name in count_cols]).alias(
            "mean_shares"
        ),
        expr(f"any(greatest({', '.join(count_cols)}) < {total_expr}) AS is_mixed"),
        expr(f"max({total_expr}) AS largest_total"),
    )
    # Count the row totals as an extra, final category.
    value_exprs = ", ".join([*count_cols, total_expr])
    exploded = df.selectExpr(
        f"{group_col} AS name", f"posexplode(array({value_exprs})) AS (category, value)"
    )
    histogram = checkpoint(
        exploded.filter("value > 0").groupBy(exploded.columns).count()
    )

    groups = {
        name: _GroupSummary(*map(np.array, values))
        for name, *values in summaries.collect()
    }
    eligible_groups = {
        name: summary
        for name, summary in groups.items()
        if summary.is_mixed and summary.sums.all()
    }
    return dict.fromkeys(groups) | (
        _find_finite_maxima(histogram, eligible_groups) if eligible_groups else {}
    )


def _find_finite_maxima(
    histogram: DataFrame, groups: Mapping[Hashable, _GroupSummary]
) -> dict[Hashable, np.ndarray]:
    """Maximize each group's likelihood, starting from the best point of a coarse grid search.

    If no grid point improves on the multinomial limit, search for a local maximum at low precision instead.
    """
    initial_params = {}
    for name, grid_fits in _evaluate_likelihoods(
        histogram, {name: group.grid() for name, group in groups.items()}
    ).items():
        best_fit = max(grid_fits, key=lambda fit: fit.log_likelihood)
        initial_params[name] = (
            best_fit.parameters
            if groups[name].beats_limit(best_fit)
            else np.log(groups[name].mean_shares)
        )

    def evaluate(trials: TrialPoints) -> dict[Hashable, Fit | None]:
        fits = _evaluate_likelihoods(
            histogram,
            {name: np.exp([log_alphas]) for name, log_alphas in trials.items()},
        )
        return {
            name: None if groups[name].drifts_to_limit(fit) else fit
            for name, (fit,) in fits.items()
        }

    fits = maximize(evaluate, initial_params, tolerance=1e-9, longest_step=1.0)
    return {
        name: np.exp(fit.parameters)
        for name, fit in fits.items()
        if fit and groups[name].beats_limit(fit)
    }


def _evaluate_likelihoods(
    histogram: DataFrame, alphas: Mapping[Hashable, np.ndarray]
) -> dict[Hashable, list[Fit]]:
    """Evaluate each group's log-likelihood at every row of its ``alphas`` matrix in a single pass."""
    # Shape: (group, candidate, category). The row-total category uses the sum of the alphas.
    augmented_alphas = np.array(
        [
            np.column_stack([candidates, candidates.sum(axis=1)])
            for candidates in alphas.values()
        ]
    )
    shape = (*augmented_alphas.shape, 3)

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape)
        for (group_idx, name), category in product(enumerate(alphas), range(shape[2])):
            bins = batch.filter(
                pc.and_(
                    pc.equal(batch["name"], name), pc.equal(batch["category"], category)
                )
            )
            values, weights = (
                bins[column].to_numpy().astype(float) for column in ("value", "count")
            )
            for candidate_idx, alpha in enumerate(
                augmented_alphas[group_idx, :, category]
            ):
                sums[group_idx, candidate_idx, category] = (
                    _log_rising_factorial(alpha, values) @ weights
                )
        return sums

    sums = sum_over_batches(histogram, compute_batch_stats, shape)
    return {
        name: list(map(_likelihood_at, candidates, group_sums))
        for (name, candidates), group_sums in zip(alphas.items(), sums)
    }


def _likelihood_at(alphas: np.ndarray, sums: np.ndarray) -> Fit:
    """Build a :class:`Fit` parameterized by ``log(alphas)`` from per-category sums of :func:`_log_rising_factorial`."""
    (values, first_derivs, second_derivs), (
        total_value,
        total_first_deriv,
        total_second_deriv,
    ) = (sums[:-1].T, sums[-1])
    gradient = alphas * (first_derivs - total_first_deriv)
    information = total_second_deriv * np.outer(alphas, alphas) - np.diag(
        alphas**2 * second_derivs + gradient
    )
    return Fit(np.log(alphas), values.sum() - total_value, gradient, information)


def _log_rising_factorial(alpha: float, counts: np.ndarray) -> np.ndarray:
    """Compute ``lgamma(alpha + counts) - lgamma(alpha)`` and its first two derivatives. Stable for very large alpha."""
    result = np.zeros((3, len(counts)))
    while alpha < _STIRLING_FROM:
        result -= [
            np.log1p(counts / alpha),
            1 / (alpha + counts) - 1 / alpha,
            alpha**-2 - (alpha + counts) ** -2,
        ]
        alpha += 1
    end = alpha + counts
    log_ratio = np.log1p(counts / alpha)
    leading_terms = [
        (alpha - 0.5) * log_ratio + counts * (np.log(end) - 1),
        log_ratio,
        -counts / (alpha * end),
    ]
    return (
        result
        + leading_terms
        + _stirling_tails(end)
        - _stirling_tails(np.array([alpha]))
    )


def _stirling_tails(z: np.ndarray) -> np.ndarray:
    """Compute the higher-order terms of the asymptotic series for lgamma, digamma and trigamma."""
    u, w = 1 / z, 1 / (z * z)
    return np.array(
        [
            u * (1 / 12 - w * (1 / 360 - w * (1 / 1260 - w / 1680))),
            -u / 2 - w * (1 / 12 - w * (1 / 120 - w * (1 / 252 - w / 240))),
            w / 2 + u * w * (1 / 6 - w * (1 / 30 - w * (1 / 42 - w / 30))),
        ]
    )
