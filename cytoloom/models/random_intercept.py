"""A two-arm linear model with a normal random intercept per unit, fitted by maximum likelihood."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

# Ratios of unit to residual variance, used to bracket the likelihood maxima.
_VARIANCE_RATIO_GRID = np.append(0, np.logspace(-12, 36, 193))

_RESULT_SCHEMA = (
    "n_units bigint, n bigint, intercept double, effect double, std_error double, "
    "unit_variance double, residual_variance double"
)


class _ProfileFit(NamedTuple):
    """The profile likelihood fit at a fixed variance ratio."""

    deviance: float
    slope: float
    estimates: tuple[float, ...]


def fit_random_intercept(
    df: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    value_col: str,
    is_first_arm: Column,
) -> DataFrame:
    """Estimate the second arm's mean (``intercept``), the first arm's ``effect`` and both variances per group.

    Units with the same arm and size can be pooled in the likelihood, so Spark aggregates a group to one row per
    arm and distinct size; ``n`` rows have fewer than ``sqrt(2n)`` distinct sizes. Groups with a missing arm or no
    within-unit variation are omitted.
    """
    unit_stats_df = df.groupBy(
        *keys, unit_col, is_first_arm.cast("int").alias("arm")
    ).agg(
        count(value_col).alias("size"),
        avg(value_col).alias("mean"),
        expr(
            f"if(min({value_col}) < max({value_col}), var_pop({value_col}) * count({value_col}), 0) AS within"
        ),
    )
    strata_df = unit_stats_df.groupBy(*keys, "arm", "size").agg(
        count("*").alias("units"),
        avg("mean").alias("mean"),
        expr("var_pop(mean) * count(*) AS between"),
        F.sum("within").alias("within"),
    )

    def fit_group(key: tuple, summary: pd.DataFrame) -> pd.DataFrame:
        if summary["arm"].nunique() < 2 or not summary["within"].any():
            return pd.DataFrame()
        return pd.DataFrame(
            [
                (
                    *key,
                    summary["units"].sum(),
                    summary["units"] @ summary["size"],
                    *_estimate_parameters(summary),
                )
            ]
        )

    return strata_df.groupBy(*keys).applyInPandas(
        fit_group, f"{df.select(*keys).schema.toDDL()}, {_RESULT_SCHEMA}"
    )


def _estimate_parameters(summary: pd.DataFrame) -> tuple[float, ...]:
    """Maximize the profile likelihood over the variance ratio; all other parameters then have closed forms."""
    columns = ("arm", "size", "units", "mean", "between", "within")
    arm, size, n_units, mean, ss_between, ss_within = (
        summary[name].to_numpy() for name in columns
    )
    n = n_units @ size

    def fit_at_ratio(ratio: float) -> _ProfileFit:
        weight = size / (1 + size * ratio)
        precision = np.bincount(arm, n_units * weight)
        arm_means = np.bincount(arm, n_units * weight * mean) / precision
        sq_deviations = ss_between + n_units * (mean - arm_means[arm]) ** 2
        variance = (ss_within.sum() + weight @ sq_deviations) / n
        std_error = np.sqrt(variance * (1 / precision).sum())
        return _ProfileFit(
            deviance=n * np.log(variance) + n_units @ np.log1p(size * ratio),
            slope=n_units @ weight - weight**2 @ sq_deviations / variance,
            estimates=(
                arm_means[0],
                arm_means[1] - arm_means[0],
                std_error,
                ratio * variance,
                variance,
            ),
        )

    candidates = [fit_at_ratio(0.0)]
    slopes = [fit_at_ratio(ratio).slope for ratio in _VARIANCE_RATIO_GRID]
    for (low, high), (low_slope, high_slope) in zip(
        pairwise(_VARIANCE_RATIO_GRID), pairwise(slopes)
    ):
        if low_slope < 0 <= high_slope:
            for _ in range(55):
                middle = (low + high) / 2
                low, high = (
                    (middle, high) if fit_at_ratio(middle).slope < 0 else (low, middle)
                )
            candidates.append(fit_at_ratio(high))
    return min(candidates).estimates
