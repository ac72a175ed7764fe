"""Numeric column expressions. Published results depend on the exact order of floating-point operations."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    nullif,
    sqrt,
    try_divide,
    when,
)

# The standard normal quantile used for all 95% confidence intervals.
Z_95 = 1.96

# Magnitudes below this threshold are treated as floating-point noise.
EPSILON = 1e-9


def percentage(count: Column | str, total: Column | str) -> Column:
    """Return ``count / total * 100``, or null if total is 0. The order matters because ties depend on the last bit."""
    return try_divide(count, total) * 100


def round_half_even(name: str, decimals: int) -> Column:
    """Scale the column, round half to even and scale back, matching NumPy. The column name is preserved."""
    return expr(f"rint({name} * 1e{decimals}) / 1e{decimals} AS {name}")


def round_p_value(name: str = "p_value") -> Column:
    """Round a p-value to four decimal places for reporting."""
    return round_half_even(name, 4)


def zero_if_negligible(value: Column) -> Column:
    """Replace values whose magnitude is below :data:`EPSILON` with exactly 0."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def wilson_interval(successes: str, trials: str) -> tuple[Column, Column]:
    """Return the 95% Wilson score interval of a proportion, with exact bounds at 0 and 1. Null for zero trials."""
    k = col(successes).cast("double")
    n = nullif(col(trials), lit(0))
    centre = (k + Z_95**2 / 2) / (n + Z_95**2)
    margin = Z_95 * sqrt(k * (n - k) / n + Z_95**2 / 4) / (n + Z_95**2)
    return when(k / n == 0, 0.0).otherwise(centre - margin), when(
        k == n, 1.0
    ).otherwise(centre + margin)


def linear_combination(
    vector: str, weights: Sequence[float], offset: float = 0.0
) -> Column:
    """Return the dot product of an array column with constant weights, plus ``offset``."""
    terms = [
        f"{vector}[{index}] * {float(weight)!r}D"
        for index, weight in enumerate(weights)
    ]
    return expr(" + ".join([*terms, f"{float(offset)!r}D"]))


def ordinal_position(name: str, ordered_values: Sequence[str]) -> Column:
    """Return the 1-based position of the column's value in ``ordered_values``, for use as a sort key."""
    return array_position(lit(list(ordered_values)), col(name))


def hashed_uniform(name: str) -> Column:
    """Hash the column's value to a deterministic pseudorandom number in (0, 1], independent of partitioning."""
    return expr(f"(shiftrightunsigned(xxhash64({name}), 12) + 1) / {2**52}")


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({name}) / 86400)))")
