"""The Hodges-Lehmann shift between two arms, computed without materializing their pairwise differences."""

import math
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, rint

from cytoloom.functions.numeric import Z_95


def hodges_lehmann(
    df: DataFrame, keys: Sequence[str], value: str, in_first: Column, precision: float
) -> DataFrame:
    """Estimate the median pairwise difference (first arm minus second) and its rank-based 95% confidence interval.

    Spark reduces each group to a histogram with bin width ``precision``, which changes each difference by at
    most one bin width. The histogram's size depends on the value range rather than the row count. Order
    statistics of the differences are then found by binary search.
    """
    histogram = (
        df.dropna(subset=value)
        .groupBy(*keys, rint(col(value) / precision).cast("long").alias("step"))
        .agg(count_if(in_first).alias("n_first"), count_if(~in_first).alias("n_second"))
    )

    def estimate_shift(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        n_first = int(bins["n_first"].sum())
        n_second = int(bins["n_second"].sum())
        if not n_first or not n_second:
            return pd.DataFrame()
        n_pairs = n_first * n_second
        ci_rank = max(
            1,
            math.floor(
                n_pairs / 2 - Z_95 * math.sqrt(n_pairs * (n_first + n_second + 1) / 12)
            ),
        )
        ranks = ((n_pairs + 1) // 2, n_pairs // 2 + 1, ci_rank, n_pairs + 1 - ci_rank)
        median_low, median_high, ci_low, ci_high = (
            precision * diff for diff in _differences_at_ranks(bins, ranks)
        )
        return pd.DataFrame(
            [(*key, n_first, n_second, (median_low + median_high) / 2, ci_low, ci_high)]
        )

    result_ddl = (
        "n_first bigint, n_second bigint, shift double, ci_low double, ci_high double"
    )
    return histogram.groupBy(*keys).applyInPandas(
        estimate_shift, f"{df.select(*keys).schema.toDDL()}, {result_ddl}"
    )


def _differences_at_ranks(bins: pd.DataFrame, ranks: Sequence[int]) -> list[int]:
    """Return the cross-arm pairwise differences at the given 1-based ranks, in units of the bin width."""
    bins = bins.sort_values("step")
    first = bins[bins["n_first"] > 0]
    second = bins[bins["n_second"] > 0]
    first_values = first["step"].to_numpy()
    first_counts = first["n_first"].to_numpy(float)
    second_values = second["step"].to_numpy()
    second_at_or_above = np.append(
        second["n_second"].to_numpy(float)[::-1].cumsum()[::-1], 0.0
    )

    def count_pairs_up_to(max_diff: int) -> float:
        return (
            first_counts
            * second_at_or_above[
                np.searchsorted(second_values, first_values - max_diff)
            ]
        ).sum()

    diff_range = range(
        first_values[0] - second_values[-1], first_values[-1] - second_values[0]
    )
    return [
        diff_range.start + bisect_left(diff_range, float(rank), key=count_pairs_up_to)
        for rank in ranks
    ]
