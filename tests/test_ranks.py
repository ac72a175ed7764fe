"""Test ranks, quantiles, box plots and rank tests against known values and brute-force references."""

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from cytoloom.operators.rank_tests import benjamini_hochberg, mann_whitney
from cytoloom.operators.ranking import (
    LANE,
    SLICE,
    quantiles,
    rank_counts,
    assign_range_slices,
)
from cytoloom.operators.series import aggregate_trailing_window
from cytoloom.session import changed_settings
from tests.support import to_pandas

# Each case is (first arm, second arm, U statistic, two-sided p-value, method).
RANK_SUM_CASES = [
    ([1, 2, 3], [4, 5, 6], 0, 0.1, "exact"),
    ([19, 22, 16, 29, 24], [20, 11, 17, 12], 17, 1 / 9, "exact"),
    ([1, 4], [2, 3], 2, 1, "exact"),
    (range(1, 9), range(9, 18), 0, 0.0000822707, "exact"),
    (range(1, 10), range(10, 19), 0, 0.0004122948, "asymptotic"),
    ([1, 2, 2, 3], [2, 3, 4, 5], 2.5, 0.1366582477, "asymptotic"),
    ([1, 1], [2, 3], 0, 0.2206713619, "asymptotic"),
    ([5, 5, 5], [5, 5], 3, 1, "asymptotic"),
    ([0], range(1, 40), 0, 0.05, "exact"),
]

# Each case is (values, [q1, median, q3, lower whisker, upper whisker], outliers).
BOX_CASES = [
    ([*range(1, 10), 100], [3.25, 5.5, 7.75, 1, 9], [100]),
    ([1, 2, 3, 100], [1.75, 2.5, 27.25, 1, 27.25], [100]),
    ([0, 100, 100, 100], [75, 100, 100, 75, 100], [0]),
    ([1, 2, 3, 4, 7], [2, 3, 4, 1, 7], []),
    ([5], [5] * 5, []),
]


@pytest.fixture(scope="module")
def lopsided() -> pd.DataFrame:
    """Skewed data with one dominant group. A third of the values are zero, and many are null or nearly equal."""
    rng, n = np.random.default_rng(0), 30_000
    value_choices = [
        0.0,
        -0.0,
        np.nan,
        20 + rng.normal(0, 1e-12, n),
        rng.normal(0, 50, n).round(),
    ]
    return pd.DataFrame(
        {
            "name": rng.choice(["big", "small", None], n, p=[0.9, 0.001, 0.099]),
            "value": np.choose(
                rng.choice(5, n, p=[0.3, 0.05, 0.15, 0.3, 0.2]), value_choices
            ),
            "marked": rng.random(n) < 0.3,
        }
    )


def test_rank_counts_match_numpy_sort(spark, lopsided):
    df = spark.createDataFrame(pa.table(lopsided))
    actual = to_pandas(rank_counts(df, ["name"], "value", {"marked": col("marked")}))
    assert len(actual) == len(lopsided)
    for _, group in actual.dropna(subset="value").groupby("name", dropna=False):
        marked_values = np.sort(group.loc[group["marked"], "value"])
        below, at_or_below = (
            np.searchsorted(marked_values, group["value"], side)
            for side in ("left", "right")
        )
        assert (group["marked_below"] == below).all() and (
            group["marked_tied"] == at_or_below - below
        ).all()
        assert (group["marked_total"] == len(marked_values)).all()


def test_lane_size_is_bounded_for_skewed_values(spark, lopsided):
    lane_counts = (
        assign_range_slices(spark.createDataFrame(pa.table(lopsided)), "value")
        .groupBy(SLICE, LANE)
        .count()
    )
    assert lane_counts.agg(F.max("count")).first()[0] < 0.07 * len(lopsided)


def test_quantiles_match_numpy_exactly(spark, lopsided):
    levels = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "odd": 0.937, "highest": 1.0}
    df = spark.createDataFrame(pa.table(lopsided))
    actual = (
        to_pandas(quantiles(df, ["name"], "value", levels))
        .fillna("none")
        .set_index("name")
    )
    for name, values in lopsided.fillna({"name": "none"}).groupby("name")["value"]:
        assert list(actual.loc[name]) == [
            values.isna().any(),
            *np.nanquantile(values, list(levels.values())),
        ]


def test_ranks_are_exact_with_many_shuffle_partitions(spark):
    n = 1_200_000
    df = spark.range(n).selectExpr(
        "'all' AS name", "id % 2 = 0 AS first", "double(greatest(id, 399999)) AS value"
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        df = assign_range_slices(df, "value")
    (result,) = mann_whitney(df, ["name"], "value", col("first")).collect()
    assert df.select(SLICE, LANE).distinct().count() > 3900
    assert (result["u"], result["median_first"]) == (
        200_000**2 / 2 + sum(range(200_000, n // 2)),
        599_999,
    )


def test_mann_whitney_returns_sizes_and_null_statistics_for_all_null_group(spark):
    df = spark.createDataFrame(
        [("g", True, None), ("g", False, None)],
        "name string, first boolean, value double",
    )
    result_df = mann_whitney(df, ["name"], "value", col("first")).select(
        "n_first", "median_first", "u", "p_value"
    )
    assert result_df.collect() == [(1, None, None, None)]


def test_mann_whitney_known_cases_in_both_directions(spark):
    rows = [
        (case, swapped, (arm == 0) != swapped, float(value))
        for (case, arms), swapped, arm in itertools.product(
            enumerate(RANK_SUM_CASES), (False, True), (0, 1)
        )
        for value in arms[arm]
    ]
    df = spark.createDataFrame(
        rows, "number int, swapped boolean, first boolean, value double"
    )
    actual = to_pandas(
        mann_whitney(df, ["number", "swapped"], "value", col("first")),
        ["number", "swapped"],
    )
    for case, (first, second, u, p, method) in enumerate(RANK_SUM_CASES):
        assert list(actual.loc[case, "u"]) == [u, len(first) * len(second) - u]
        assert list(actual.loc[case, "p_value"]) == pytest.approx([p, p], abs=1e-10)
        assert list(actual.loc[case, "method"]) == [method, method]
        assert list(actual.loc[case, "median_first"]) == [
            np.median(first),
            np.median(second),
        ]


def test_q_values_match_benjamini_hochberg_definition(spark):
    rng = np.random.default_rng(1)
    p = np.sort(
        np.concatenate([rng.random(700) ** 3, np.full(300, 0.02), np.ones(400)])
    )
    p_values_df = spark.createDataFrame(
        pa.table({"p_value": [None, *rng.permutation(p)]})
    )
    actual = to_pandas(benjamini_hochberg(p_values_df)).sort_values("p_value")[
        "q_value"
    ]
    expected = np.minimum.accumulate((p * len(p) / np.arange(1, len(p) + 1))[::-1])[
        ::-1
    ]
    np.testing.assert_array_equal(actual, [*expected, np.nan])


def test_trailing_windows_match_pandas_across_chunk_boundaries(spark):
    rng = np.random.default_rng(2)
    names = rng.permutation(
        ["long"] * 1000 + ["exact"] * 300 + ["just enough"] * 4 + ["short"] * 3
    )
    steps = np.arange(len(names)) ** 2
    values = rng.integers(1000, size=len(names))
    series = pd.DataFrame({"name": names, "step": steps, "value": values})
    actual_df = aggregate_trailing_window(
        spark.createDataFrame(series), ["name"], "step", 3, {"before": F.sum("value")}
    )
    expected = (
        series.set_index("step")
        .groupby("name")["value"]
        .transform(lambda group: group.rolling(3).sum().shift())
    )
    assert (
        to_pandas(actual_df, "step")["before"].to_dict() == expected.dropna().to_dict()
    )
