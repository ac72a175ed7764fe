"""k-means whose result does not depend on how the rows are partitioned.

Several initializations are compared on a small weighted sample selected by hash (a lightweight coreset; Bachem
et al., 2018), which guards against a poor local optimum without extra passes. Lloyd's algorithm then runs
on all rows, starting from the best initialization.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, expr, least, lit, struct

from cytoloom.functions.arrays import to_matrix
from cytoloom.functions.numeric import EPSILON, hashed_uniform

_SAMPLE_SIZE = 3000
_N_STARTS = 16
_MAX_PASSES = 300


class Clustering(NamedTuple):
    """A k-means result: the ``centres`` used to assign rows, and the resulting clusters' ``means`` and ``sizes``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def squared_distances(vector_col: str, centres: np.ndarray) -> Column:
    """Return an array column of squared distances from ``vector_col`` to each centre."""
    distance_exprs = (
        " + ".join(
            f"({vector_col}[{i}] - {x!r}D) * ({vector_col}[{i}] - {x!r}D)"
            for i, x in enumerate(centre)
        )
        for centre in centres.tolist()
    )
    return expr(f"cast(array({', '.join(distance_exprs)}) AS array<double>)")


def with_nearest_centre(
    df: DataFrame, vector_col: str, centres: np.ndarray, output_col: str
) -> DataFrame:
    """Add the index of the nearest centre as ``output_col``."""
    distances_df = df.withColumn("_apart", squared_distances(vector_col, centres))
    return distances_df.withColumn(
        output_col, expr("int(array_position(_apart, array_min(_apart))) - 1")
    ).drop("_apart")


def fit_kmeans(
    df: DataFrame, vector_col: str, size: int, k: int, tolerance: float = 0.005
) -> Clustering:
    """Run k-means on a checkpointed DataFrame until at most a ``tolerance`` fraction of rows would be reassigned.

    Returns fewer than ``k`` clusters only if there are fewer than ``k`` distinct vectors.
    """
    df = df.select(vector_col)
    mean_vector = expr(
        f"array({', '.join(f'avg({vector_col}[{i}])' for i in range(size))})"
    )
    centres = _init_centres(df, vector_col, size, k)
    previous = None
    for _ in range(_MAX_PASSES):
        assigned_df = with_nearest_centre(df, vector_col, centres, "cluster")
        assigned_df = with_nearest_centre(
            assigned_df, vector_col, previous.centres if previous else centres, "former"
        )
        summary_df = assigned_df.groupBy("cluster").agg(
            count("*"), expr("count_if(cluster != former)"), mean_vector
        )
        clusters = sorted(summary_df.collect())
        if (
            previous
            and sum(n_reassigned for _, _, n_reassigned, _ in clusters)
            <= tolerance * previous.sizes.sum()
        ):
            return previous
        # Round so that the floating-point summation order across tasks does not affect the result.
        new_centres = np.reshape([mean for *_, mean in clusters], (-1, size)).round(11)
        if len(new_centres) == len(centres):
            previous = Clustering(
                centres, new_centres, np.array([n for _, n, _, _ in clusters])
            )
            centres = new_centres
        else:
            previous = None
            centres = _reseed_empty_clusters(df, vector_col, new_centres, len(centres))
    raise ArithmeticError(f"The clusters did not settle in {_MAX_PASSES} passes.")


def _reseed_empty_clusters(
    df: DataFrame, vector_col: str, centres: np.ndarray, k: int
) -> np.ndarray:
    """Seed missing clusters with the rows farthest from their nearest centre, stopping if all rows match a centre."""
    while len(centres) < k:
        max_sq_distance, farthest = df.agg(
            F.max(struct(array_min(squared_distances(vector_col, centres)), vector_col))
        ).first()[0]
        if max_sq_distance < EPSILON**2:
            break
        centres = np.vstack([centres, farthest])
    return centres


def _init_centres(df: DataFrame, vector_col: str, size: int, k: int) -> np.ndarray:
    """Choose initial centres from the best of several k-means runs on a weighted sample of the distinct vectors."""
    coordinates = [f"{vector_col}[{i}]" for i in range(size)]
    n_rows, variance, *mean = df.selectExpr(
        "count(*)",
        " + ".join(f"var_pop({x})" for x in coordinates),
        *[f"avg({x})" for x in coordinates],
    ).first()
    if not n_rows:
        return np.empty((0, size))

    # Allocate half of the sample by vector frequency, and half by contribution to the variance.
    scaled_sq_distance = squared_distances(vector_col, np.array([mean]))[0] / max(
        variance, EPSILON
    )
    probability = least(
        col("count") * (1 + scaled_sq_distance) * (_SAMPLE_SIZE / 2 / n_rows), lit(1.0)
    )
    distinct_df = (
        df.groupBy(vector_col)
        .count()
        .withColumns({"chance": probability, "draw": hashed_uniform(vector_col)})
    )
    sample = distinct_df.filter("draw <= chance").toArrow().sort_by("draw")
    points = to_matrix(sample[vector_col], size)
    weights = sample["count"].to_numpy() / sample["chance"].to_numpy()

    rng = np.random.default_rng(0)
    runs = [
        _cluster_sample(points, weights, min(k, len(points)), rng)
        for _ in range(_N_STARTS)
    ]
    _, centres = min(runs, key=lambda run: run[0])
    return _reseed_empty_clusters(df, vector_col, centres, k)


def _cluster_sample(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the cost and the centres."""

    def compute_sq_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            (point_coords - centre_coords[:, None]) ** 2
            for point_coords, centre_coords in zip(points.T, centres.T)
        )

    centres, sampling_weights = np.empty((0, points.shape[1])), weights
    while len(centres) < k:
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * compute_sq_distances(centres).min(axis=0)
    cost = np.inf
    while True:
        sq_distances = compute_sq_distances(centres)
        previous_cost = cost
        cost = weights @ sq_distances.min(axis=0)
        member_weights = (
            sq_distances.argmin(axis=0) == np.arange(k)[:, None]
        ) * weights
        if cost >= previous_cost * (1 - 1e-5) or not member_weights.any(axis=1).all():
            return cost, centres
        centres = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
