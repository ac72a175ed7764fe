"""An additive two-way model with an unpenalized mean per level and a ridge-penalized offset per batch.

Given the level means, each batch offset has a closed form. This leaves a positive definite system in the
means, which is solved by matrix-free conjugate gradients. Each iteration takes two aggregations over the
cells, where a cell is one level within one batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, expr, first, lit, zeroifnull

from cytoloom.workspace import checkpoint, materialize_lookup_table

_TOLERANCE = 1e-22
_MAX_STEPS = 10_000

_BATCH_KEYS = ["model", "batch"]
_LEVEL_KEYS = ["model", "level"]


def fit_batch_offsets(df: DataFrame, penalty: float) -> DataFrame:
    """Minimize ``sum((value - mean[level] - offset[batch])^2) + penalty * sum(offset^2)`` per ``model``.

    Returns ``model``, ``batch``, ``n``, ``mean`` and ``offset``. The number of models must be small, but there
    may be any number of levels and batches.
    """
    cells_df = checkpoint(
        df.groupBy(*_BATCH_KEYS, "level").agg(
            count("value").alias("n"), F.sum("value").alias("total")
        )
    )
    # A level that occurs in only one batch fits its cell exactly, so it carries no information about the offsets.
    shared_levels_df = materialize_lookup_table(
        cells_df.groupBy(_LEVEL_KEYS).count().filter("count > 1")
    )
    informative_df = materialize_lookup_table(
        cells_df.join(shared_levels_df, _LEVEL_KEYS, "left_semi")
    )
    cells_by_batch = informative_df.join(
        _solve_level_means(informative_df, penalty), _LEVEL_KEYS
    ).groupBy(_BATCH_KEYS)
    offsets_df = cells_by_batch.agg(
        (expr("sum(total - n * solution)") / (F.sum("n") + penalty)).alias("offset")
    )
    batches_df = cells_df.groupBy(_BATCH_KEYS).agg(
        F.sum("n").alias("n"), expr("sum(total) / sum(n) AS mean")
    )
    return batches_df.join(offsets_df, _BATCH_KEYS, "left").fillna({"offset": 0.0})


def _solve_level_means(cells_df: DataFrame, penalty: float) -> DataFrame:
    """Solve for each level's mean (``solution``) using conjugate gradients with a diagonal preconditioner.

    The variant of Chronopoulos and Gear (1989) computes both inner products together. Each iteration therefore
    writes one table, with a row per level, and collects two scalars per model.
    """

    def remove_batch_effects(totals_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        batches_df = totals_df.groupBy(_BATCH_KEYS).agg(
            F.sum("total").alias("batch_total"), (F.sum("n") + penalty).alias("weight")
        )
        return materialize_lookup_table(
            totals_df.join(batches_df, _BATCH_KEYS)
            .groupBy(_LEVEL_KEYS)
            .agg(
                expr("sum(total - n * batch_total / weight) AS image"),
                expr("sum(n * (1 - n / weight)) AS diagonal"),
                *[first(name).alias(name) for name in passthrough_cols],
            )
        )

    def lookup_by_model(values: dict) -> Column:
        return zeroifnull(
            create_map(*[lit(item) for pair in values.items() for item in pair])[
                col("model")
            ]
        )

    zero = lit(0.0)
    vectors = {
        "solution": zero,
        "residual": col("image"),
        "direction": zero,
        "direction_image": zero,
    }
    state_df = remove_batch_effects(cells_df)
    initial_norms = {}
    norms = {}
    step_sizes = {}
    for _ in range(_MAX_STEPS):
        cell_state_df = cells_df.join(
            state_df.withColumns(vectors), _LEVEL_KEYS
        ).withColumn("total", expr("n * residual / diagonal"))
        state_df = remove_batch_effects(cell_state_df, *vectors)
        inner_products = [
            expr(f"sum({vector} * residual / diagonal)")
            for vector in ("residual", "image")
        ]
        betas = {}
        previous_step_sizes = step_sizes
        step_sizes = {}
        for model, norm, curvature in (
            state_df.groupBy("model").agg(*inner_products).collect()
        ):
            if norm > _TOLERANCE * initial_norms.setdefault(model, norm):
                betas[model] = (
                    norm / norms[model] if model in previous_step_sizes else 0.0
                )
                step_sizes[model] = norm / (
                    curvature
                    - betas[model] * norm / previous_step_sizes.get(model, 1.0)
                )
                norms[model] = norm
        if not step_sizes:
            return state_df.select(*_LEVEL_KEYS, "solution")
        direction = expr("residual / diagonal") + lookup_by_model(betas) * col(
            "direction"
        )
        direction_image = col("image") + lookup_by_model(betas) * col("direction_image")
        vectors = {
            "solution": col("solution") + lookup_by_model(step_sizes) * direction,
            "residual": col("residual") - lookup_by_model(step_sizes) * direction_image,
            "direction": direction,
            "direction_image": direction_image,
        }
    raise ArithmeticError(f"The batch offsets did not converge in {_MAX_STEPS} steps.")
