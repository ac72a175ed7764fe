"""Exact ranks and quantiles within groups of any size.

A window partitioned by group sorts each group in a single task, and a cohort has only five groups. Instead,
values are range-partitioned into *slices* of roughly equal size. Each slice is ranked independently and offset
by the size of the lower slices. A hot value that would span several slices gets its own slice, which is salted
into that many *lanes*. As in Spark's range partitioning, the boundaries come from a small sample. The sample
only affects load balancing: every row is ranked, and results do not depend on it.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from cytoloom.workspace import checkpoint, materialize_lookup_table, parallelism

SLICE = "_slice"
LANE = "_lane"

# Using several slices per task reduces skew from hash partitioning collisions.
_SLICES_PER_TASK = 4
_MIN_SLICE_ROWS = 256
_SAMPLED_PER_SLICE = 32

# The task count scales with the row count, so the sort size per task stays bounded.
_ROWS_PER_TASK = 250_000


def assign_range_slices(df: DataFrame, value: str) -> DataFrame:
    """Checkpoint ``df`` and add the range bucket ``SLICE``, non-decreasing in ``value``, and the salt ``LANE``.

    ``value`` must be a numeric column without NaN. Nulls get slice -1. Input that is already sliced is
    returned unchanged, so several operators on the same value can share the work. The ``tasks`` metadata
    on ``SLICE`` records how many tasks are needed to sort the rows.
    """
    if SLICE in df.columns:
        return df
    df = checkpoint(df)
    # Adding zero normalizes -0.0 to 0.0, so both get the same slice.
    numeric_df = df.withColumn("_number", expr(f"double({value}) + 0D"))
    n_rows = max(df.count(), _MIN_SLICE_ROWS)
    tasks = math.ceil(n_rows / _ROWS_PER_TASK)
    bounds = _compute_slice_boundaries(
        numeric_df.select("_number"), n_rows, max(tasks, parallelism(df.sparkSession))
    )
    hot_values = {bound: count for bound, count in Counter(bounds).items() if count > 1}
    splits = sorted(
        {
            -math.inf,
            *bounds,
            *(math.nextafter(bound, math.inf) for bound in hot_values),
            math.inf,
        }
    )
    lane_counts = {-1: len(bounds)} | {
        i: hot_values[split] for i, split in enumerate(splits) if split in hot_values
    }
    lane_counts_sql = ", ".join(
        f"{slice_id}, {count}" for slice_id, count in lane_counts.items()
    )

    sliced = (
        Bucketizer(splits=splits, inputCol="_number", outputCol=SLICE)
        .transform(numeric_df)
        .drop("_number")
    )
    # Row ids are stable across task retries because the checkpoint fixes the row order.
    salt = f"int(pmod(xxhash64(monotonically_increasing_id()), coalesce(map({lane_counts_sql})[{SLICE}], 1)))"
    sliced = sliced.withColumn(SLICE, expr(f"coalesce(int({SLICE}), -1)")).withMetadata(
        SLICE, {"tasks": tasks}
    )
    return sliced.withColumn(LANE, expr(salt))


def _compute_slice_boundaries(
    numbers: DataFrame, n_rows: int, tasks: int
) -> list[float]:
    """Estimate the lower bounds of equal-sized slices of a single-column DataFrame. Hot values appear repeatedly."""
    n_slices = min(_SLICES_PER_TASK * tasks, n_rows // _MIN_SLICE_ROWS)
    sampled = (
        numbers.sample(n_slices * _SAMPLED_PER_SLICE / n_rows, seed=0)
        .toArrow()[0]
        .drop_null()
        .to_pylist()
    )
    return np.quantile(
        sampled or [0.0], np.arange(n_slices) / n_slices, method="lower"
    ).tolist()


def rank_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    subsets: Mapping[str, Column] | None = None,
    weight: str = "1",
) -> DataFrame:
    """Add to each row the counts of smaller values, equal values and all values in its group.

    ``subsets`` maps names to conditions that select the rows to count; the default, ``all``, selects every
    row. For each name the result has ``<name>_below``, ``<name>_tied`` (including the row itself) and
    ``<name>_total``. Rows with a null value are kept but never counted. ``weight`` is an SQL expression giving
    the number of times each row is counted.
    """
    subsets = subsets or {"all": lit(True)}
    df = assign_range_slices(df, value)
    data_cols = [name for name in df.columns if name not in (SLICE, LANE)]
    lane_keys = [SLICE, LANE, *keys]
    has_value = isnotnull(value)
    weights = {
        f"_{name}": when(cond & has_value, expr(weight)).otherwise(0)
        for name, cond in subsets.items()
    }
    df = df.withColumns({**weights, "_is_row": lit(True)})

    running_window = Window.partitionBy(lane_keys).orderBy("_is_row", value)
    tie_window = Window.partitionBy(*lane_keys, "_is_row", value)
    running_cols, count_exprs = {}, []
    for name in subsets:
        running_cols[f"_{name}_so_far"] = F.sum(f"_{name}").over(running_window)
        running_cols |= {
            column: F.max(column).over(running_window)
            for column in (f"_{name}_beside", f"_{name}_total")
        }
        count_exprs += [
            f"_{name}_so_far - _{name}_peers AS {name}_below",
            f"_{name}_peers + _{name}_beside AS {name}_tied",
            f"_{name}_total AS {name}_total",
        ]
    with_headers = df.unionByName(
        _build_lane_headers(df, keys, list(weights)), allowMissingColumns=True
    )
    tasks = df.schema[SLICE].metadata.get("tasks", 1)
    if tasks > df.sparkSession.sparkContext.defaultParallelism:
        with_headers = with_headers.repartition(tasks, *lane_keys)
    return (
        with_headers.withColumns(running_cols)
        .withColumns(
            {f"{name}_peers": F.sum(name).over(tie_window) for name in weights}
        )
        .filter("_is_row")
        .selectExpr(*data_cols, *count_exprs)
    )


def _build_lane_headers(
    df: DataFrame, keys: Sequence[str], weights: list[str]
) -> DataFrame:
    """Build one header row per lane, carrying the weight totals that the lane needs from the rest of its group.

    The header's own weight is the sum over all lower slices. ``<weight>_beside`` is the sum over the slice's other
    lanes, whose rows all have the same value as this lane's, and ``<weight>_total`` is the sum over the group.
    """
    lane_weights = df.groupBy(*keys, SLICE, LANE).agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    header_exprs = []
    for weight in weights:
        slice_total = f"sum({weight}) OVER ({partition_by}, {SLICE})"
        header_exprs += [
            f"sum({weight}) OVER ({partition_by}) AS {weight}_total",
            f"{slice_total} - {weight} AS {weight}_beside",
            f"sum({weight}) OVER ({partition_by} ORDER BY {SLICE}) - {slice_total} AS {weight}",
        ]
    return lane_weights.selectExpr(
        *keys, SLICE, LANE, "false AS _is_row", *header_exprs
    )


def midrank(subset: str = "all") -> Column:
    """Return the 1-based rank of a :func:`rank_counts` row; ties get their average rank."""
    return expr(f"{subset}_below + ({subset}_tied + 1) / 2")


def centred_rank(subset: str = "all") -> Column:
    """Return the midrank minus its mean. The result is exactly 0 if all values in the group are equal."""
    return expr(f"{subset}_below + ({subset}_tied - {subset}_total) / 2")


def count_exceeded(subset: str) -> Column:
    """Count the subset's values that are below the row's value, with ties counting as half."""
    return expr(f"{subset}_below + {subset}_tied / 2")


def quantile(value: str, level: float, subset: str = "all") -> Column:
    """Aggregate :func:`rank_counts` output into the quantile at position ``(n - 1) * level``.

    Linear interpolation starts from the nearer of the two adjacent values, matching NumPy.
    """
    position = f"({subset}_total - 1) * {level}D"
    low, high = (
        f"max(if({subset}_below <= {index} AND {index} < {subset}_below + {subset}_tied, {value}, null))"
        for index in (f"floor({position})", f"ceil({position})")
    )
    weight = f"max({position} - floor({position}))"
    gap = f"({high} - {low})"
    return expr(
        f"if({weight} < 0.5D, {low} + {gap} * {weight}, {high} - {gap} * (1 - {weight}))"
    )


def quantiles(
    df: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute the exact :func:`quantile` for each named level, and ``has_null``, per group. Nulls are ignored.

    Slice sizes identify the few slices that contain the target positions, and only those are shuffled and sorted.
    """
    df = assign_range_slices(df, value)
    group_key = struct(*keys).alias("_group")
    group_window = Window.partitionBy(*keys)
    slices = (
        df.groupBy(*keys, SLICE)
        .agg(F.count(value).alias("size"))
        .select(
            group_key,
            SLICE,
            "size",
            (F.sum("size").over(group_window.orderBy(SLICE)) - col("size")).alias(
                "before"
            ),
            F.sum("size").over(group_window).alias("all_total"),
        )
    )
    positions = [f"(all_total - 1) * {level}D" for level in levels.values()]
    slice_filters = [
        f"(before - 1 < {position} AND {position} < before + size)"
        for position in positions
    ]
    target_slices = materialize_lookup_table(
        slices.filter(" OR ".join([*slice_filters, f"{SLICE} = -1"]))
    )
    quantile_cols = [
        quantile(value, level).alias(name) for name, level in levels.items()
    ]
    running_count = F.sum("all_tied").over(
        Window.partitionBy("_group", SLICE).orderBy(value)
    )
    return (
        df.select(group_key, SLICE, value)
        .join(target_slices, ["_group", SLICE])
        .groupBy("_group", SLICE, "before", "all_total", value)
        .agg(F.count(value).alias("all_tied"))
        .withColumn("all_below", col("before") + running_count - col("all_tied"))
        .groupBy("_group")
        .agg(expr(f"any({value} IS NULL) AS has_null"), *quantile_cols)
        .select("_group.*", "has_null", *levels)
    )
