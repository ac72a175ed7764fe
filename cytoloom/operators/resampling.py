"""Bootstrap and permutation resampling of whole units, such as subjects with several samples each.

The data is not replicated per resample. Each unit is reduced to a small summary, units are hash-partitioned
into blocks, and one task per block computes the partial sums for all resamples. Shared seeds let the blocks
allocate each resample's draws consistently without communicating, so every resample has exactly the
right size. Results depend only on the data and the seed.
"""

import math
import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    log1p,
    percentile,
    pmod,
    posexplode_outer,
    signum,
    struct,
    xxhash64,
)

from cytoloom.functions.arrays import from_matrix, to_matrix
from cytoloom.operators.ranking import centred_rank, quantile, rank_counts
from cytoloom.workspace import (
    checkpoint,
    materialize_lookup_table,
    choose_partition_count,
)

UNITS_PER_BLOCK = 10_000

# Values within this many ranks of the median each get their own bin. Beyond that, bin width is 1/32 of the distance.
_EXACT_RANKS = 16

# Number of resample histograms packed into one vector.
_BATCH_SIZE = 100

Split = Callable[[np.random.Generator, np.ndarray, int, int], np.ndarray]


def permutation_test(
    df: DataFrame,
    keys: Sequence[str],
    unit: str,
    value: str,
    in_first: Column,
    resamples: int = 2000,
    seed: int = 0,
    units_per_block: int = UNITS_PER_BLOCK,
) -> DataFrame:
    """Compute the Mann-Whitney ``u``, with a two-sided ``p_value`` from permuting arm labels across units.

    U minus half the pair count equals the sum of the first arm's centred ranks, and ranks do not depend on the
    labels. Each unit therefore reduces to one score, and each permutation to the sum of a random subset of scores.
    """
    ranked = rank_counts(
        df.dropna(subset=value).select(*keys, unit, value, in_first.alias("in_first")),
        keys,
        value,
    )
    units = ranked.groupBy(*keys, unit, "in_first").agg(
        F.sum(centred_rank()).alias("score"), count("*").alias("n")
    )
    units = checkpoint(units)

    def permute_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        scores = block.sort_values(unit)["score"].to_numpy()
        rng, sizes = _allocate_block_draws(
            block, key, seed, resamples, split_without_return
        )
        sums = [
            scores[rng.choice(len(scores), size, replace=False, shuffle=False)].sum()
            for size in sizes
        ]
        return pd.DataFrame(
            {**dict(zip(keys, key)), "resample": range(resamples), "score": sums}
        )

    null_distribution = (
        _blocks(units, keys, unit, col("in_first"), units_per_block)
        .applyInPandas(
            permute_block,
            f"{units.select(*keys).schema.toDDL()}, resample int, score double",
        )
        .groupBy(*keys, "resample")
        .agg(F.abs(F.sum("score")).alias("distance"))
        .groupBy(*keys)
        .agg(collect_list("distance").alias("distances"))
    )
    observed = units.groupBy(*keys).agg(
        count("*").alias("n_units"),
        expr("sum(if(in_first, score, 0)) AS excess"),
        expr("double(sum(if(in_first, n, 0))) * sum(if(in_first, 0, n)) AS pairs"),
    )
    return null_distribution.join(observed.where("pairs > 0"), list(keys)).selectExpr(
        *keys,
        "n_units",
        "excess + pairs / 2 AS u",
        f"(1 + size(filter(distances, distance -> distance >= abs(excess)))) / {resamples + 1} AS p_value",
    )


def bootstrap_median_difference(
    df: DataFrame,
    keys: Sequence[str],
    unit: str,
    value: str,
    in_first: Column,
    resamples: int = 1000,
    seed: int = 0,
    units_per_block: int = UNITS_PER_BLOCK,
) -> DataFrame:
    """Compute the exact ``difference`` of the arms' medians, with a 95% percentile interval from resampling units.

    Each resample is summarized as a histogram over ranks, with one value per bin near the observed median and
    progressively wider bins away from it. A few hundred bins then locate any resampled median to within 2% of its
    rank distance from the observed median, for arms of any size.
    """
    arm_keys = [*keys, "in_first"]
    ranked = rank_counts(
        df.dropna(subset=value).select(*keys, unit, value, in_first.alias("in_first")),
        arm_keys,
        value,
    )
    offset = centred_rank()
    bin_number = signum(offset) * ceil(
        2 * _EXACT_RANKS * log1p(F.abs(offset) / _EXACT_RANKS)
    )
    ranked = checkpoint(ranked.withColumn("bin", bin_number.cast("int")))

    # The list is bounded: a unit has at most one entry per bin, regardless of its row count.
    bin_counts = collect_list(struct("bin", "count")).alias("cells")
    units = (
        ranked.groupBy(*arm_keys, unit, "bin")
        .count()
        .groupBy(unit, *arm_keys)
        .agg(bin_counts)
    )
    units = checkpoint(
        units.selectExpr(*arm_keys, unit, "cells.bin AS bins", "cells.count AS counts")
    )

    difference = expr(
        "avg(middle) FILTER (WHERE in_first) - avg(middle) FILTER (WHERE NOT in_first) AS difference"
    )
    bin_midpoints = ranked.groupBy(*arm_keys, "bin").agg(
        expr(f"(min({value}) + max({value})) / 2 AS middle")
    )
    intervals = (
        _resampled_middle_bins(units, arm_keys, unit, resamples, seed, units_per_block)
        .join(bin_midpoints, [*arm_keys, "bin"])
        .groupBy(*keys, "resample")
        .agg(difference)
        .groupBy(*keys)
        .agg(
            percentile("difference", 0.025).alias("ci_low"),
            percentile("difference", 0.975).alias("ci_high"),
        )
    )
    observed = (
        ranked.groupBy(arm_keys)
        .agg(quantile(value, 0.5).alias("middle"))
        .groupBy(*keys)
        .agg(difference)
    )
    unit_counts = units.groupBy(*keys).agg(count("*").alias("n_units"))
    return unit_counts.join(observed.where("difference IS NOT NULL"), list(keys)).join(
        intervals, list(keys)
    )


def _resampled_middle_bins(
    units: DataFrame,
    keys: Sequence[str],
    unit: str,
    resamples: int,
    seed: int,
    units_per_block: int,
) -> DataFrame:
    """Return two rows per group and ``resample``: the ``bin`` of the lower median and that of the upper median."""
    max_bin = units.selectExpr(
        "coalesce(max(greatest(array_max(bins), -array_min(bins))), 0)"
    ).first()[0]
    n_bins = 2 * max_bin + 1
    n_batches = math.ceil(resamples / _BATCH_SIZE)

    def resample_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(unit)
        unit_idx = np.repeat(np.arange(len(block)), block["bins"].map(len))
        bins = np.concatenate(block["bins"].to_list()) + max_bin
        counts = np.concatenate(block["counts"].to_list())
        rng, sizes = _allocate_block_draws(
            block, key, seed, n_batches * _BATCH_SIZE, split_with_return
        )
        unit_weights = (
            np.bincount(rng.integers(len(block), size=size), minlength=len(block))
            for size in sizes
        )
        batches = np.reshape(
            [np.bincount(bins, w[unit_idx] * counts, n_bins) for w in unit_weights],
            (n_batches, -1),
        )
        return pd.DataFrame(
            {
                **dict(zip(keys, key)),
                "bundle": range(n_batches),
                "histograms": list(batches),
            }
        )

    @arrow_udf("array<bigint>")
    def find_median_bins(batches: pa.Array) -> pa.Array:
        cumulative = to_matrix(batches, n_bins).cumsum(axis=1)
        half = cumulative[:, -1:] / 2
        median_bins = (
            np.column_stack(
                [(cumulative < half).sum(axis=1), (cumulative <= half).sum(axis=1)]
            )
            - max_bin
        )
        return from_matrix(median_bins.reshape(len(batches), 2 * _BATCH_SIZE))

    return (
        _blocks(units, keys, unit, lit(True), units_per_block)
        .applyInPandas(
            resample_block,
            f"{units.select(*keys).schema.toDDL()}, bundle int, histograms array<double>",
        )
        .groupBy(*keys, "bundle")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("histograms")))).alias(
                "histograms"
            )
        )
        .select(
            *keys,
            "bundle",
            posexplode_outer(find_median_bins("histograms")).alias("place", "bin"),
        )
        .selectExpr(*keys, f"bundle * {_BATCH_SIZE} + place div 2 AS resample", "bin")
    )


def _blocks(
    units: DataFrame,
    keys: Sequence[str],
    unit: str,
    is_drawn: Column,
    units_per_block: int,
) -> GroupedData:
    """Hash-partition the units into blocks, each with its offset ``n_before`` within the group's ``n_units``.

    The resample size, ``n_drawn``, is the number of units in the group that satisfy ``is_drawn``.
    """
    n_groups, max_group_size = (
        units.groupBy(*keys)
        .count()
        .selectExpr("count(*)", "coalesce(max(count), 1)")
        .first()
    )
    n_blocks = math.ceil(max_group_size / units_per_block)
    hashed = units.withColumn("block", pmod(xxhash64(unit), lit(n_blocks)))
    block_key = [*keys, "block"]
    group_window = Window.partitionBy(*keys)
    offsets = (
        hashed.groupBy(block_key)
        .agg(count("*").alias("size"), count_if(is_drawn).alias("drawn"))
        .select(
            *block_key,
            (F.sum("size").over(group_window.orderBy("block")) - col("size")).alias(
                "n_before"
            ),
            F.sum("size").over(group_window).alias("n_units"),
            F.sum("drawn").over(group_window).alias("n_drawn"),
        )
    )
    # Blocks are small but compute-heavy, so AQE must not coalesce their partitions by size.
    tasks = choose_partition_count(units.sparkSession, n_groups * n_blocks)
    return (
        hashed.join(materialize_lookup_table(offsets), block_key)
        .repartition(tasks, *block_key)
        .groupBy(block_key)
    )


def _allocate_block_draws(
    block: pd.DataFrame, key: tuple, seed: int, resamples: int, split: Split
) -> tuple[np.random.Generator, np.ndarray]:
    """Return the block's random generator and the number of draws allocated to it in each resample."""
    group_seed = [seed, zlib.crc32("\0".join(map(str, key[:-1])).encode())]
    start = int(block["n_before"].iat[0])
    n_units = int(block["n_units"].iat[0])
    draws = np.full(resamples, block["n_drawn"].iat[0])
    before, through = (
        count_draws_before(end, n_units, draws, group_seed, split)
        for end in (start, start + len(block))
    )
    return np.random.default_rng([*group_seed, start]), through - before


def count_draws_before(
    position: int, n_units: int, draws: np.ndarray, seed: list[int], split: Split
) -> np.ndarray:
    """Count the draws allocated to the units before ``position``.

    The range of units is bisected repeatedly, and the draws are split at random between the halves.
    Each split is seeded by its range, so every block computes the same outcome for it.
    """
    low = 0
    high = n_units
    before = np.zeros_like(draws)
    while low < position < high:
        middle = (low + high) // 2
        left_draws = split(
            np.random.default_rng([*seed, low, high]),
            draws,
            middle - low,
            high - middle,
        )
        if position < middle:
            high, draws = middle, left_draws
        else:
            low = middle
            before = before + left_draws
            draws = draws - left_draws
    return before + draws if position == high else before


def split_with_return(
    random: np.random.Generator, draws: np.ndarray, left: int, right: int
) -> np.ndarray:
    """Return the number of draws allocated to the ``left`` units when sampling with replacement."""
    return random.binomial(draws, left / (left + right))


def split_without_return(
    random: np.random.Generator, draws: np.ndarray, left: int, right: int
) -> np.ndarray:
    """Return the number of draws allocated to the ``left`` units when sampling without replacement.

    Bernoulli sampling gives a uniform sample of roughly the right size. If it is too large, sampling is repeated
    within it. Otherwise it is accepted in full, and the remainder is drawn from the unsampled units. The result
    is exact for any number of units.
    """
    pool_sizes = np.multiply.outer([left, right], np.ones_like(draws))
    remaining = draws
    left_draws = np.zeros_like(draws)
    while remaining.any():
        sampled = random.binomial(
            pool_sizes, remaining / np.maximum(pool_sizes.sum(axis=0), 1)
        )
        accepted = sampled.sum(axis=0) <= remaining
        left_draws = left_draws + accepted * sampled[0]
        remaining = remaining - accepted * sampled.sum(axis=0)
        pool_sizes = np.where(accepted, pool_sizes - sampled, sampled)
    return left_draws
