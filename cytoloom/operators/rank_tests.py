"""Rank-based tests and estimators, computed for any number of groups at once.

Each takes one observation per row, ranks it with :func:`~cytoloom.operators.ranking.rank_counts` and
aggregates the ranks, so pairs of observations are counted without a self-join. ``in_first`` is a
condition that is true for the first arm and false for the second.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from cytoloom.functions.distributions import (
    chi_square_tail,
    exact_rank_sum_two_sided,
    normal_two_sided,
)
from cytoloom.functions.numeric import zero_if_negligible
from cytoloom.operators.ranking import (
    LANE,
    SLICE,
    centred_rank,
    count_exceeded,
    midrank,
    quantile,
    rank_counts,
    assign_range_slices,
)
from cytoloom.workspace import checkpoint, materialize_lookup_table

# The Mann-Whitney p-value is exact if an arm has at most this many values and there are no ties.
EXACT_ARM_SIZE = 8


def rank_arms(
    df: DataFrame, keys: Sequence[str], value: str, in_first: Column, weight: str = "1"
) -> DataFrame:
    """Return the keys, value, ``in_first`` and ``times``, with rank counts for subsets ``first`` and ``second``."""
    slice_cols = [name for name in (SLICE, LANE) if name in df.columns]
    observations = df.select(
        *keys,
        value,
        *slice_cols,
        in_first.alias("in_first"),
        expr(weight).alias("times"),
    )
    arms = {"first": col("in_first"), "second": ~col("in_first")}
    return rank_counts(
        observations.filter("in_first IS NOT NULL"), keys, value, arms, "times"
    )


def rank_sums(
    df: DataFrame, keys: Sequence[str], value: str, in_first: Column, weight: str = "1"
) -> DataFrame:
    """Compute sizes, medians, and the first arm's ``u`` and its tie-corrected variance, per group with both arms.

    A null value counts towards its arm's size, is ignored by the median, and makes ``u`` null. ``weight`` is a
    positive SQL expression giving the number of identical observations that each row represents.
    """
    ranked = rank_arms(df, keys, value, in_first, weight).withColumns(
        {
            "wins": count_exceeded("second"),
            "centred": centred_rank("first") + centred_rank("second"),
        }
    )
    sums = ranked.groupBy(*keys).agg(
        expr("sum(if(in_first, times, 0)) AS n_first"),
        expr("sum(if(in_first, 0, times)) AS n_second"),
        quantile(value, 0.5, "first").alias("median_first"),
        quantile(value, 0.5, "second").alias("median_second"),
        expr(
            f"if(count({value}) = count(*), sum(if(in_first, times * wins, 0)), null) AS u"
        ),
        expr("sum(times * centred * centred) AS rank_spread"),
        expr("max(first_tied + second_tied) > 1 AS has_ties"),
    )
    n_pairs = "double(n_first) * n_second"
    n = "double(n_first + n_second)"
    return sums.filter("n_first > 0 AND n_second > 0").selectExpr(
        "* EXCEPT (rank_spread)",
        f"{n_pairs} / 2 AS u_expected",
        f"{n_pairs} / ({n} * ({n} - 1)) * rank_spread AS u_variance",
    )


def mann_whitney(
    df: DataFrame, keys: Sequence[str], value: str, in_first: Column, weight: str = "1"
) -> DataFrame:
    """Return :func:`rank_sums` with the two-sided ``p_value`` and its ``method``, ``exact`` or ``asymptotic``.

    The asymptotic method is the normal approximation with tie and continuity corrections.
    """
    use_exact = expr(f"least(n_first, n_second) <= {EXACT_ARM_SIZE} AND NOT has_ties")
    z = expr(
        "if(abs(u - u_expected) <= 0.5D, 0D, (abs(u - u_expected) - 0.5D) / sqrt(u_variance))"
    )
    exact_p = exact_rank_sum_two_sided(
        when(use_exact, col("u")), col("n_first"), col("n_second")
    )
    return rank_sums(df, keys, value, in_first, weight).withColumns(
        {
            "p_value": coalesce(exact_p, normal_two_sided(z)),
            "method": when(use_exact, "exact").otherwise("asymptotic"),
        }
    )


def van_elteren(
    df: DataFrame, keys: Sequence[str], stratum: str, value: str, in_first: Column
) -> DataFrame:
    """Run a stratified rank-sum test, weighting each stratum by ``1 / (n + 1)`` (van Elteren, 1960)."""
    strata = rank_sums(df, [*keys, stratum], value, in_first).withColumn(
        "n", expr("n_first + n_second")
    )
    combined = strata.groupBy(*keys).agg(
        count("*").alias("n_strata"),
        F.sum("n").alias("n"),
        expr(
            "try_divide(sum((u - u_expected) / (n + 1)), sqrt(sum(u_variance / pow(n + 1, 2)))) AS z"
        ),
    )
    return combined.withColumn("p_value", normal_two_sided(col("z")))


def delong_auc(
    df: DataFrame, keys: Sequence[str], value: str, in_first: Column
) -> DataFrame:
    """Compute the AUC, with the first arm as the positive class, and its standard error (DeLong et al., 1988).

    Groups with fewer than two values in either arm are dropped.
    """
    is_first = col("in_first")
    placements = rank_arms(df.dropna(subset=value), keys, value, in_first).select(
        *keys,
        when(is_first, try_divide(count_exceeded("second"), "second_total")).alias(
            "won"
        ),
        when(~is_first, try_divide(count_exceeded("first"), "first_total")).alias(
            "lost"
        ),
    )
    estimates = placements.groupBy(*keys).agg(
        count("won").alias("n_first"),
        count("lost").alias("n_second"),
        avg("won").alias("auc"),
        expr(
            "sqrt(try_divide(var_samp(won), count(won)) + try_divide(var_samp(lost), count(lost))) AS std_error"
        ),
    )
    return estimates.filter("n_first > 1 AND n_second > 1")


def leave_one_out_auc(
    df: DataFrame, keys: Sequence[str], fold: str, value: str, in_first: Column
) -> DataFrame:
    """Return each ``fold``'s size ``n``, its group's ``auc``, and the AUC with the fold held out, ``auc_without``.

    Holding out a fold removes every pair that includes one of its rows. These are counted from group-level ranks,
    and within-fold ranks correct for pairs counted twice, so two rankings suffice for any number of folds.
    """
    fold_keys = [*keys, fold]
    sliced = assign_range_slices(
        df.dropna(subset=value).select(*fold_keys, value, in_first.alias("in_first")),
        value,
    )
    arms = {"first": col("in_first"), "second": ~col("in_first")}
    wins = when(col("in_first"), count_exceeded("second"))
    losses = when(~col("in_first"), col("first_total") - count_exceeded("first"))
    overall = rank_counts(sliced, keys, value, arms).select(
        *fold_keys, wins.alias("won"), losses.alias("lost")
    )
    within_fold = rank_counts(sliced, fold_keys, value, arms).select(
        *fold_keys, wins.alias("won_inside")
    )
    folds = checkpoint(
        overall.unionByName(within_fold, allowMissingColumns=True)
        .groupBy(fold_keys)
        .agg(
            count("won").alias("a"),
            count("lost").alias("b"),
            expr("sum(won) AS won"),
            expr("sum(coalesce(won, lost, -won_inside)) AS involved"),
        )
    )
    totals = folds.groupBy(*keys).agg(
        F.sum("a").alias("all_a"), F.sum("b").alias("all_b"), F.sum("won").alias("u")
    )
    return folds.join(
        materialize_lookup_table(totals.filter("all_a > 0 AND all_b > 0")), list(keys)
    ).selectExpr(
        *fold_keys,
        "a + b AS n",
        "u / (double(all_a) * all_b) AS auc",
        "try_divide(u - involved, double(all_a - a) * (all_b - b)) AS auc_without",
    )


def best_cutoff(
    df: DataFrame, keys: Sequence[str], value: str, in_first: Column
) -> DataFrame:
    """Find the smallest observed value that maximizes the gap between the arms' distributions (Youden, 1950).

    ``first_under`` and ``second_under`` are the fractions of each arm below the ``cutoff``, and
    ``first_is_higher`` gives the direction of the difference. Gaps are compared as exact integers.
    """
    ranked = rank_arms(df.dropna(subset=value), keys, value, in_first)
    gap = "cast(second_below AS decimal(18)) * first_total - cast(first_below AS decimal(18)) * second_total"
    candidates = ranked.filter("first_total > 0 AND second_total > 0").selectExpr(
        *keys,
        f"""struct(-abs({gap}) AS order, {value} AS cutoff, {gap} >= 0 AS first_is_higher,
                   first_below / first_total AS first_under, second_below / second_total AS second_under) AS best""",
    )
    return (
        candidates.groupBy(*keys)
        .agg(F.min("best").alias("best"))
        .select(*keys, "best.*")
        .drop("order")
    )


def kruskal_wallis(
    df: DataFrame, keys: Sequence[str], level: str, value: str
) -> DataFrame:
    """Compute the tie-corrected ``h_statistic`` across the values of ``level``, for groups with two or more levels.

    Both the statistic and ``p_value`` are null if all values in the group are equal.
    """
    ranked = rank_counts(
        df.select(*keys, level, value).dropna(subset=value), keys, value
    )
    centred = centred_rank()
    level_stats = ranked.groupBy(*keys, level).agg(
        count("*").alias("n"),
        F.sum(centred).alias("rank_sum"),
        F.sum(centred * centred).alias("spread"),
    )
    h = expr("(sum(n) - 1) * try_divide(sum(rank_sum * rank_sum / n), sum(spread))")
    results = level_stats.groupBy(*keys).agg(
        count("*").alias("n_levels"),
        F.sum("n").alias("n"),
        zero_if_negligible(h).alias("h_statistic"),
    )
    p_value = chi_square_tail(col("h_statistic"), col("n_levels") - 1)
    return results.filter("n_levels > 1").withColumn("p_value", p_value)


def signed_rank(df: DataFrame, keys: Sequence[str], difference: str) -> DataFrame:
    """Run the Wilcoxon signed-rank test (normal approximation) on non-zero differences and add their ``median``."""
    nonzero = df.select(*keys, difference, F.abs(difference).alias("size")).filter(
        "size > 0"
    )
    ranked = rank_counts(
        nonzero, keys, "size", {"all": lit(True), "fall": col(difference) < 0}
    )
    # The signed order is the negative differences by descending magnitude, then the positive ones,
    # so one ranking serves both the test and the median.
    ranked = ranked.withColumn("rank", midrank()).selectExpr(
        "*",
        f"fall_total - fall_below + if({difference} < 0, -fall_tied, all_below) AS signed_below",
        f"if({difference} < 0, fall_tied, all_tied - fall_tied) AS signed_tied",
        "all_total AS signed_total",
    )
    results = ranked.groupBy(*keys).agg(
        count("*").alias("n"),
        quantile(difference, 0.5, "signed").alias("median"),
        expr(f"sum(if({difference} > 0, rank, 0)) AS w_plus"),
        expr(f"sum(signum({difference}) * rank) / sqrt(sum(rank * rank)) AS z"),
    )
    return results.withColumn("p_value", normal_two_sided(col("z")))


def benjamini_hochberg(df: DataFrame, p_value: str = "p_value") -> DataFrame:
    """Add the FDR-adjusted ``q_value``: the minimum ``p * m / rank`` at this or any larger p, over all ``m`` rows.

    The running minimum is computed within slices of p and then across them, so no single task sorts all
    tests. Rows with a null p get a null q and are excluded from ``m``.
    """
    sliced = assign_range_slices(df.withColumn("_family", lit(0)), p_value)
    ranked = rank_counts(
        sliced.withColumns({"_step": col(SLICE), "_part": col(LANE)}),
        ["_family"],
        p_value,
    )
    scaled = ranked.withColumn(
        "_scaled", expr(f"try_divide({p_value} * all_total, all_below + all_tied)")
    )
    higher_slices = (
        Window.partitionBy("_family")
        .orderBy(desc("_step"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    higher_slice_mins = (
        scaled.groupBy("_family", "_step")
        .agg(F.min("_scaled").alias("_scaled"))
        .select("_step", F.min("_scaled").over(higher_slices).alias("_beyond"))
    )
    running_min = F.min("_scaled").over(
        Window.partitionBy("_step", "_part").orderBy(desc(p_value))
    )
    q_value = when(isnotnull(p_value), least(running_min, col("_beyond")))
    # Safe to broadcast: there is only one row per slice.
    return scaled.join(broadcast(higher_slice_mins), "_step").select(
        *df.columns, q_value.alias("q_value")
    )
