"""Checks for primary-key, foreign-key and not-null constraints, which Parquet tables do not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, when


def count_constraint_violations(
    df: DataFrame,
    keys: Sequence[str],
    required_cols: Sequence[str],
    common_values: Sequence[str] = (),
) -> DataFrame:
    """Count all rows (``n_rows``) and the rows violating the ``primary_key`` and ``not_null`` constraints in one pass.

    ``common_values`` may list frequent values of the last key column. Their counts are pivoted, so rows that
    differ only in those values are combined before the shuffle. This does not change the result.
    """
    *leading_keys, last_key = keys
    is_common = coalesce(col(last_key).isin(*common_values), lit(False))
    key_counts = array(
        count_if(~is_common),
        *[count_if(col(last_key) == value) for value in common_values],
    )
    has_null = F.expr(" OR ".join(f"{name} IS NULL" for name in required_cols))
    counts_df = df.groupBy(*leading_keys, when(~is_common, col(last_key))).agg(
        count("*").alias("_n"),
        key_counts.alias("_sizes"),
        count_if(has_null).alias("_nulls"),
    )
    duplicate_count_expr = " + ".join(
        f"if(_sizes[{index}] > 1, _sizes[{index}], 0)"
        for index in range(len(common_values) + 1)
    )
    metrics = {
        "n_rows": "_n",
        "primary_key": duplicate_count_expr,
        "not_null": "_nulls",
    }
    return counts_df.selectExpr(
        *[f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items()]
    )


def find_orphaned_keys(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the non-null keys of ``child_df`` missing from ``parent_df``, with their row counts as ``n_rows``.

    The child is aggregated to one row per key first, so a hot key cannot skew the join.
    """
    counts_df = (
        child_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"))
    )
    return counts_df.join(parent_df, list(keys), "left_anti")
