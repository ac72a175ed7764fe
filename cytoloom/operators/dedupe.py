"""Deduplication by key, and filters that separate new keys from existing ones."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    max_by,
    min_by,
    octet_length,
    struct,
)

from cytoloom.workspace import materialize_lookup_table

_BROADCAST_BYTES = 8 * 1024 * 1024
_ROW_OVERHEAD = 32


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in sort order. The row is kept whole, including its nulls.

    This is an aggregation, so every task reduces a hot key to one row before the shuffle.
    """
    return _select_per_key(min_by, df, keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in sort order. The row is kept whole, and nulls sort first."""
    return _select_per_key(max_by, df, keys, order_by)


def _select_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def prefilter_by_keys(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table, keeping at least the rows whose string key occurs in ``incoming_df``.

    Left anti and left outer joins can only broadcast their right side, so even a tiny lookup would shuffle all
    of ``existing_df``. If the measured size of the incoming keys is small, they are broadcast to filter
    ``existing_df`` during the scan. Otherwise it is returned unfiltered.
    """
    keys_df = incoming_df.select(*keys)
    return (
        existing_df.join(broadcast(keys_df), list(keys), "left_semi")
        if _is_broadcastable(keys_df)
        else existing_df
    )


def filter_by_keys(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return only the rows of a large table whose string key occurs in ``incoming_df``. Either side may be skewed."""
    keys_df = incoming_df.select(key)
    lookup_df = (
        broadcast(keys_df)
        if _is_broadcastable(keys_df)
        else materialize_lookup_table(keys_df.distinct())
    )
    return existing_df.join(lookup_df, key, "left_semi").select(existing_df.columns)


def _is_broadcastable(keys_df: DataFrame) -> bool:
    size_bytes = keys_df.agg(
        F.sum(octet_length(concat_ws("", *keys_df.columns)) + _ROW_OVERHEAD)
    ).first()[0]
    return (size_bytes or 0) <= _BROADCAST_BYTES


def exclude_known_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], among: DataFrame
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``.

    ``among`` must contain every key in ``df`` and should be cheap to read.
    """
    return df.join(prefilter_by_keys(existing_df, among, keys), list(keys), "left_anti")
