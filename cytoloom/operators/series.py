"""Trailing windows over series that may be too long for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, struct

from cytoloom.operators.ranking import rank_counts
from cytoloom.workspace import checkpoint, materialize_lookup_table

# A chunk spans this many windows, so the overlap between chunks adds 1% to the shuffle.
_WINDOWS_PER_CHUNK = 100


def aggregate_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    length: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add ``aggregates`` over the ``length`` preceding rows of each series, dropping rows without a full window.

    ``order`` must be numeric and unique within a series. Each series is split into chunks, and every chunk
    gets a copy of the previous chunk's last rows, so chunks can be processed independently.
    """
    df = checkpoint(df)
    series_key = struct(*keys).alias("_series")
    eligible_series = materialize_lookup_table(
        df.groupBy(series_key).count().filter(col("count") > length)
    )
    candidates = (
        df.select("*", series_key)
        .join(eligible_series, "_series", "left_semi")
        .drop("_series")
    )

    chunk_size = length * _WINDOWS_PER_CHUNK
    chunk_ids = f"explode(sequence(all_below div {chunk_size}, (all_below + {length}) div {chunk_size})) AS _stretch"
    trailing_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("all_below")
        .rowsBetween(-length, -1)
    )
    return (
        rank_counts(candidates, keys, order)
        .selectExpr("*", chunk_ids)
        .withColumns(
            {
                name: aggregate.over(trailing_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(f"all_below >= {length} AND _stretch = all_below div {chunk_size}")
        .select(*df.columns, *aggregates)
    )
