"""Shuffle billions of small numbers as a few arrays per destination instead of one row per value."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytoloom.llm.frames import iter_groups
from cytoloom.llm.words import prefix_sums
from cytoloom.workspace import parallelism


def pack_by_destination(
    destinations: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per ``destination``, with its values from each column collected into a list."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    unique_destinations, counts = np.unique(
        destinations.astype(np.int32), return_counts=True
    )
    offsets = pa.array(prefix_sums(counts), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"destination": unique_destinations, **list_columns})


def apply_per_destination(
    df: DataFrame,
    n_destinations: int,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each destination's rows. Callers must use enough destinations that each fits in task memory."""
    n_partitions = min(n_destinations, parallelism(df.sparkSession))
    partitioned = df.repartitionById(n_partitions, "destination").sortWithinPartitions(
        "destination"
    )
    return partitioned.mapInArrow(
        lambda batches: map(func, iter_groups(batches, ["destination"])), schema
    )


def flatten_lists(lists: pa.ListArray) -> np.ndarray:
    """Concatenate the values of all lists into one NumPy array."""
    return lists.flatten().to_numpy()
