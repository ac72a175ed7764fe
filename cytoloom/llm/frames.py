"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from cytoloom.session import changed_settings
from cytoloom.workspace import materialize_lookup_table, new_scratch_path, scratch_scope

_MAX_ID = 2**63 - 1
_MAX_LABELS = 256


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``.

    Text rows are large, so this also limits Arrow batches sent to Python to 8 MB for the rest of the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return spark.read.parquet(f"{directory}/{name}.parquet")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which writes delete their shuffle files on completion instead of at garbage collection."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage, so that it survives executor loss and Spark knows its size."""
    with shuffle_cleanup(df.sparkSession):
        return materialize_lookup_table(df)


def store_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` like :func:`stored`, then delete its intermediate scratch tables."""
    result_path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        df = compute()
        with shuffle_cleanup(spark):
            df.write.parquet(result_path)
    return spark.read.schema(df.schema).parquet(result_path)


def place() -> Column:
    """Return ``doc_id`` as a non-null sort and join key. Null ids sort last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("place")


def text_hash() -> Column:
    """Return a hash of ``text`` that distinguishes different texts with the same id."""
    return xxhash64("text").alias("text_hash")


def keep_rows(docs: DataFrame, kept_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each (``doc_id``, ``text_hash``) in ``kept_keys``."""
    join_keys = ["place", "text_hash"]
    deduplicated = docs.select(
        place(), text_hash(), struct("*").alias("row")
    ).dropDuplicates(join_keys)
    return deduplicated.join(
        kept_keys.select(place(), "text_hash"), join_keys, "left_semi"
    ).select("row.*")


def sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated texts by a hash of ``doc_id``, stratified by ``label``.

    Each label gets at most ``max_documents`` texts and ``max_bytes`` bytes. The result has the columns of
    ``labels`` plus ``text`` and ``rank``, the 1-based row number within each label. Empty texts are excluded.
    Raises ``ValueError`` for more than 256 distinct labels.
    """
    label_counts = labels.groupBy("label").count().take(_MAX_LABELS + 1)
    if len(label_counts) > _MAX_LABELS:
        raise ValueError(f"A classifier can tell at most {_MAX_LABELS} labels apart.")
    # Pre-filter on the hash so that only about twice the requested number of rows have to be ranked.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    label_count = (
        create_map(*[lit(item) for pair in label_counts for item in pair])[col("label")]
        if label_counts
        else lit(0)
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(sample_key))
    ranked = labels.filter(
        sample_key * label_count <= 2 * max_documents + 20
    ).withColumn("rank", rank)
    sampled_labels = ranked.filter(col("rank") <= max_documents)
    texts = docs.select("doc_id", "text").filter(
        octet_length("text").between(1, max_bytes)
    )
    # The limit only takes effect when many rows share an id.
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .orderBy("rank", "text")
        .limit(len(label_counts) * max_documents)
    )
    window = (
        Window.partitionBy("label")
        .orderBy("rank", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_running_totals = sample.withColumns(
        {
            "bytes_so_far": F.sum(octet_length("text")).over(window),
            "rank": row_number().over(window),
        }
    )
    return with_running_totals.filter(col("bytes_so_far") <= max_bytes).drop(
        "bytes_so_far"
    )


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row and each row whose integer ``keys`` differ from the previous row's."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        values = batch[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``keys`` so that no group spans batches. The caller must bound the group size."""
    remainder = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*remainder, batch])
        last_group_start = np.flatnonzero(group_start_mask(combined, keys))[-1]
        if last_group_start:
            yield combined[:last_group_start]
        remainder = [combined[last_group_start:]]
    yield from remainder


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group, with the same input requirements as :func:`align_batches_to_groups`."""
    for batch in align_batches_to_groups(batches, keys):
        bounds = [*np.flatnonzero(group_start_mask(batch, keys)), len(batch)]
        yield from (batch[start:stop] for start, stop in pairwise(bounds))
