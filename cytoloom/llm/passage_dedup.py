"""Passage-level deduplication with a sparse suffix array (Grabowski and Raniszewski, 2015).

About one suffix in sixteen is sampled, at content-defined minimiser positions. Suffixes whose head (leading n-gram)
occurs more than once are enriched with their context words and sorted by Spark. Adjacent suffixes are then compared,
and matches are extended in both directions. Overlapping matches in a document merge into passages of any length.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_set,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cytoloom.llm.frames import (
    group_start_mask,
    place,
    stored,
    text_hash,
    align_batches_to_groups,
)
from cytoloom.llm.sparse_suffixes import WORD_BYTES, SparseSuffixes
from cytoloom.llm.words import (
    Words,
    to_code_point_offsets,
    prefix_sums,
    split_batches,
    encode_utf8,
)

_DOCUMENT = ["place", "text_hash"]
_SUFFIX = "place long, text_hash long, position long, head long, windows long"
_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "repeated_words": pa.int64(),
        "removed_words": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, lane_size: int = 4096
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that already occurred in the same or an earlier document.

    Returns one row per input row with ``doc_id``, ``n_words``, ``repeated_words`` (words in any occurrence of a
    repeated passage, including the first), ``removed_words``, ``removed_spans`` (``start`` and exclusive ``end`` in
    code points) and the remaining ``text``. Words are split on ASCII whitespace and compared by hash,
    case-sensitively. To limit skew, suffixes with a very frequent head are salted into buckets (``lane``) of about
    ``lane_size`` rows, which does not affect the result.

    Documents are ordered by id, nulls last, with ties broken by text hash. Rows with the same id and text count as
    one document and all get the same result. Texts are never truncated, and null texts or texts shorter than a
    passage are returned unchanged. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    sparse = SparseSuffixes(min_words)
    texts = docs.select(F.col("doc_id").cast("long"), place(), text_hash(), "text")
    suffixes = stored(_select_suffixes(texts, sparse))
    heads = suffixes.groupBy("head").count().where("count > 1")
    heads = stored(
        heads.select("head", ceil(F.col("count") / lane_size).alias("n_lanes"))
    )
    candidates = _group_by_document(
        suffixes.join(heads, "head"), "position", "head", "windows", "n_lanes"
    )

    # Deduplicate first, since duplicate rows would all hash to the same salt buckets.
    salted = _extract_context(
        texts.select(*_DOCUMENT, "text")
        .dropDuplicates(_DOCUMENT)
        .join(candidates, _DOCUMENT),
        sparse,
    )
    salted = salted.withColumn(
        "lane", pmod(xxhash64(*_DOCUMENT, "position"), F.col("n_lanes"))
    )
    # The first occurrence of a window in one bucket may still have an earlier occurrence in another.
    unresolved = when(F.col("n_lanes") > 1, expr("windows & ~later")).otherwise(0)
    match_cols = [*_DOCUMENT, "position", "repeated", "later"]
    recheck = when(
        unresolved != 0, struct("head", unresolved.alias("windows"), "left", "right")
    ).alias("rest")
    first_pass = stored(_compare(salted, sparse).select(*match_cols, recheck))
    second_pass = _compare(
        _partition_by_window(
            first_pass.select(*_DOCUMENT, "position", "rest.*"), sparse
        ),
        sparse,
    )

    matches = (
        first_pass.select(match_cols)
        .union(second_pass.select(match_cols))
        .where("repeated != 0")
    )
    annotated = texts.join(
        _group_by_document(matches, "position", "repeated", "later"), _DOCUMENT, "left"
    )
    return annotated.mapInArrow(
        lambda batches: (
            _remove_spans(batch, sparse) for batch in split_batches(batches)
        ),
        from_arrow_schema(_RESULT),
    )


def _select_suffixes(texts: DataFrame, sparse: SparseSuffixes) -> DataFrame:
    def sample_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words(encode_utf8(batch["text"]))
            starts, heads, masks = sparse.choose(words)
            row_idx = np.searchsorted(words.bounds, starts, "right") - 1
            keys = {name: batch[name].take(row_idx) for name in _DOCUMENT}
            yield pa.record_batch(
                {
                    **keys,
                    "position": starts - words.bounds[row_idx],
                    "head": heads,
                    "windows": masks,
                }
            )

    return texts.mapInArrow(sample_suffixes, _SUFFIX)


def _group_by_document(suffixes: DataFrame, *columns: str) -> DataFrame:
    """Collect each document's distinct ``suffixes`` into an array, whose size is bounded by the text length."""
    return stored(
        suffixes.groupBy(*_DOCUMENT).agg(
            collect_set(struct(*columns)).alias("suffixes")
        )
    )


def _flatten_suffixes(
    batch: pa.RecordBatch, words: Words
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the batch's flattened suffixes, with the row index and word index of each."""
    suffixes = pa.RecordBatch.from_struct_array(batch["suffixes"].flatten())
    row_idx = np.repeat(
        np.arange(len(batch)),
        pc.list_value_length(batch["suffixes"]).fill_null(0).to_numpy(),
    )
    return suffixes, row_idx, words.bounds[row_idx] + suffixes["position"].to_numpy()


def _extract_context(texts: DataFrame, sparse: SparseSuffixes) -> DataFrame:
    def add_context(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words(encode_utf8(batch["text"]))
            suffixes, row_idx, starts = _flatten_suffixes(batch, words)
            context = sparse.surroundings(words, starts, suffixes["windows"].to_numpy())
            columns = [
                *batch.select(_DOCUMENT).take(row_idx).columns,
                *suffixes.columns,
                *context,
            ]
            yield pa.record_batch(
                columns, [*_DOCUMENT, *suffixes.column_names, "left", "right"]
            )

    return texts.mapInArrow(
        add_context, f"{_SUFFIX}, n_lanes long, left binary, right binary"
    )


def _compare(suffixes: DataFrame, sparse: SparseSuffixes) -> DataFrame:
    """Sort the suffixes within each (``head``, ``lane``) group and add the ``repeated`` and ``later`` bitmasks."""
    group_keys = ["head", "lane"]

    def flag_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, group_keys):
            repeated, later = sparse.compare(batch, group_start_mask(batch, group_keys))
            yield batch.append_column("repeated", pa.array(repeated)).append_column(
                "later", pa.array(later)
            )

    schema = f"{suffixes.schema.toDDL()}, repeated long, later long"
    return (
        suffixes.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, "right")
        .mapInArrow(flag_duplicates, schema)
    )


def _partition_by_window(suffixes: DataFrame, sparse: SparseSuffixes) -> DataFrame:
    """Explode to one row per window and bucket by content hash, to co-locate equal windows and spread the rest."""
    extents = F.filter(
        sequence(lit(0), lit(sparse.reach)),
        lambda extent: getbit("windows", extent) == 1,
    )
    exploded = suffixes.where("windows IS NOT NULL").withColumn(
        "extent", explode(extents)
    )
    left = substring("left", 1, F.col("extent") * WORD_BYTES)
    right = substring("right", 1, (sparse.reach - F.col("extent")) * WORD_BYTES)
    return exploded.withColumns(
        {"lane": xxhash64(left, right), "windows": expr("shiftleft(1L, extent)")}
    )


def _remove_spans(batch: pa.RecordBatch, sparse: SparseSuffixes) -> pa.RecordBatch:
    texts = encode_utf8(batch["text"])
    words = Words(texts)
    suffixes, _, starts = _flatten_suffixes(batch, words)
    repeated, removed = (
        sparse.covered(len(words), starts, suffixes[col].to_numpy())
        for col in ("repeated", "later")
    )
    n_repeated, n_removed = (
        np.diff(prefix_sums(flags)[words.bounds]) for flags in (repeated, removed)
    )

    spans = [[] for _ in texts]
    for row in np.flatnonzero(n_removed):
        doc_slice = slice(*words.bounds[row : row + 2])
        first, stop = (
            np.flatnonzero(np.diff(removed[doc_slice], prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        byte_spans = (
            np.column_stack(
                [words.starts[doc_slice][first], words.ends[doc_slice][stop - 1]]
            )
            - words.origins[row]
        )
        spans[row] = list(
            map(tuple, to_code_point_offsets(texts[row], byte_spans).tolist())
        )
        boundaries = [0, *byte_spans.ravel().tolist(), None]
        texts[row] = b"".join(
            texts[row][start:end]
            for start, end in zip(boundaries[0::2], boundaries[1::2])
        )
    remaining = pa.array(
        texts, pa.binary(), mask=np.array(batch["text"].is_null())
    ).view(pa.string())
    return pa.record_batch(
        [batch["doc_id"], words.counts, n_repeated, n_removed, spans, remaining],
        schema=_RESULT,
    )
