"""Exact deduplication against a cuckoo filter index that supports inserts and deletes.

The index is a store with two tables. ``entries`` holds each distinct text keyed by digest, and ``filters`` holds one
cuckoo filter per shard of the active digests. A filter miss means the text is new. Only hits are compared with the
stored content, which eliminates the filter's false positives.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    char_length,
    coalesce,
    col,
    desc,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cytoloom.llm.cuckoo import CuckooFilter
from cytoloom.llm.frames import (
    keep_rows,
    place,
    shuffle_cleanup,
    stored,
    store_with_cleanup,
    text_hash,
)
from cytoloom.llm.words import WHITE_SPACE, split_batches, encode_utf8
from cytoloom.sources.store import Change, Snapshot, Store
from cytoloom.workspace import parallelism, new_scratch_path

# ``known`` marks a text that was already indexed before its latest write. A deleted text has a group size of 0.
_ENTRY = pa.schema(
    {
        "digest": pa.binary(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "keep_chars": pa.int32(),
        "group_size": pa.int64(),
        "known": pa.bool_(),
    }
)
_FILTER = pa.schema({"shard": pa.int64(), "slots": pa.binary()})

# Per-task memory bounds: the map-side combine buffer, one content bucket, and one filter.
_COMBINED_BYTES = 16_000_000
_BUCKET_BYTES = 4_000_000
_KEYS_PER_SHARD = 1_000_000


class DigestIndex:
    """An index of distinct texts, stored at ``path`` or in a scratch directory that lasts as long as the application.

    Texts of any length are duplicates if they match after removing ASCII whitespace; null is treated as empty.
    Columns other than ``doc_id`` and ``text`` are ignored. Empty input changes nothing and returns no rows.
    Every change is committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.store = Store(spark, path or new_scratch_path(spark, "digests"))

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert texts and return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``text_hash``.

        Among duplicates, an already indexed text takes precedence. Otherwise the row with the most code points is
        kept, then the one with the smallest id, nulls last. If rows still tie, exactly one is marked ``kept``.
        ``group_size`` counts all rows inserted with that text, including those from earlier calls.
        """
        spark = self.store.spark
        doc_digests = stored(
            _compute_digests(docs).withColumn("row", monotonically_increasing_id())
        )
        n_buckets = max(
            16 * parallelism(spark),
            (doc_digests.agg(F.sum("chars")).first()[0] or 0) // _BUCKET_BYTES,
        )
        candidates = _select_texts(docs).mapInArrow(
            _combine_local_duplicates, from_arrow_schema(_ENTRY)
        )
        with shuffle_cleanup(spark), self.store.change() as change:
            if change.has("filters"):
                candidates = candidates.unionByName(
                    _lookup_entries(change, doc_digests).withColumn("known", lit(True))
                )
            entries = change.write(
                {"entries": _merge_entries(candidates, n_buckets)}, "upsert", ["digest"]
            )["entries"]
            _update_filters(change, entries.where("NOT known"), adding=True)
        return _resolve_duplicates(doc_digests, entries.drop("content"))

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id`` and ``text_sha256`` for the rows whose text is in the index."""
        matches = _find_verified_matches(self.store.snapshot(), docs)
        return matches.select(
            "doc_id", "keep_id", lower(F.hex("digest")).alias("text_sha256")
        )

    def delete(self, docs: DataFrame) -> None:
        """Delete these texts from the index so they count as new again. Texts that are not indexed are ignored."""
        with shuffle_cleanup(self.store.spark), self.store.change() as change:
            if change.has("filters"):
                tombstones = (
                    _find_verified_matches(change, docs)
                    .select("digest", lit(0).cast("long").alias("group_size"))
                    .distinct()
                )
                _update_filters(
                    change,
                    change.write({"entries": tombstones}, "upsert", ["digest"])[
                        "entries"
                    ],
                    adding=False,
                )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Insert ``docs`` into ``index``, or a new index, and return the deduplicated rows with all their columns."""

    def find_kept_keys() -> DataFrame:
        return (
            (index or DigestIndex(docs.sparkSession))
            .insert(docs)
            .where("kept")
            .select("doc_id", "text_hash")
        )

    return keep_rows(docs, store_with_cleanup(docs.sparkSession, find_kept_keys))


def _select_texts(docs: DataFrame) -> DataFrame:
    char_count = coalesce(char_length("text"), lit(0))
    return docs.select(
        col("doc_id").cast("long"),
        place(),
        text_hash(),
        char_count.alias("chars"),
        "text",
    )


def _normalise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its whitespace-free ``content`` and the SHA-256 ``digest`` of that content."""
    for batch in split_batches(batches):
        contents = [
            text.translate(None, WHITE_SPACE) for text in encode_utf8(batch["text"])
        ]
        digests = pa.array([hashlib.sha256(content).digest() for content in contents])
        yield batch.drop_columns("text").append_column("digest", digests).append_column(
            "content", pa.array(contents)
        )


def _compute_digests(docs: DataFrame, with_content: bool = False) -> DataFrame:
    schema = "doc_id long, place long, text_hash long, chars int, digest binary"
    if with_content:
        return _select_texts(docs).mapInArrow(
            _normalise_batches, f"{schema}, content binary"
        )
    return _select_texts(docs).mapInArrow(
        lambda batches: (
            batch.drop_columns("content") for batch in _normalise_batches(batches)
        ),
        schema,
    )


def _combine_local_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine duplicates map-side, so that a large group shuffles only a few rows to its bucket."""
    entries_by_content, n_bytes = {}, 0
    for batch in _normalise_batches(batches):
        for row in batch.to_pylist():
            candidate = {
                "keep_id": row["doc_id"],
                "keep_chars": row["chars"],
                "rank": (-row["chars"], row["place"]),
            }
            entry = entries_by_content.get(row["content"])
            if entry is None:
                entry = entries_by_content[row["content"]] = (
                    row | candidate | {"group_size": 0, "known": False}
                )
                n_bytes += len(row["content"]) + 1000
            elif candidate["rank"] < entry["rank"]:
                entry |= candidate
            entry["group_size"] += 1
        if n_bytes >= _COMBINED_BYTES:
            yield pa.RecordBatch.from_pylist(list(entries_by_content.values()), _ENTRY)
            entries_by_content, n_bytes = {}, 0
    yield pa.RecordBatch.from_pylist(list(entries_by_content.values()), _ENTRY)


def _merge_entries(candidates: DataFrame, n_buckets: int) -> DataFrame:
    """Merge candidates into one entry per text, checking each bucket against a cuckoo filter in priority order."""

    def deduplicate_buckets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("bucket"),
        ):
            entries, seen = {}, CuckooFilter.holding([])
            for candidate in bucket:
                digest = candidate["digest"]
                if digest in seen and (entry := entries.get(digest)):
                    if entry["content"] != candidate["content"]:
                        raise ValueError(
                            f"Two different texts have the digest {digest.hex()}."
                        )
                    entry["group_size"] += candidate["group_size"]
                else:
                    entries[digest] = candidate
                    if not seen.add(digest):
                        seen = CuckooFilter.holding(entries)
            yield pa.RecordBatch.from_pylist(list(entries.values()), _ENTRY)

    buckets = candidates.withColumn("bucket", _digest_partition(n_buckets)).repartition(
        "bucket"
    )
    priority_order = desc("known"), desc("keep_chars"), asc_nulls_last("keep_id")
    return buckets.sortWithinPartitions("bucket", *priority_order).mapInArrow(
        deduplicate_buckets, from_arrow_schema(_ENTRY)
    )


def _resolve_duplicates(doc_digests: DataFrame, entries: DataFrame) -> DataFrame:
    candidates = doc_digests.join(entries, "digest").where(
        "NOT known AND chars = keep_chars AND doc_id <=> keep_id"
    )
    kept_rows = candidates.groupBy("digest").agg(
        expr("min_by(row, text_hash) AS keep_row")
    )
    return doc_digests.join(
        stored(entries.join(kept_rows, "digest", "left")), "digest"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        expr("row <=> keep_row AS kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def _find_verified_matches(index: Snapshot, docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``keep_id`` for rows that hit a filter and match the stored content."""
    normalised = _compute_digests(docs, with_content=True)
    if not index.has("filters"):
        return normalised.limit(0).selectExpr("doc_id", "digest", "doc_id AS keep_id")
    return normalised.join(
        _lookup_entries(index, _compute_digests(docs)), ["digest", "content"]
    ).select("doc_id", "digest", "keep_id")


def _lookup_entries(index: Snapshot, doc_digests: DataFrame) -> DataFrame:
    """Return the stored entries for the digests in ``doc_digests`` that hit their shard's filter."""

    def probe_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
        shard_filter = CuckooFilter(filters["slots"][0].as_py()) if len(filters) else ()
        return pa.table(
            {
                "digest": pa.array(
                    [key for key in keys["digest"].to_pylist() if key in shard_filter],
                    pa.binary(),
                )
            }
        )

    hits = _apply_per_shard(
        index,
        doc_digests.select("digest").distinct(),
        probe_filter,
        pa.schema({"digest": pa.binary()}),
    )
    return _read_active_entries(index).join(hits, "digest", "left_semi")


def _update_filters(change: Change, entries: DataFrame, adding: bool) -> None:
    """Add the digests of ``entries`` to the filters, or remove them.

    A filter that overflows is rebuilt with more capacity from its shard's stored keys. When the shards themselves
    grow too large, the shard count is increased and all filters are rebuilt.
    """

    def update_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
        if not len(keys):
            return _FILTER.empty_table()
        shard_filter = (
            CuckooFilter(filters["slots"][0].as_py())
            if len(filters)
            else CuckooFilter.holding([])
        )
        succeeded = all(
            map(
                shard_filter.add if adding else shard_filter.remove,
                keys["digest"].to_pylist(),
            )
        )
        return pa.table(
            [keys["shard"][:1], [bytes(shard_filter) if succeeded else None]],
            schema=_FILTER,
        )

    def build_filter(keys: pa.Table) -> pa.Table:
        return pa.table(
            [
                keys["shard"][:1],
                [bytes(CuckooFilter.holding(keys["digest"].to_pylist()))],
            ],
            schema=_FILTER,
        )

    def rebuild_filters(shards: DataFrame | None = None) -> DataFrame:
        keys = _read_active_entries(change).select(
            "digest", _digest_partition(change.notes["shards"]).alias("shard")
        )
        selected_keys = (
            keys if shards is None else keys.join(shards, "shard", "left_semi")
        )
        return selected_keys.groupBy("shard").applyInArrow(
            build_filter, from_arrow_schema(_FILTER)
        )

    change.notes["keys"] = change.notes.get("keys", 0) + entries.count() * (
        1 if adding else -1
    )
    if change.notes["keys"] >= change.notes.get("shards", 0) * _KEYS_PER_SHARD:
        change.notes["shards"] = max(
            parallelism(change.store.spark), 4 * change.notes["keys"] // _KEYS_PER_SHARD
        )
        change.write({"filters": rebuild_filters()}, "replace")
    else:
        updated = _apply_per_shard(
            change, entries.select("digest"), update_filter, _FILTER
        )
        filters = updated.where("slots IS NOT NULL").union(
            rebuild_filters(updated.where("slots IS NULL"))
        )
        change.write({"filters": filters}, "upsert", ["shard"])


def _apply_per_shard(
    index: Snapshot,
    digests: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each shard's distinct ``digests`` cogrouped with its filter, and materialize the result."""
    shards = digests.withColumn(
        "shard", _digest_partition(index.notes["shards"])
    ).groupBy("shard")
    return stored(
        shards.cogroup(index.read("filters").groupBy("shard")).applyInArrow(
            func, from_arrow_schema(schema)
        )
    )


def _read_active_entries(index: Snapshot) -> DataFrame:
    return index.read("entries").where("group_size > 0")


def _digest_partition(n_partitions: int) -> Column:
    return pmod(xxhash64("digest"), lit(n_partitions))
