"""Build shingle sets for the documents that overlap enough with the corpus to have a near-duplicate.

Most documents have no near-duplicate, and their shingle sets are larger than their texts, so a cheap prefilter runs
first. It samples the shingles in one half of the hash space and counts how many of each document's also occur
elsewhere. A document with too many unique shingles cannot reach the similarity threshold with any other document.
The prefilter can produce false positives but no false negatives.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from cytoloom.llm.frames import stored, text_hash
from cytoloom.llm.parcels import (
    apply_per_destination,
    pack_by_destination,
    flatten_lists,
)
from cytoloom.llm.words import (
    Words,
    ngram_hashes,
    mix64,
    ranges,
    prefix_sums,
    split_batches,
    encode_utf8,
)
from cytoloom.workspace import parallelism

# Number of postings a task buffers before emitting a batch, and bytes of input text per shuffle bucket.
_POSTINGS_PER_BATCH = 500_000
_BYTES_PER_BUCKET = 16_000_000


def shingle_sets(docs: DataFrame, shingle_size: int, threshold_pct: int) -> DataFrame:
    """Materialise ``doc_id``, ``text_hash``, ``n_shingles``, ``digest`` and ``shingles`` for each row of ``docs``.

    ``digest`` is the set's SHA-256 and ``shingles`` holds its sorted 64-bit hashes. Both are null for documents
    that cannot have a near-duplicate.
    """

    def build_candidate_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_idx, shingles = distinct_shingles(batch["text"], shingle_size)
            sizes = np.bincount(row_idx, minlength=len(batch))
            n_unshared = (
                np.bincount(row_idx[_screening_mask(shingles)], minlength=len(batch))
                - batch["n_shared"].to_numpy()
            )
            is_candidate = (
                (sizes > 0)
                & (100 * (sizes - n_unshared) >= threshold_pct * sizes)
                & np.array(batch["doc_id"].is_valid())
            )
            sets = np.split(shingles.view(np.int64), np.cumsum(sizes)[:-1])
            sets = [
                shingle_set if keep else None
                for shingle_set, keep in zip(sets, is_candidate)
            ]
            digests = [
                None if shingle_set is None else hashlib.sha256(shingle_set).digest()
                for shingle_set in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": pa.array(sets, pa.list_(pa.int64())),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    # The counts grow with the corpus, so they are not broadcast. A shuffle hash join avoids sorting the texts.
    counts = stored(_count_shared_shingles(texts, shingle_size)).hint("shuffle_hash")
    texts_with_counts = texts.join(counts, "doc_id", "left").fillna({"n_shared": 0})
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, shingles array<long>"
    return stored(
        texts_with_counts.select("*", text_hash()).mapInArrow(
            build_candidate_sets, schema
        )
    )


def distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles, sorted by row and then by hash.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = Words([text.lower() for text in encode_utf8(texts)])
    # Zero-pad between texts so that a short text still fills one shingle.
    starts = prefix_sums(words.counts + shingle_size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingles = ngram_hashes(padded, shingle_size)[ranges(starts[:-1], counts)]
    for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
        text_shingles.sort()
    row_idx = np.repeat(np.arange(len(counts)), counts)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (row_idx[1:] != row_idx[:-1])
    return row_idx[is_first], shingles[is_first]


def _screening_mask(shingles: np.ndarray) -> np.ndarray:
    return shingles < 2**63


def _count_shared_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``doc_id`` and ``n_shared``, an upper bound on the number of its sampled shingles that occur elsewhere.

    The high 32 bits of a hash select the bucket, and only the low 32 bits are shuffled.
    """
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    n_bytes = texts_with_id.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(parallelism(texts.sparkSession), n_bytes // _BYTES_PER_BUCKET)

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes = [], []
        for batch in split_batches(batches):
            row_idx, shingles = distinct_shingles(batch["text"], shingle_size)
            is_sampled = _screening_mask(shingles)
            ids.append(batch["doc_id"].to_numpy()[row_idx[is_sampled]])
            hashes.append(shingles[is_sampled])
            if sum(map(len, ids)) >= _POSTINGS_PER_BATCH:
                yield _bucket_postings(
                    np.concatenate(ids), np.concatenate(hashes), n_buckets
                )
                ids, hashes = [], []
        if any(map(len, ids)):
            yield _bucket_postings(
                np.concatenate(ids), np.concatenate(hashes), n_buckets
            )

    def count_shared(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = flatten_lists(batch["keys"])
        order = np.argsort(keys)
        duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
        is_shared = keys == 0
        is_shared[order[duplicate_idx]] = is_shared[order[duplicate_idx + 1]] = True
        ids, counts = np.unique(
            flatten_lists(batch["ids"])[is_shared], return_counts=True
        )
        return pack_by_destination(mix64(ids) % n_buckets, ids=ids, counts=counts)

    def merge_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, inverse = np.unique(flatten_lists(batch["ids"]), return_inverse=True)
        totals = np.bincount(inverse, flatten_lists(batch["counts"]))
        return pa.record_batch({"doc_id": ids, "n_shared": totals.astype(np.int64)})

    # Row order determines which postings are redistributed, so sort to make task retries deterministic.
    sorted_texts = texts_with_id.sortWithinPartitions("doc_id", "text")
    postings = sorted_texts.mapInArrow(
        emit_postings, "destination int, ids array<long>, keys array<int>"
    )
    partial_counts = apply_per_destination(
        postings,
        n_buckets,
        count_shared,
        "destination int, ids array<long>, counts array<long>",
    )
    return apply_per_destination(
        partial_counts, n_buckets, merge_counts, "doc_id long, n_shared long"
    )


def _bucket_postings(
    ids: np.ndarray, shingles: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack the postings by destination bucket.

    Two postings are enough to show that a shingle is shared. Any further postings get the sentinel key 0, meaning
    "shared", and are redistributed across all buckets so that a very frequent shingle does not cause skew.
    """
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    excess_idx = order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]
    buckets = (shingles >> 32) % n_buckets
    keys = shingles.astype(np.int32)
    buckets[excess_idx], keys[excess_idx] = mix64(ids[excess_idx]) % n_buckets, 0
    return pack_by_destination(buckets, ids=ids, keys=keys)
