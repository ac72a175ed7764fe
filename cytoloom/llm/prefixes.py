"""Adaptive prefix filtering: sort each set's shingles by ascending frequency and choose a prefix length to index."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cytoloom.llm.frames import iter_groups
from cytoloom.llm.parcels import (
    apply_per_destination,
    pack_by_destination,
    flatten_lists,
)
from cytoloom.llm.words import prefix_sums
from cytoloom.workspace import parallelism

# Per-shingle cost of verifying a candidate, relative to the cost of joining one posting.
_VERIFY_COST = 0.1

_SETS_PER_CHUNK = 256
_SHINGLES_PER_BUCKET = 1_000_000

_PREFIX_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "n_shared": pa.int64(),
        "matches": pa.int64(),
        "typicality": pa.float64(),
        "prefix": pa.list_(pa.int64()),
        "rest": pa.list_(pa.int64()),
    }
)


def adaptive_prefixes(
    sets: DataFrame, threshold_pct: int, max_matches: int
) -> DataFrame:
    """Split each of the ``sets`` (``node``, ``doc_id``, ``shingles``) into its ``prefix`` and the ``rest``.

    Two sets whose Jaccard similarity reaches ``threshold_pct`` share at least as many prefix shingles as the smaller
    of their ``matches`` values. Shingles unique to a set would sort first and never match, so only the ``n_shared``
    shared shingles are listed, and sets with too few of them are dropped. ``typicality`` increases with the number
    of sets that share this set's rarest shingles.
    """

    def build_prefixes(chunk: pa.Table, frequencies: pa.Table) -> pa.Table:
        shared, first_idx = np.unique(
            flatten_lists(frequencies["shingles"].combine_chunks()), return_index=True
        )
        n_sets = flatten_lists(frequencies["n_sets"].combine_chunks())[first_idx]
        rows = []
        for row, shingle_list in zip(
            chunk.select(["node", "doc_id"]).to_pylist(),
            chunk["shingles"] if len(first_idx) else [],
        ):
            shingles = shingle_list.values.to_numpy()
            idx = np.searchsorted(shared[:-1], shingles)
            idx = idx[shared[idx] == shingles]
            if 100 * len(idx) >= threshold_pct * len(shingles):
                idx = idx[np.argsort(n_sets[idx], kind="stable")]
                rows.append(
                    row
                    | _choose_cheapest_prefix(
                        shared[idx],
                        n_sets[idx],
                        len(shingles),
                        threshold_pct,
                        max_matches,
                    )
                )
        return pa.Table.from_pylist(rows, _PREFIX_SCHEMA)

    chunks = sets.selectExpr(
        f"node DIV {_SETS_PER_CHUNK} AS chunk", "node", "doc_id", "shingles"
    )
    cogrouped = chunks.groupBy("chunk").cogroup(
        _count_shared_shingles(chunks).groupBy("chunk")
    )
    return cogrouped.applyInArrow(build_prefixes, from_arrow_schema(_PREFIX_SCHEMA))


def _choose_cheapest_prefix(
    shared: np.ndarray,
    n_sets: np.ndarray,
    size: int,
    threshold_pct: int,
    max_matches: int,
) -> dict:
    """Choose the match count and prefix that minimise the estimated posting join and candidate verification cost."""
    min_overlap = -(-size * threshold_pct // 100)
    min_prefix_len = len(shared) - min_overlap + 1
    match_counts = np.arange(1, min(max_matches, min_overlap) + 1)
    cumulative_postings = prefix_sums(n_sets - 1)
    # Similar sets are usually about the same size, in which case only the start of the prefix can supply the matches.
    typical_overlap = -(-2 * size * threshold_pct // (100 + threshold_pct))
    n_postings = cumulative_postings[
        np.maximum(len(shared) - typical_overlap + match_counts, 0)
    ]
    # Each candidate accounts for one posting per required match, one of which must be in the shortest prefix.
    n_candidates = np.minimum(n_postings[0], n_postings / match_counts)
    matches = match_counts[np.argmin(n_postings + n_candidates * size * _VERIFY_COST)]
    prefix, rest = np.split(shared, [min_prefix_len + matches - 1])
    typicality = cumulative_postings[min_prefix_len] / size
    return dict(
        size=size,
        n_shared=len(shared),
        matches=matches,
        typicality=typicality,
        prefix=prefix,
        rest=rest,
    )


def _count_shared_shingles(chunks: DataFrame) -> DataFrame:
    """Return, per ``chunk``, arrays of its ``shingles`` that occur in multiple sets and their global frequencies.

    Counts are pre-aggregated per chunk before the shuffle, so even the most frequent shingle does not skew a bucket.
    """
    n_shingles = chunks.agg(F.sum(F.size("shingles"))).first()[0] or 0
    n_buckets = max(
        parallelism(chunks.sparkSession), n_shingles // _SHINGLES_PER_BUCKET
    )

    def count_per_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_groups(batches, ["chunk"]):
            shingles, counts = np.unique(
                flatten_lists(batch["shingles"]), return_counts=True
            )
            partial_counts = pack_by_destination(
                shingles % n_buckets, shingles=shingles, n_sets=counts
            )
            yield partial_counts.append_column(
                "chunk", pa.repeat(batch["chunk"][0], len(partial_counts))
            )

    def merge_counts(partial_counts: pa.RecordBatch) -> pa.RecordBatch:
        shingles = flatten_lists(partial_counts["shingles"])
        _, inverse = np.unique(shingles, return_inverse=True)
        n_sets = np.bincount(inverse, flatten_lists(partial_counts["n_sets"])).astype(
            np.int64
        )[inverse]
        offsets = pa.array(
            prefix_sums(n_sets > 1)[
                prefix_sums(partial_counts["shingles"].value_lengths())
            ],
            pa.int32(),
        )
        lists = [
            pa.ListArray.from_arrays(offsets, values[n_sets > 1])
            for values in (shingles, n_sets)
        ]
        return pa.record_batch(
            [*lists, partial_counts["chunk"]], ["shingles", "n_sets", "chunk"]
        )

    schema = "shingles array<long>, n_sets array<long>, chunk long"
    partial_counts = chunks.select("chunk", "shingles").mapInArrow(
        count_per_chunk, f"destination int, {schema}"
    )
    return apply_per_destination(partial_counts, n_buckets, merge_counts, schema)
