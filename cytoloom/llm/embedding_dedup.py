"""Detect near-duplicate embeddings using locality-sensitive filters (spherical caps).

Each distinct vector is decoded to the filters it passes, and candidate pairs that share a filter are verified by
cosine similarity. Large filter buckets are split into tiles of bounded size. Each tile emits a link count and a
connected component per vector, so the pairs themselves are never materialised as rows.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from cytoloom.llm.frames import iter_groups, stored
from cytoloom.llm.product_code import ProductCode
from cytoloom.operators.components import connected_components, find_component_roots

_DECODE_BATCH_SIZE = 128
_TILES_PER_BATCH = 256
_TILE_KEYS = ["bucket", "row_block", "column_block"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    n_blocks: int = 4,
    n_codewords: int = 256,
    n_filters: int = 32,
    tile_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``, ``label``) row.

    Vectors with the same label and dimension are linked if they share a filter and their double-precision cosine
    similarity is at least ``threshold``, so there are no false positives. With the defaults, recall exceeds 99% at
    0.98 and is higher for closer pairs. Raising ``n_filters`` improves recall; raising ``n_blocks`` or ``n_codewords``
    reduces collisions between unrelated vectors. Each component is identified by its smallest id, which is ``kept``.

    A row has no links if its id or label is null, or if its vector is null, empty, zero, or has a null or
    non-finite element. A row with a null id has a null component and is kept. Duplicate rows link to each other,
    and rows with the same id share a component. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0, and not above 1.")
    is_valid = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    content_hash = unhex(sha2(to_json(struct("label", "embedding")), 256))
    hashed = embeddings.select(
        col("vec_id").cast("long"),
        "label",
        "embedding",
        when(expr(is_valid), content_hash).alias("identity"),
    )
    distinct_vectors = (
        hashed.dropna(subset="identity")
        .groupBy("identity")
        .agg(
            F.min("vec_id").alias("leader"),
            count("*").alias("copies"),
            first(xxhash64("label", size("embedding"))).alias("space"),
            first("embedding").alias("embedding"),
        )
    )
    vectors = _with_filters(
        distinct_vectors, n_blocks, n_codewords, n_filters, seed
    ).withColumn("node", monotonically_increasing_id())
    vectors = stored(vectors)

    tiles = _assign_tiles(vectors, tile_size).join(vectors.drop("identity"), "node")
    tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block")
    schema = "node long, leader long, n_links long, root long"
    matches = stored(
        tiles.mapInArrow(lambda batches: _verify_tiles(batches, threshold), schema)
    )

    representatives = vectors.join(
        matches.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    representatives = representatives.selectExpr(
        "identity", "leader", "coalesce(n_links, 0) + copies - 1 AS n_links"
    )
    link_counts = stored(
        hashed.select("vec_id", "identity")
        .join(representatives, "identity", "left")
        .drop("identity")
    )
    roots = connected_components(
        matches.select("leader", "root").union(link_counts.select("vec_id", "leader"))
    )
    return link_counts.join(roots.toDF("vec_id", "root"), "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )


def _with_filters(
    vectors: DataFrame, n_blocks: int, n_codewords: int, n_filters: int, seed: int
) -> DataFrame:
    codes_by_dim = {}

    def decode(embeddings: pa.Array) -> pa.Array:
        filter_lists = [None] * len(embeddings)
        dims = embeddings.value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            if dim not in codes_by_dim:
                codes_by_dim[dim] = ProductCode(
                    dim, n_blocks, n_codewords, n_filters, seed
                )
            rows = np.flatnonzero(dims == dim)
            for batch_rows in np.split(
                rows, range(_DECODE_BATCH_SIZE, len(rows), _DECODE_BATCH_SIZE)
            ):
                for row, filter_ids in zip(
                    batch_rows,
                    codes_by_dim[dim].decode(_directions(embeddings.take(batch_rows))),
                ):
                    filter_lists[row] = filter_ids
        return pa.array(filter_lists, pa.list_(pa.int64()))

    return vectors.withColumn("filters", arrow_udf(decode, "array<long>")("embedding"))


def _assign_tiles(vectors: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per ``node`` and tile, pairing the node's ``block`` with every block in the same bucket.

    A pair is counted only in its lowest shared filter. Buckets with identical members, which are common for small
    clusters, can therefore be deduplicated by keeping the one with the lowest filter id.
    """
    postings = vectors.select("node", "space", explode("filters").alias("filter"))
    members_hash = bit_xor(xxhash64("node")).alias("who")
    buckets = postings.groupBy("space", "filter").agg(
        count("*").alias("size"), members_hash
    )
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("space", "size", "who")
        .agg(F.min("filter").alias("filter"))
    )
    distinct_buckets = distinct_buckets.select(
        "space", "filter", ceil(col("size") / tile_size).alias("n_blocks")
    )
    members = postings.join(
        stored(distinct_buckets.withColumn("bucket", monotonically_increasing_id())),
        ["space", "filter"],
    )
    block_pairs = members.selectExpr(
        "*",
        "pmod(xxhash64(node), n_blocks) AS block",
        "explode(sequence(0, n_blocks - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "node",
        "bucket",
        "filter",
        "block",
        "least(block, other) row_block",
        "greatest(block, other) column_block",
    )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    results = (_verify(tile, threshold) for tile in iter_groups(batches, _TILE_KEYS))
    while chunk := list(islice(results, _TILES_PER_BATCH)):
        yield pa.concat_batches(chunk)


def _verify(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return the link count and component ``root`` of each vector that has links in this tile."""
    blocks, copy_counts, representative_ids = (
        tile[name].to_numpy() for name in ("block", "copies", "leader")
    )
    rows, columns = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("row_block", "column_block")
    )
    unit_vectors = _directions(tile["embedding"])
    lower_filters = _lower_filter_matrix(tile)
    is_similar = unit_vectors[rows] @ unit_vectors[columns].T >= threshold
    row, column = np.nonzero(
        is_similar
        & (lower_filters[rows] @ lower_filters[columns].T == 0)
        & (rows[:, None] < columns)
    )
    src, dst = rows[row], columns[column]
    n_links = np.bincount(src, copy_counts[dst], len(tile)) + np.bincount(
        dst, copy_counts[src], len(tile)
    )
    roots = representative_ids[find_component_roots(len(tile), src, dst)]
    result = {
        "node": tile["node"].to_numpy(),
        "leader": representative_ids,
        "n_links": n_links.astype(np.int64),
        "root": roots,
    }
    return pa.record_batch(
        {name: values[n_links > 0] for name, values in result.items()}
    )


def _lower_filter_matrix(tile: pa.RecordBatch) -> np.ndarray:
    """Build a vector-by-filter indicator matrix of passed filters whose id is lower than the tile's filter id."""
    filter_ids = tile["filters"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(tile)), tile["filters"].value_lengths().to_numpy()
    )
    is_lower = filter_ids < tile["filter"][0].as_py()
    distinct_ids, column_indices = np.unique(filter_ids[is_lower], return_inverse=True)
    indicators = np.zeros((len(tile), len(distinct_ids)), np.float32)
    indicators[row_indices[is_lower], column_indices] = 1
    return indicators


def _directions(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to L2-normalised rows. Rescaling first avoids overflow and underflow when squaring."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
