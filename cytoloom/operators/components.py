"""Connected components of a graph given as an edge list.

Large-star and small-star steps (Kiveris et al., 2014) halve path lengths, so the number of passes is
logarithmic in the component size. Between iterations, each task contracts the subgraph in its own
partition, which solves a small graph in a single pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cytoloom.workspace import checkpoint, materialize_lookup_table

# Maximum number of edges a task buffers in memory. May be exceeded by up to one Arrow batch.
_EDGES_IN_MEMORY = 2_000_000
# Very small partitions have little to contract, so they are coalesced up to this size.
_EDGES_PER_TASK = 250_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` connected to another node, with ``root``, the smallest node in its component.

    ``edges_df`` has two columns of the same type. Direction, duplicate edges and self-loops are ignored.
    """
    links = checkpoint(_orient_edges(edges_df))
    tasks = 1 + links.count() // _EDGES_PER_TASK
    links = _contract_partitions(links, tasks)
    while not _is_star_forest(links):
        links = _contract_partitions(_small_star(checkpoint(_large_star(links))), tasks)
    roots_df = links.select("root").distinct().selectExpr("root AS node", "root")
    return links.union(roots_df)


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node (0 to ``n_nodes`` - 1) of an in-memory graph to the smallest node in its component."""
    parent = np.arange(n_nodes)
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Orient each edge from its larger ``node`` to its smaller ``root``, dropping duplicates and self-loops."""
    oriented_df = (
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    return oriented_df.distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's smallest neighbour, if it is smaller."""
    min_neighbors_df = materialize_lookup_table(
        links.groupBy(col("node").alias("root")).agg(F.min("root").alias("lowest"))
    )
    return links.join(min_neighbors_df, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbors_df = materialize_lookup_table(
        links.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    return _orient_edges(
        links.join(min_neighbors_df, "node")
        .select("root", "lowest")
        .union(min_neighbors_df)
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints_df = links.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    return (
        endpoints_df.groupBy("node")
        .agg(expr("sum(points) > 0 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _contract_partitions(links: DataFrame, tasks: int) -> DataFrame:
    """Contract each partition's edges into star graphs, preserving the connected components."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_IN_MEMORY:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    return checkpoint(
        links.coalesce(tasks)
        .mapInArrow(contract_partition, links.schema)
        .distinct()
        .coalesce(tasks)
    )


def _to_star_edges(links: pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node in ``links`` to the smallest node in its component."""
    nodes = pc.unique(
        pa.chunked_array([*links["node"].chunks, *links["root"].chunks])
    ).sort()
    parent = find_component_roots(
        len(nodes),
        *(
            pc.index_in(links[endpoint], nodes).to_numpy()
            for endpoint in ("node", "root")
        ),
    )
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(children), "root": nodes.take(parent[children])}
    )
