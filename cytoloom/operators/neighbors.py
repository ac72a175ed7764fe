"""An exact k-nearest-neighbour self-join that excludes points with the same owner.

Space is partitioned into cells with roughly equal point counts. Each probe (query point) first searches its own
cell, which bounds its search radius, and is then replicated only to the few other cells within that radius.
Three kinds of skew are handled without approximation: duplicates at one position are capped to those that can
rank in the top k, cells containing only points of the probe's owner are skipped, and a cell with many probes
is salted across several tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    expr,
    lit,
    row_number,
    xxhash64,
)

from cytoloom.functions.arrays import to_matrix
from cytoloom.operators.dedupe import first_per_key
from cytoloom.operators.kdtree import KdTree, PointIndex
from cytoloom.workspace import (
    checkpoint,
    create_small_dataframe,
    choose_partition_count,
)

# These limits bound all collected and broadcast data. Larger inputs get larger cells rather than more cells.
_MAX_CELLS = 2**16
_SAMPLED_PER_CELL = 24

_PROBE_COLUMNS = ["id", "owner", "position"]


def nearest_neighbors(
    points_df: DataFrame,
    dimensions: int,
    k: int,
    cell_size: int = 4096,
    probes_per_task: int = 100_000,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours with a different owner, by Euclidean distance and then by id.

    ``points_df`` has a unique ``id``, an ``owner``, a ``position`` array and a ``label``. The result has ``id``,
    ``neighbor_no``, ``neighbor``, ``distance`` and the neighbour's ``label``.
    """
    points_df = checkpoint(
        points_df.select("id", xxhash64("owner").alias("owner"), "position", "label")
    )
    fraction = min(
        1.0, _SAMPLED_PER_CELL / max(cell_size, points_df.count() / _MAX_CELLS)
    )
    sample = to_matrix(
        points_df.sample(fraction, seed=0).select("position").toArrow()["position"],
        dimensions,
    )
    cell_tree = KdTree(np.unique(sample, axis=0), _SAMPLED_PER_CELL)

    @arrow_udf("bigint")
    def assign_cell(positions: pa.Array) -> pa.Array:
        return pa.array(cell_tree.leaf_of(to_matrix(positions, dimensions)))

    points_df = checkpoint(points_df.withColumn("cell", assign_cell("position")))
    candidates_df = checkpoint(_cap_duplicate_points(points_df, k))

    def search(probes_df: DataFrame) -> DataFrame:
        return _search_cells(probes_df, candidates_df, dimensions, k, probes_per_task)

    same_cell_df = checkpoint(
        search(
            points_df.select(*_PROBE_COLUMNS, lit(float("inf")).alias("reach"), "cell")
        )
    )
    cross_cell_df = search(
        checkpoint(
            _replicate_to_candidate_cells(
                same_cell_df, candidates_df, cell_tree, dimensions, k
            )
        )
    )
    neighbors_df = same_cell_df.union(cross_cell_df).selectExpr("id", "inline(found)")
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "neighbor"))
    return neighbors_df.select(
        "id", rank.alias("neighbor_no"), "neighbor", "distance", "label"
    ).filter(f"neighbor_no <= {k}")


def _limit_per_group(df: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Keep the ``limit`` rows with the smallest ids per group. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(keys).orderBy("id"))
    return df.withColumn("place", rank).filter(col("place") <= limit).drop("place")


def _cap_duplicate_points(points_df: DataFrame, k: int) -> DataFrame:
    """Cap each position at ``k`` points per owner and ``2k`` in total, which preserves every probe's top ``k``."""
    return _limit_per_group(
        _limit_per_group(points_df, ["position", "owner"], k), ["position"], 2 * k
    )


def _search_cells(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    dimensions: int,
    k: int,
    probes_per_task: int,
) -> DataFrame:
    """Search each probe's ``cell`` for its neighbours (``found``) and the squared distance to the k-th (``reach``)."""

    def search_cell(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        index = PointIndex(
            to_matrix(candidates["position"], dimensions),
            candidates["owner"].to_numpy(),
        )
        positions = to_matrix(probes["position"], dimensions)
        sq_distances, indices = index.nearest(
            positions, probes["owner"].to_numpy(), probes["reach"].to_numpy(), k
        )
        is_match = np.isfinite(sq_distances)
        matches = (
            candidates.select(["id", "label"])
            .take(indices[is_match])
            .rename_columns(["neighbor", "label"])
        )
        matches = matches.append_column("distance", [np.sqrt(sq_distances[is_match])])
        entries = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in matches.columns],
            matches.column_names,
        )
        neighbors = pa.ListArray.from_arrays(
            np.append(0, is_match.sum(axis=1).cumsum()).astype(np.int32), entries
        )
        return (
            probes.select(_PROBE_COLUMNS)
            .append_column("reach", [sq_distances[:, -1]])
            .append_column("found", neighbors)
        )

    # Safe to collect and broadcast, as there is at most one row per cell.
    salt_counts = (
        probes_df.groupBy("cell").agg(ceil(F.count("*") / probes_per_task)).collect()
    )
    salt_counts_df = broadcast(
        create_small_dataframe(
            probes_df.sparkSession, salt_counts, "cell bigint, lanes bigint"
        )
    )
    salted_df = probes_df.join(salt_counts_df, "cell").withColumn(
        "lane", expr("pmod(xxhash64(id), lanes)")
    )
    replicated_df = candidates_df.join(salt_counts_df, "cell").withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    n_partitions = choose_partition_count(
        probes_df.sparkSession, sum(count for _, count in salt_counts)
    )
    # Both sides derive from the same table. `toDF` gives each its own column ids, which a cogroup requires.
    left, right = (
        side.toDF(*side.columns)
        .repartition(n_partitions, "cell", "lane")
        .groupBy("cell", "lane")
        for side in (salted_df, replicated_df)
    )
    entry_type = (
        candidates_df.selectExpr("id AS neighbor", "label")
        .schema.add("distance", "double")
        .simpleString()
    )
    schema = f"{probes_df.select(_PROBE_COLUMNS).schema.toNullable().toDDL()}, reach double, found array<{entry_type}>"
    return left.cogroup(right).applyInArrow(search_cell, schema)


def _replicate_to_candidate_cells(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    cell_tree: KdTree,
    dimensions: int,
    k: int,
) -> DataFrame:
    """Replicate each probe to every other cell that may contain one of its neighbours.

    Each cell is represented by up to ``k + 1`` points with distinct owners. These identify single-owner cells
    and bound the search radius of a probe that found too few neighbours in its own cell.
    """
    one_per_owner_df = first_per_key(
        candidates_df.drop("label"), ["cell", "owner"], ["id"]
    )
    representatives = (
        _limit_per_group(one_per_owner_df, ["cell"], k + 1)
        .select("owner", "position")
        .toArrow()
    )
    index = PointIndex(
        to_matrix(representatives["position"], dimensions),
        representatives["owner"].to_numpy(),
    )
    owner_ranges = cell_tree.owner_ranges(index.points, index.owners)

    def replicate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = to_matrix(batch["position"], dimensions)
            owners = batch["owner"].to_numpy()
            sq_radii = batch["reach"].to_numpy().copy()
            is_unbounded = np.isinf(sq_radii)
            sq_radii[is_unbounded] = index.nearest(
                positions[is_unbounded], owners[is_unbounded], sq_radii[is_unbounded], k
            )[0][:, -1]
            probe_idx, cell_ids = cell_tree.other_leaves(
                positions, owners, sq_radii, owner_ranges
            )
            yield batch.select(_PROBE_COLUMNS).take(probe_idx).append_column(
                "reach", sq_radii[probe_idx]
            ).append_column("cell", cell_ids)

    probes_df = probes_df.select(*_PROBE_COLUMNS, "reach")
    return probes_df.mapInArrow(
        replicate_probes, f"{probes_df.schema.toDDL()}, cell bigint"
    )
