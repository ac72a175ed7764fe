"""Spatial partitioning and in-memory search within a cell, for :mod:`cytoloom.operators.neighbors`.

Every point has an integer owner, and a probe (query point) ignores points with the same owner. Distances and
search radii are squared.
"""

import math
from collections import deque

import numpy as np

_POINTS_PER_LEAF = 128
_PROBE_BATCH_SIZE = 8192


class KdTree:
    """A median-split k-d tree with about ``leaf_size`` points per leaf. Node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, points: np.ndarray, leaf_size: float):
        self.depth = math.ceil(math.log2(max(len(points) / leaf_size, 1)))
        self.n_leaves = 2**self.depth
        self.axis, self.cut = np.zeros(self.n_leaves, int), np.zeros(self.n_leaves)
        queue = deque([points])
        for node in range(1, self.n_leaves):
            node_points = queue.popleft()
            if len(node_points):
                self.axis[node] = node_points.var(axis=0).argmax()
                values = node_points[:, self.axis[node]]
                self.cut[node] = max(
                    np.median(values), np.nextafter(values.min(), np.inf)
                )
            is_right = node_points[:, self.axis[node]] >= self.cut[node]
            queue.extend((node_points[~is_right], node_points[is_right]))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axis[nodes]] >= self.cut[nodes])
        return nodes - self.n_leaves

    def owner_ranges(self, points: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum owner of the points in each node's subtree."""
        limits = np.iinfo(np.int64)
        ranges = np.tile([[limits.max], [limits.min]], 2 * self.n_leaves)
        nodes = self.leaf_of(points) + self.n_leaves
        for level in range(self.depth + 1):
            np.minimum.at(ranges[0], nodes >> level, owners)
            np.maximum.at(ranges[1], nodes >> level, owners)
        return ranges

    def other_leaves(
        self,
        probes: np.ndarray,
        owners: np.ndarray,
        sq_radii: np.ndarray,
        owner_ranges: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired probe and leaf indices to search, excluding each probe's own leaf.

        A leaf qualifies if it is within the probe's search radius and contains a point with a different owner.
        """
        probe_idx = np.arange(len(probes))
        nodes = np.ones(len(probes), int)
        offsets = np.zeros_like(probes)
        for _ in range(self.depth):
            split_offset = probes[probe_idx, self.axis[nodes]] - self.cut[nodes]
            near_child = 2 * nodes + (split_offset >= 0)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(probe_idx)), self.axis[nodes]] = split_offset
            probe_idx = np.tile(probe_idx, 2)
            nodes = np.concatenate([near_child, near_child ^ 1])
            offsets = np.vstack([offsets, far_offsets])
            has_other_owner = (owner_ranges[0, nodes] < owners[probe_idx]) | (
                owner_ranges[1, nodes] > owners[probe_idx]
            )
            is_candidate = has_other_owner & (
                (offsets**2).sum(axis=1) <= sq_radii[probe_idx]
            )
            probe_idx = probe_idx[is_candidate]
            nodes = nodes[is_candidate]
            offsets = offsets[is_candidate]
        leaves = nodes - self.n_leaves
        is_other_leaf = leaves != self.leaf_of(probes)[probe_idx]
        return probe_idx[is_other_leaf], leaves[is_other_leaf]


class PointIndex:
    """An in-memory index for nearest-neighbour search."""

    def __init__(self, points: np.ndarray, owners: np.ndarray):
        self.points, self.owners = points, owners
        self.tree = KdTree(points, _POINTS_PER_LEAF)
        self.ranges = self.tree.owner_ranges(points, owners)
        self.members = _group_by_key(np.arange(len(points)), self.tree.leaf_of(points))

    def nearest(
        self, probes: np.ndarray, owners: np.ndarray, sq_radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and indices of each probe's ``k`` nearest points within its search radius.

        Ties are broken by index. Unfilled result slots have an infinite distance.
        """
        distances = np.full((len(probes), k), np.inf)
        indices = np.zeros((len(probes), k), int)

        def scan_leaves(probe_idx: np.ndarray, leaves: np.ndarray) -> None:
            for leaf, rows in _group_by_key(probe_idx, leaves).items():
                if leaf in self.members:
                    match_distances, match_idx = self._nearest_in_leaf(
                        probes[rows], owners[rows], self.members[leaf], k
                    )
                    match_distances = np.hstack([distances[rows], match_distances])
                    match_idx = np.hstack([indices[rows], match_idx])
                    top_k = np.lexsort((match_idx, match_distances))[:, :k]
                    distances[rows], indices[rows] = np.take_along_axis(
                        match_distances, top_k, 1
                    ), np.take_along_axis(match_idx, top_k, 1)

        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            rows = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
            scan_leaves(rows, self.tree.leaf_of(probes[rows]))
            bound = np.minimum(sq_radii[rows], distances[rows, -1])
            probe_idx, leaves = self.tree.other_leaves(
                probes[rows], owners[rows], bound, self.ranges
            )
            scan_leaves(rows[probe_idx], leaves)
        return np.where(distances <= sq_radii[:, None], distances, np.inf), indices

    def _nearest_in_leaf(
        self, probes: np.ndarray, owners: np.ndarray, members: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        distance_matrix = sum(
            (probe_coords[:, None] - point_coords) ** 2
            for probe_coords, point_coords in zip(probes.T, self.points[members].T)
        )
        distance_matrix[owners[:, None] == self.owners[members]] = np.inf
        rows = np.arange(len(probes))
        distances = []
        indices = []
        for _ in range(k):
            closest = distance_matrix.argmin(axis=1)
            distances.append(distance_matrix[rows, closest])
            indices.append(members[closest])
            distance_matrix[rows, closest] = np.inf
        return np.column_stack(distances), np.column_stack(indices)


def _group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], starts[1:])))
