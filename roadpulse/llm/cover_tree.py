"""Cover trees and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from roadpulse.llm.texts import bounds_from_sizes, concat_ranges, run_starts

LEAF_POINTS = 16
_TILE_QUERIES, _TILE_PAIRS = 128, 1 << 15
_BASE = 1.3
# Relative tolerance added to bounds so that rounding errors never prune a true result.
_TOLERANCE = 1e-9


class CoverTree:
    """A spatial index of nested balls. Node 0 is the root; each node holds one range of ``order``.

    A node is centred on its first point and covers the others within its ``radius``. Its children
    cover them at the next smaller power of the base, and their centres are separated by more than
    that scale. The first child shares its parent's centre.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_POINTS) -> None:
        self.order = np.arange(len(points))
        spans, node_info = [(0, len(points))], []
        for start, size in spans:
            members = self.order[start : start + size]
            radius = math.sqrt(
                np.square(points[members] - points[members[0]]).sum(axis=1).max()
            )
            first_child = len(spans)
            if size > leaf_size and radius > 0:
                child_order, sizes = _greedy_cover(points[members], radius)
                members[:] = members[child_order]
                spans.extend(zip(start + np.cumsum(sizes) - sizes, sizes))
            node_info.append((radius, first_child, len(spans) - first_child))
        self.start, self.size = np.array(spans).T
        self.radius, self.first_child, self.child_count = map(np.array, zip(*node_info))
        self.centre = points[self.order[self.start]]
        self.centre_norm = np.linalg.norm(self.centre, axis=1)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points in ``nodes``, grouped by node."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]

    def descend(self, nodes: np.ndarray) -> np.ndarray:
        """Return ``nodes`` with each internal node replaced by its children."""
        child_counts = self.child_count[nodes]
        return concat_ranges(
            np.where(child_counts, self.first_child[nodes], nodes),
            np.maximum(child_counts, 1),
        )


class Vectors(NamedTuple):
    ids: np.ndarray
    points: np.ndarray


class DualTreeSearch:
    """Find each query's top ``k`` inner products in ``data``, stored as ``scores`` and ``ids``.

    A query's norm does not affect its ranking, so queries are normalized for indexing. Ties go to
    the smaller ID, and unfilled slots score negative infinity. ``pairs_scored`` counts the inner
    products that could not be pruned.
    """

    def __init__(
        self, queries: Vectors, data: Vectors, k: int, exclude_own_id: bool
    ) -> None:
        self.queries = queries
        self.data = data
        self.k = k
        self.exclude_own_id = exclude_own_id
        norms = np.linalg.norm(queries.points, axis=1)
        self.lengths = np.where(norms > 0, norms, 1)
        self.query_tree = CoverTree(queries.points / self.lengths[:, None])
        self.data_tree = CoverTree(data.points)
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.pairs_scored = 0
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_nodes, data_nodes = self._prune(*stack.pop())
            if len(query_nodes):
                stack.extend(reversed(self._visit(query_nodes, data_nodes)))

    def _prune(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the nodes of pairs that could improve the top k, with data nodes ordered best first."""
        query_tree = self.query_tree
        data_tree = self.data_tree
        centre_scores = query_tree.centre[query_nodes] @ data_tree.centre[data_nodes].T
        # No inner product between two balls exceeds that of their centres by more than this margin.
        margin = np.outer(
            query_tree.centre_norm[query_nodes] + query_tree.radius[query_nodes],
            data_tree.centre_norm[data_nodes] + data_tree.radius[data_nodes],
        ) * (1 + _TOLERANCE) - np.outer(
            query_tree.centre_norm[query_nodes], data_tree.centre_norm[data_nodes]
        )
        rows = query_tree.members(query_nodes)
        starts = bounds_from_sizes(query_tree.size[query_nodes])[:-1]
        thresholds = np.minimum.reduceat(
            self.scores[rows, -1] / self.lengths[rows], starts
        )
        is_candidate = centre_scores + margin >= thresholds[:, None]
        best_first = np.argsort(-centre_scores.max(axis=0))
        return (
            query_nodes[is_candidate.any(axis=1)],
            data_nodes[best_first[is_candidate.any(axis=0)[best_first]]],
        )

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Split or descend one side, or score the pairs once they fit in one matrix multiplication."""
        query_tree = self.query_tree
        data_tree = self.data_tree
        num_queries = query_tree.size[query_nodes].sum()
        num_tiles = math.ceil(
            num_queries * data_tree.size[data_nodes].sum() / _TILE_PAIRS
        )
        if num_queries > _TILE_QUERIES and len(query_nodes) > 1:
            similarity_order = np.argsort(
                query_tree.centre[query_nodes] @ query_tree.centre[query_nodes[0]]
            )
            return [
                (half, data_nodes)
                for half in np.array_split(query_nodes[similarity_order], 2)
            ]
        if query_tree.child_count[query_nodes].any():
            return [(query_tree.descend(query_nodes), data_nodes)]
        if num_tiles > 1 and len(data_nodes) > 1:
            return [(query_nodes, half) for half in np.array_split(data_nodes, 2)]
        if data_tree.child_count[data_nodes].any():
            return [(query_nodes, data_tree.descend(data_nodes))]
        for columns in np.array_split(data_tree.members(data_nodes), num_tiles):
            self._score(query_tree.members(query_nodes), columns)
        return []

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> None:
        products = self.queries.points[rows] @ self.data.points[columns].T
        self.pairs_scored += products.size
        if self.exclude_own_id:
            products[self.queries.ids[rows, None] == self.data.ids[columns]] = -np.inf
        row, column = (products >= self.scores[rows, -1:]).nonzero()
        scores = np.append(self.scores[rows], products[row, column])
        ids = np.append(self.ids[rows], self.data.ids[columns[column]])
        row = np.append(np.repeat(np.arange(len(rows)), self.k), row)
        order = np.lexsort((ids, -scores, row))
        top_k = order[run_starts(row[order])[:, None] + np.arange(self.k)]
        self.scores[rows], self.ids[rows] = scores[top_k], ids[top_k]


def _greedy_cover(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Cover ``points`` at the next scale below ``radius`` using farthest-first traversal.

    Returns a permutation listing each centre before its assigned points, and the cluster sizes.
    """
    scale = _BASE ** (math.ceil(math.log(radius, _BASE) - 1e-6) - 1)
    offsets = (points - points[0]) / scale
    sq_norms = np.square(offsets).sum(axis=1)
    min_sq_dists = sq_norms.copy()
    labels = np.zeros(len(points), np.intp)
    centres = [0]
    while min_sq_dists[farthest := min_sq_dists.argmax()] > 1:
        sq_dists = sq_norms + sq_norms[farthest] - 2 * (offsets @ offsets[farthest])
        labels[sq_dists < min_sq_dists] = len(centres)
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
        centres.append(farthest)
    sort_key = 2 * labels + 1
    sort_key[centres] -= 1
    return np.argsort(sort_key, kind="stable"), np.bincount(labels)
