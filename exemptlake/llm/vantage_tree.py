"""A per-shard vantage-point tree for batched maximum inner product search.

See Yianilos, "Data structures and algorithms for nearest neighbor search in general metric spaces"
(1993). The inner product is not a metric, so the tree is built on L2-normalized vectors. The
triangle inequality bounds a query's cosine similarity to a subtree, and the subtree's vector norms
then bound the inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from exemptlake.llm.vectors import (
    ROUNDING_TOLERANCE,
    rowwise_dot_products,
    l2_normalize,
)

# Candidates are pruned to the top k per query once more than this many have been added.
_MAX_PENDING = 1_000_000


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


@dataclass(frozen=True)
class VantagePointTree:
    """A balanced tree over ``vectors``, which are stored in leaf order.

    Node ``n`` has children ``2n + 1``, holding the half of its vectors nearer to its vantage
    point, and ``2n + 2``. ``shells[child]`` holds the minimum and maximum distance from that point
    to the child's normalized vectors.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantage_rows: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int
    ) -> VantagePointTree:
        """Build a tree with at most ``leaf_rows`` vectors per leaf, independent of input order."""
        points = l2_normalize(vectors)
        order = np.argsort(ids)
        num_internal = 2 ** ((len(ids) - 1) // leaf_rows).bit_length() - 1
        vantage_rows = np.zeros(num_internal, np.int64)
        shells = np.zeros((2 * num_internal + 1, 2))

        def split_node(node: int, start: int, end: int) -> None:
            if node >= num_internal:
                return
            rows, half = order[start:end], (end - start) // 2
            # Use the point farthest from the centroid, since distances from it vary the most.
            vantage_rows[node] = rows[
                np.argmin(points[rows] @ points[rows].mean(axis=0))
            ]
            distances = _cosine_to_euclidean(points[rows] @ points[vantage_rows[node]])
            sort_idx = np.argsort(distances, kind="stable")
            shells[2 * node + 1 : 2 * node + 3].flat = distances[
                sort_idx[[0, half - 1, half, -1]]
            ]
            order[start:end] = rows[sort_idx]
            split_node(2 * node + 1, start, start + half)
            split_node(2 * node + 2, start + half, end)

        split_node(0, 0, len(ids))
        return cls(ids[order], vectors[order], np.argsort(order)[vantage_rows], shells)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbor ids and inner products for up to ``k`` top matches per query.

        A query never matches the vector with its own id.
        """
        state = _SearchState(self, query_ids, queries, k, relaxation)
        state.visit(0, slice(0, len(self.ids)), np.arange(len(queries)))
        query_idx, rows, products = state.best()
        return query_ids[query_idx], self.ids[rows], products


class _SearchState:
    """Running top-k candidates for a batch of queries against one tree.

    Pruning uses inner products between the vectors and the normalized queries, computed by matrix
    multiplication. Each candidate is stored with an upper bound that allows for rounding error.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self.tree = tree
        self.ids = query_ids
        self.queries = queries
        self.k, self.relaxation = k, relaxation
        self.points = l2_normalize(tree.vectors)
        self.directions = l2_normalize(queries)
        self.lengths = (tree.vectors * self.points).sum(axis=1)
        # Lower bounds on each query's top k inner products, with the smallest first.
        self.floors = np.full((len(queries), k), -np.inf)
        self.pending: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.added = 0

    def _gaps(self, node: int, query_idx: np.ndarray) -> np.ndarray:
        """Return triangle-inequality lower bounds on each query's distance to each child."""
        vantage_point = self.points[self.tree.vantage_rows[node]]
        distances = _cosine_to_euclidean(self.directions[query_idx] @ vantage_point)
        shells = self.tree.shells[2 * node + 1 : 2 * node + 3]
        return np.maximum(shells[:, :1] - distances, distances - shells[:, 1:])

    def _ceilings(self, rows: slice, min_distances: np.ndarray) -> np.ndarray:
        """Return upper bounds on inner products with ``rows``, using relaxed distance bounds."""
        distances = (
            np.maximum(min_distances - np.sqrt(ROUNDING_TOLERANCE), 0) * self.relaxation
        )
        cosines = 1 + ROUNDING_TOLERANCE - distances**2 / 2
        norms = self.lengths[rows]
        return np.maximum(cosines * norms.max(), cosines * norms.min())

    def visit(self, node: int, rows: slice, query_idx: np.ndarray) -> None:
        """Search each query's nearer child first, pruning subtrees that can't improve its top k."""
        if node >= len(self.tree.vantage_rows):
            self._scan(rows, query_idx)
            return
        middle = (rows.start + rows.stop) // 2
        min_distances = self._gaps(node, query_idx)
        child_rows = slice(rows.start, middle), slice(middle, rows.stop)
        is_inner_nearer = min_distances[0] <= min_distances[1]
        for child, query_mask in (
            (0, is_inner_nearer),
            (1, True),
            (0, ~is_inner_nearer),
        ):
            can_improve = (
                self._ceilings(child_rows[child], min_distances[child])
                >= self.floors[query_idx, 0]
            )
            if len(active_idx := query_idx[query_mask & can_improve]):
                self.visit(2 * node + 1 + child, child_rows[child], active_idx)

    def _scan(self, rows: slice, query_idx: np.ndarray) -> None:
        products = self.directions[query_idx] @ self.tree.vectors[rows].T
        error = ROUNDING_TOLERANCE * self.lengths[rows]
        is_not_self = self.ids[query_idx, None] != self.tree.ids[rows]
        merged = np.hstack(
            [self.floors[query_idx], np.where(is_not_self, products - error, -np.inf)]
        )
        self.floors[query_idx] = lower_bounds = np.partition(merged, -self.k, axis=1)[
            :, -self.k :
        ]
        upper_bounds = products + error
        query_pos, leaf_pos = np.nonzero(
            is_not_self & (upper_bounds >= lower_bounds[:, :1])
        )
        self.pending.append(
            (
                query_idx[query_pos],
                rows.start + leaf_pos,
                upper_bounds[query_pos, leaf_pos],
            )
        )
        self.added += len(leaf_pos)
        if self.added > _MAX_PENDING:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune candidates to the top ``k`` per query by exact inner product, breaking ties by id.

        Returns query indices, vector rows and inner products.
        """
        query_idx, rows, upper_bounds = map(
            np.concatenate, zip(*self.pending, strict=True)
        )
        is_viable = upper_bounds >= self.floors[query_idx, 0]
        query_idx = query_idx[is_viable]
        rows = rows[is_viable]
        upper_bounds = upper_bounds[is_viable]
        products = rowwise_dot_products(
            self.queries, query_idx, self.tree.vectors, rows
        )
        order = np.lexsort((self.tree.ids[rows], -products, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self.k]
        self.pending, self.added = [
            (query_idx[top_k], rows[top_k], upper_bounds[top_k])
        ], 0
        return query_idx[top_k], rows[top_k], products[top_k]
