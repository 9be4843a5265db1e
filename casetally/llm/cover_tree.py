"""Exact maximum inner product search between two blocks of integer vectors.

Both blocks are indexed by cover trees, which are traversed together. A pair of nodes is pruned if
no vectors within their covering radii could reach the query node's lowest k-th best score. See
Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

import numpy as np

# The ratio of a node's radius to its children's. Distances concentrate in high dimensions,
# so the textbook ratio of 2 would make every vector a child of the root.
BASE = 1.15
QUERY_LEAF_SIZE = 64
DATA_LEAF_SIZE = 256

NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max
# Pads radii and bounds enough to absorb floating-point rounding error.
_TOLERANCE = 1e-6


class CoverTree:
    """Cover tree rooted at node 0. Node ``n`` covers rows ``start[n]:stop[n]`` of ``points``.

    A node's centre is one of those rows, and also the centre of its first child. The children's
    centres cover the node at ``1 / BASE`` of its radius, and are separated by more than that.
    ``order`` holds each row's index in the input.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int) -> None:
        points = vectors.astype(np.float64)
        self.order = np.arange(len(points))
        self.children: list[np.ndarray] = []
        nodes, radii = [(0, 0, len(points))], []
        while len(radii) < len(nodes):
            centre, start, stop = nodes[len(radii)]
            members = self.order[start:stop].copy()
            offsets = points[members] - points[centre]
            radius = np.sqrt(np.einsum("ij,ij->i", offsets, offsets).max())
            first_child = len(nodes)
            if len(members) > leaf_size and radius > 0:
                centres, assignments = _select_farthest_centres(offsets, radius / BASE)
                self.order[start:stop] = members[np.argsort(assignments, kind="stable")]
                stops = start + np.cumsum(np.bincount(assignments))
                nodes += zip(
                    [centre, *members[centres]],
                    [start, *stops[:-1]],
                    stops,
                    strict=True,
                )
            self.children.append(np.arange(first_child, len(nodes)))
            radii.append(radius)
        centres, self.start, self.stop = np.array(nodes).T
        self.centre = points[centres]
        self.norm = np.linalg.norm(self.centre, axis=1)
        self.radius = np.array(radii) + _TOLERANCE * (self.norm + radii)
        self.is_leaf = np.array([not len(children) for children in self.children])
        self.points = vectors[self.order]

    def rows(self, node: int) -> slice:
        return slice(self.start[node], self.stop[node])


def _select_farthest_centres(
    offsets: np.ndarray, radius: float
) -> tuple[list[int], np.ndarray]:
    """Select centres by farthest-first traversal until every point is within ``radius`` of one.

    The origin is centre 0. Returns the added centres and the number of each point's nearest centre.
    """
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    min_sq_dists = sq_norms.copy()
    assignments = np.zeros(len(offsets), np.intp)
    centres = []
    while min_sq_dists[farthest := int(min_sq_dists.argmax())] > radius**2:
        centres.append(farthest)
        sq_dists = sq_norms - 2 * (offsets @ offsets[farthest]) + sq_norms[farthest]
        assignments[sq_dists < min_sq_dists] = len(centres)
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
    return centres, assignments


class DualTreeSearch:
    """Finds the top ``k`` data rows per query, excluding self-matches. Ties go to the smaller id.

    ``scores`` and ``ids`` have one row per query, best first, padded with ``NO_SCORE``.
    ``comparisons`` counts the inner products computed after pruning.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
    ) -> None:
        # float64 multiplication is much faster than int64, and exact while sums stay below 2**53.
        score_bound = (
            np.linalg.norm(queries, axis=1).max() * np.linalg.norm(data, axis=1).max()
        )
        dtype = np.float64 if score_bound < 2**52 else np.int64
        self._queries = CoverTree(queries.astype(dtype), QUERY_LEAF_SIZE)
        self._data = CoverTree(data.astype(dtype), DATA_LEAF_SIZE)
        self._query_ids, self._data_ids = (
            query_ids[self._queries.order],
            data_ids[self._data.order],
        )
        self._k = k
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.full((len(queries), k), _NO_ID)
        self.comparisons = 0
        self._traverse()
        input_order = np.argsort(self._queries.order)
        self.scores, self.ids = self.scores[input_order], self.ids[input_order]

    def _traverse(self) -> None:
        """Traverse both trees depth-first, best candidates first, to find high scores early."""
        queries, data = self._queries, self._data
        stack = [(0, np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            data_nodes = self._promising(query_node, data_nodes)
            prefer_data = queries.is_leaf[query_node] | (
                data.radius[data_nodes] >= queries.radius[query_node]
            )
            should_descend = prefer_data & ~data.is_leaf[data_nodes]
            if (
                len(remaining := data_nodes[~should_descend])
                and queries.is_leaf[query_node]
            ):
                self._score(queries.rows(query_node), remaining)
            elif len(remaining):
                stack += [(child, remaining) for child in queries.children[query_node]]
            stack += [
                (query_node, data.children[node]) for node in data_nodes[should_descend]
            ]

    def _promising(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes that survive pruning for ``query_node``, best candidate last."""
        queries, data = self._queries, self._data
        centre_scores = data.centre[data_nodes] @ queries.centre[query_node]
        query_radius = queries.radius[query_node]
        margin = (
            query_radius * data.norm[data_nodes]
            + (queries.norm[query_node] + query_radius) * data.radius[data_nodes]
        )
        is_candidate = (
            centre_scores + margin >= self.scores[queries.rows(query_node), -1].min()
        )
        return data_nodes[is_candidate][np.argsort(centre_scores[is_candidate])]

    def _score(self, query_rows: slice, data_leaves: np.ndarray) -> None:
        """Score a query leaf against data leaves and merge the results into the running top k."""
        k, data = self._k, self._data
        data_rows = np.r_[tuple(map(data.rows, data_leaves))]
        data_ids = self._data_ids[data_rows]
        scores = (self._queries.points[query_rows] @ data.points[data_rows].T).astype(
            np.int64
        )
        self.comparisons += scores.size
        scores[self._query_ids[query_rows, None] == data_ids] = NO_SCORE
        threshold = np.maximum(self.scores[query_rows, -1:], NO_SCORE + 1)
        if len(data_rows) > k and (self.scores[query_rows, -1] == NO_SCORE).any():
            threshold = np.maximum(
                threshold, np.partition(scores, -k, axis=1)[:, -k, None]
            )
        query_idx, data_idx = np.nonzero(scores >= threshold)
        if not len(query_idx):
            return
        num_queries = len(scores)
        all_query_idx = np.concatenate(
            [np.repeat(np.arange(num_queries), k), query_idx]
        )
        all_scores = np.concatenate(
            [self.scores[query_rows].ravel(), scores[query_idx, data_idx]]
        )
        all_ids = np.concatenate([self.ids[query_rows].ravel(), data_ids[data_idx]])
        ranked = np.lexsort((all_ids, ~all_scores, all_query_idx))
        top_k = ranked[
            np.searchsorted(all_query_idx[ranked], np.arange(num_queries))[:, None]
            + np.arange(k)
        ]
        self.scores[query_rows], self.ids[query_rows] = (
            all_scores[top_k],
            all_ids[top_k],
        )
