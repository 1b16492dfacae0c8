"""Cover trees over a block of queries and a block of vectors, and dual-tree top-k search.

The upper bound on inner products between two nodes follows Curtin and Ram (2014).
"""

import numpy as np

from tallyfit.llm.arrays import concat_ranges

# Sentinel that is lower than any real score and can be negated without overflow.
NO_SCORE = -(2**62) - 1

RADIUS_SHRINK_FACTOR = 1.3
POINTS_PER_BATCH = 1024

# Relative tolerance added to the float64 bounds so that rounding never prunes a valid result.
MARGIN = 1e-9


def score_upper_bounds(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner product between the points of each pair of balls."""
    norms = np.linalg.norm(centres, axis=1)
    other_norms = np.linalg.norm(other_centres, axis=1)
    max_norm_products = np.outer(norms + radii, other_norms + other_radii)
    return (
        centres @ other_centres.T
        + (1 + MARGIN) * max_norm_products
        - np.outer(norms, other_norms)
    )


class CoverTree:
    """A tree of bounding balls, each centred on an input point. Node 0 is the root.

    A node's children have centres more than ``radius / RADIUS_SHRINK_FACTOR`` apart and cover its
    points within that distance. The first child shares its parent's centre. ``order`` permutes the
    points so that each node owns the ``size`` consecutive entries beginning at its ``start``.
    A node is a leaf if it has at most ``leaf_size`` points or all of its points are identical.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        points = points.astype(np.float64)
        self.order = np.arange(len(points))
        # Each node is centred on its first point.
        nodes = [(0, len(points), _distances(points, points[0]).max())]
        self.children: list[range] = []
        for start, size, radius in nodes:
            first_child = len(nodes)
            uncovered = self.order[start : start + size].copy()
            while size > leaf_size and radius > 0 and len(uncovered):
                distances = _distances(points[uncovered], points[uncovered[0]])
                in_radius = distances <= radius / RADIUS_SHRINK_FACTOR
                covered = uncovered[in_radius]
                uncovered = uncovered[~in_radius]
                self.order[start : start + len(covered)] = covered
                nodes.append((start, len(covered), distances[in_radius].max()))
                start += len(covered)
            self.children.append(range(first_child, len(nodes)))
        self.start, self.size, self.radius = map(np.array, zip(*nodes, strict=True))
        self.centre = points[self.order[self.start]]
        self.is_leaf = np.array([not children for children in self.children])

    def opened(self, nodes: np.ndarray, expand_mask: np.ndarray) -> np.ndarray:
        """Return ``nodes`` with those selected by ``expand_mask`` replaced by their children."""
        children = [
            child for node in nodes[expand_mask] for child in self.children[node]
        ]
        return np.concatenate([nodes[~expand_mask], np.array(children, nodes.dtype)])


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    differences = points - centre
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


class DualTreeSearch:
    """Top-``k`` inner product search for integer queries, excluding vectors with the query's id.

    Ties are broken by the smaller id. To allow more pruning, scores below a query's entry in
    ``min_scores`` may be missed.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        vec_ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        leaf_size: int = 128,
    ):
        self._query_tree = CoverTree(queries, leaf_size)
        self._tree = CoverTree(vectors, leaf_size)
        # float64 multiplication is much faster, and is exact as long as no sum exceeds 2 ** 53.
        max_abs_score = (
            int(abs(queries).max()) * int(abs(vectors).max()) * queries.shape[1]
        )
        exact_dtype = np.float64 if max_abs_score < 2**53 else np.int64
        query_order = self._query_tree.order
        vector_order = self._tree.order
        self._query_ids = query_ids[query_order]
        self._queries = queries[query_order].astype(exact_dtype)
        self._vec_ids = vec_ids[vector_order]
        self._vectors = vectors[vector_order].astype(exact_dtype)
        self._kth_scores = min_scores[query_order]
        self._best_ids = np.zeros((len(queries), k), np.int64)
        self._best_scores = np.full((len(queries), k), NO_SCORE)
        self.n_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query ids, vector ids and scores of all results."""
        self._descend(0, np.array([0]))
        rows, cols = np.nonzero(self._best_scores > NO_SCORE)
        return (
            self._query_ids[rows],
            self._best_ids[rows, cols],
            self._best_scores[rows, cols],
        )

    def _descend(self, query_node: int, nodes: np.ndarray) -> None:
        """Search ``nodes`` for the queries in ``query_node``, expanding the larger-radius side."""
        tree = self._tree
        if self._query_tree.is_leaf[query_node]:
            while len(nodes := self._promising(query_node, nodes)):
                in_batch = (
                    np.cumsum(tree.size[nodes]) - tree.size[nodes] < POINTS_PER_BATCH
                )
                leaves = nodes[in_batch & tree.is_leaf[nodes]]
                if len(leaves):
                    self._score(
                        self._rows(query_node),
                        concat_ranges(tree.start[leaves], tree.size[leaves]),
                    )
                nodes = tree.opened(nodes, in_batch)
            return
        while len(nodes := self._promising(query_node, nodes)):
            expand_mask = ~tree.is_leaf[nodes] & (
                tree.radius[nodes] >= self._query_tree.radius[query_node]
            )
            if not expand_mask.any():
                for child in self._query_tree.children[query_node]:
                    self._descend(child, nodes)
                return
            nodes = tree.opened(nodes, expand_mask)

    def _rows(self, query_node: int) -> slice:
        start = self._query_tree.start[query_node]
        return slice(start, start + self._query_tree.size[query_node])

    def _promising(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return the nodes that could reach the queries' lowest k-th score, highest bound first."""
        query_tree, tree = self._query_tree, self._tree
        (bounds,) = score_upper_bounds(
            query_tree.centre[[query_node]],
            query_tree.radius[[query_node]],
            tree.centre[nodes],
            tree.radius[nodes],
        )
        is_candidate = bounds >= self._kth_scores[self._rows(query_node)].min()
        return nodes[is_candidate][np.argsort(-bounds[is_candidate])]

    def _score(self, rows: slice, points: np.ndarray) -> None:
        k = self._best_ids.shape[1]
        scores = (self._queries[rows] @ self._vectors[points].T).astype(np.int64)
        self.n_scored += scores.size
        ids = np.broadcast_to(self._vec_ids[points], scores.shape)
        scores[ids == self._query_ids[rows, None]] = NO_SCORE
        scores = np.hstack([self._best_scores[rows], scores])
        ids = np.hstack([self._best_ids[rows], ids])

        candidates = np.nonzero(scores >= np.partition(scores, -k)[:, [-k]])
        query_indices = candidates[0]
        scores = scores[candidates]
        ids = ids[candidates]
        query_offsets = np.searchsorted(
            query_indices, np.arange(rows.stop - rows.start)
        )
        top_k = np.lexsort((ids, -scores, query_indices))[
            query_offsets[:, None] + np.arange(k)
        ]
        self._best_ids[rows], self._best_scores[rows] = ids[top_k], scores[top_k]
        self._kth_scores[rows] = np.maximum(
            self._kth_scores[rows], scores[top_k[:, -1]]
        )
