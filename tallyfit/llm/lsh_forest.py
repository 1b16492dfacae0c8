"""MinHash signatures and prefix tries for an LSH forest (Bawa, Condie and Ganesan, 2005)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, when, xxhash64

from tallyfit.llm.arrays import lengths_to_offsets
from tallyfit.llm.words import mix64

LABEL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest of ``n_trees`` tries, where each text is a leaf keyed by its MinHash labels.

    A text's candidates are the leaves that share its path prefix in any tree. Its prefixes are
    shortened until the probability of finding *all* its matches at similarity ``threshold`` is at
    least ``recall``. A text with many neighbours has more matches to miss, so it needs shorter
    prefixes than an isolated one. Its match count is estimated from its largest node. Node sizes
    are counted only down to ``min_depth``; shorter prefixes are chosen from the count at that depth.
    """

    threshold: float = 0.8
    recall: float = 0.999
    n_trees: int = 24
    min_depth: int = 4
    max_depth: int = 12

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not self.depths:
            raise ValueError(
                "this threshold and recall need more trees or a smaller min_depth"
            )

    def miss_chance(self, depth: int) -> float:
        """Return the false negative probability at ``depth`` for a pair exactly at the threshold."""
        return (1 - self.threshold**depth) ** self.n_trees

    @property
    def depths(self) -> list[int]:
        """Prefix lengths that meet the recall target for a single pair, longest first."""
        lengths = range(self.max_depth, self.min_depth - 1, -1)
        return [
            depth for depth in lengths if self.miss_chance(depth) <= 1 - self.recall
        ]

    def sufficient_depth(self, neighbour_counts: dict[int, Column]) -> Column:
        """Return the greatest depth meeting the recall target, given neighbour counts by depth."""
        valid_depths = [
            when(
                neighbour_counts[depth] * self.miss_chance(depth) <= 1 - self.recall,
                depth,
            )
            for depth in self.depths
        ]
        # Scale up the count: a node holds only this fraction of the matches at the threshold.
        estimated_matches = (
            neighbour_counts[self.min_depth] / self.threshold**self.min_depth
        )
        valid_depths += [
            when(estimated_matches * self.miss_chance(depth) <= 1 - self.recall, depth)
            for depth in range(self.min_depth - 1, 0, -1)
        ]
        return coalesce(*valid_depths, lit(0))

    def paths(self, signature: Column) -> Column:
        """Split a signature into one path per tree."""
        size = self.depths[0] * LABEL_DTYPE.itemsize
        return array(
            *(signature.substr(1 + tree * size, size) for tree in range(self.n_trees))
        )

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute each text's MinHash signature from its ``counts`` shingles, or zeros if none."""
        n_labels = self.n_trees * self.depths[0]
        factors = mix64(np.arange(n_labels, dtype=np.uint64)).astype(np.uint32) | 1
        values = shingles.astype(np.uint32) | 1
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, f, permuted), starts)
            for f in factors
        ]
        labels = np.zeros((len(counts), n_labels), LABEL_DTYPE)
        labels[counts > 0] = (np.stack(minhashes, axis=1) >> 1).astype(LABEL_DTYPE)
        return labels


def node_id(tree: Column, path: Column, depth: Column) -> Column:
    """Return the id of the trie node at ``depth`` along ``path``."""
    return xxhash64(tree, path.substr(lit(1), depth * LABEL_DTYPE.itemsize))


class SortedTries:
    """Prefix tries stored as one sorted array of leaves, where each node is a contiguous range.

    ``paths`` has shape (texts, trees, labels), and ``depths`` holds each text's prefix length.
    """

    def __init__(self, paths: np.ndarray, depths: np.ndarray):
        n_texts, n_trees, n_labels = paths.shape
        trees = np.tile(np.arange(n_trees, dtype=LABEL_DTYPE), n_texts)
        leaves = np.column_stack([trees, paths.reshape(-1, n_labels)])
        order = np.lexsort(leaves.T[::-1])
        leaves = leaves[order]
        lcp_lengths = (
            np.logical_and.accumulate(leaves[1:] == leaves[:-1], axis=1).sum(axis=1) - 1
        )

        self._places = np.empty((n_texts, n_trees), np.uint32)
        self._places.flat[order] = np.arange(len(order))
        self._firsts, self._sizes = np.empty_like(self._places), np.empty_like(
            self._places
        )
        for depth in np.unique(depths):
            bounds = np.concatenate(
                [[0], 1 + np.flatnonzero(lcp_lengths < depth), [len(leaves)]]
            )
            at_depth = depths == depth
            node = np.searchsorted(bounds, self._places[at_depth], "right") - 1
            self._firsts[at_depth], self._sizes[at_depth] = (
                bounds[node],
                np.diff(bounds)[node],
            )

    def finds(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of which candidates share each query's prefix in any tree."""
        matches = np.zeros((len(queries), len(candidates)), bool)
        for tree, positions in enumerate(self._places[candidates].T.copy()):
            rows = np.flatnonzero(self._sizes[queries, tree] > 1)
            start = self._firsts[queries[rows], tree]
            size = self._sizes[queries[rows], tree]
            # Unsigned subtraction wraps around, so positions before the range also fail this check.
            matches[rows] |= positions - start[:, None] < size[:, None]
        return matches
