"""Exact pairwise set intersection sizes and connected components for bounded-size inputs."""

from collections.abc import Sequence

import numpy as np

from tallyfit.llm.arrays import concat_ranges, iter_slices_by_size

PAIRS_PER_BATCH = 2**20
COLUMNS_PER_BATCH = 512

# Counting one pair via the inverted index costs about as much as this many matrix product cells.
CELLS_PER_PAIR = 256


def count_overlaps(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each set in ``right``.

    Elements shared by many sets, as in a cluster of near duplicates, are counted with a matrix
    product. The rest are counted pair by pair from their posting lists.
    """
    left_values, left_starts, left_sizes, left_set_ids = _build_postings(left)
    right_values, right_starts, right_sizes, right_set_ids = _build_postings(right)
    right_pos = np.minimum(
        np.searchsorted(right_values, left_values), len(right_values) - 1
    )
    shared = right_values[right_pos] == left_values
    left_starts = left_starts[shared]
    left_sizes = left_sizes[shared]
    right_starts = right_starts[right_pos[shared]]
    right_sizes = right_sizes[right_pos[shared]]

    counts = np.zeros((len(left), len(right)), np.int32)
    n_pairs = left_sizes * right_sizes
    is_common = n_pairs * CELLS_PER_PAIR > counts.size
    common = np.flatnonzero(is_common)
    rare = np.flatnonzero(~is_common)
    for start in range(0, len(common), COLUMNS_PER_BATCH):
        batch = common[start : start + COLUMNS_PER_BATCH]
        a = _build_incidence_matrix(
            len(left), left_set_ids, left_starts[batch], left_sizes[batch]
        )
        b = _build_incidence_matrix(
            len(right), right_set_ids, right_starts[batch], right_sizes[batch]
        )
        counts += (a @ b.T).astype(np.int32)
    for batch_slice in iter_slices_by_size(n_pairs[rare], PAIRS_PER_BATCH):
        batch = rare[batch_slice]
        rows = left_set_ids[concat_ranges(left_starts[batch], left_sizes[batch])]
        element = np.repeat(batch, left_sizes[batch])
        columns = right_set_ids[
            concat_ranges(right_starts[element], right_sizes[element])
        ]
        cells = (
            np.repeat(rows.astype(np.intp) * len(right), right_sizes[element]) + columns
        )
        np.add.at(counts.reshape(-1), cells, np.int32(1))
    return counts


def _build_postings(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Build an inverted index: distinct elements, posting list starts and sizes, and set ids."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[
        order
    ]
    values = values[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[starts], starts, np.diff(starts, append=len(values)), set_ids


def _build_incidence_matrix(
    n_sets: int, set_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((n_sets, len(starts)), np.float32)
    matrix[
        set_ids[concat_ranges(starts, sizes)], np.repeat(np.arange(len(starts)), sizes)
    ] = 1
    return matrix


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with its component's lowest index."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
