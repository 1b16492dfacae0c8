"""Batched candidate verification for the tiles of an edit distance join.

Input rows have ``bucket``, ``tile``, ``line_id``, ``line`` and an ``indexed`` flag. They must be
grouped by tile and sorted in corpus order within each tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyfit.llm.arrays import (
    Batches,
    split_batches_by_size,
    lengths_to_offsets,
    iter_slices_by_size,
)
from tallyfit.llm.edit_distance import Aligner, CountFilter, EditLimit

BATCH_BYTES = 2**21
PAIRS_AT_ONCE = 2**17


def verify_tiles(batches: Batches, limit: EditLimit) -> Iterator[pa.RecordBatch]:
    """Yield the ``line_id`` of each near duplicate of an earlier line in the same tile.

    Ids may repeat. Two lines are compared only if at least one of them is ``indexed``.
    """
    for tiles in _iter_complete_tiles(batches):
        yield pa.record_batch({"line_id": _find_near_duplicates(tiles, limit)})


def _tile_starts(tiles: pa.Table) -> np.ndarray:
    """Return, for each row, the index of the first row in its tile."""
    bucket = tiles["bucket"].to_numpy()
    tile = tiles["tile"].to_numpy()
    is_tile_start = np.append(
        True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])
    )
    return np.maximum.accumulate(is_tile_start * np.arange(len(tiles)))


def _iter_complete_tiles(batches: Batches) -> Iterator[pa.Table]:
    buffered = []
    for batch in split_batches_by_size(batches, "line", BATCH_BYTES // 2):
        buffered.append(batch)
        tiles = pa.Table.from_batches(buffered)
        if tiles.nbytes >= BATCH_BYTES and (
            last_tile_start := int(_tile_starts(tiles)[-1])
        ):
            yield tiles[:last_tile_start]
            buffered = tiles[last_tile_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_search_ranges(
    is_indexed: np.ndarray, tile_starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return query rows and the start and stop of each range of earlier rows to compare against.

    Rows are renumbered with ``indexed`` rows first, so each row needs at most two ranges.
    """
    indexed_pos = lengths_to_offsets(is_indexed)[:-1]
    unindexed_pos = is_indexed.sum() + lengths_to_offsets(~is_indexed)[:-1]
    return (
        np.append(
            np.where(is_indexed, indexed_pos, unindexed_pos), indexed_pos[is_indexed]
        ),
        np.append(indexed_pos[tile_starts], unindexed_pos[tile_starts[is_indexed]]),
        np.append(indexed_pos, unindexed_pos[is_indexed]),
    )


def _find_near_duplicates(tiles: pa.Table, limit: EditLimit) -> np.ndarray:
    """Search earlier lines in growing windows, best candidate first, until a line has a match."""
    is_indexed = tiles["indexed"].to_numpy()
    queries, starts, stops = _build_search_ranges(is_indexed, _tile_starts(tiles))
    tiles = tiles.take(np.argsort(~is_indexed, kind="stable"))
    line_ids, row_to_line = np.unique(tiles["line_id"].to_numpy(), return_inverse=True)
    texts = tiles["line"].to_pylist()
    count_filter = CountFilter(texts)
    aligner = Aligner(texts)
    limits = limit.of_each(aligner.lengths)
    is_duplicate = np.zeros(len(line_ids), bool)

    def mark_duplicates(later: np.ndarray, earlier: np.ndarray) -> None:
        to_check = ~is_duplicate[row_to_line[later]] & (
            row_to_line[later] != row_to_line[earlier]
        )
        later = later[to_check]
        earlier = earlier[to_check]
        is_match = aligner.within(
            later, earlier, np.minimum(limits[later], limits[earlier])
        )
        is_duplicate[row_to_line[later[is_match]]] = True

    window_size = 32
    while (is_active := (starts < stops) & ~is_duplicate[row_to_line[queries]]).any():
        queries = queries[is_active]
        starts = starts[is_active]
        stops = stops[is_active]
        sizes = np.minimum(stops - starts, window_size)
        for batch in iter_slices_by_size(sizes, PAIRS_AT_ONCE):
            rows = queries[batch]
            later, earlier = count_filter.candidates(
                rows, starts[batch], sizes[batch], limits[rows]
            )
            is_top_candidate = np.diff(later, prepend=-1) != 0
            mark_duplicates(later[is_top_candidate], earlier[is_top_candidate])
            mark_duplicates(later[~is_top_candidate], earlier[~is_top_candidate])
        starts = starts + sizes
        window_size = min(8 * window_size, PAIRS_AT_ONCE)
    return line_ids[is_duplicate]
