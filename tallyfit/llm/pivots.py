"""Candidate generation for an edit-distance join whose edit limit grows with line length.

Probing every shift of every segment is cubic in the edit limit. This module instead uses fixed-size
segments (q-grams) at every offset, ranked by content alone (Deng, Li and Feng, 2014). Each line
emits postings for all its segments up to a rank cutoff, chosen so that the number of disjoint
segments exceeds its edit limit. Those disjoint segments are its pivots. For any two similar lines,
the one with the lower cutoff has an unedited pivot for which the other also has a posting, so there
are no false negatives under any ranking.

At least one such pivot has no more edits on either side than it has pivots on that side (Li, Deng,
Wang and Feng, 2011). A pivot therefore only needs to match postings with similar prefix and suffix
lengths. This position filter prunes most false positives, which grow quadratically with corpus size.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, least, lit, substring, when

from tallyfit.llm.arrays import (
    Batches,
    to_binary_array,
    split_batches_by_size,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    iter_slices_by_size,
)
from tallyfit.llm.edit_distance import EditLimit, to_code_points
from tallyfit.llm.words import mix64
from tallyfit.operators.joins import join_aggregates
from tallyfit.session import shuffle_partitions
from tallyfit.sources.scratch import materialize

BATCH_BYTES, HASHED_BYTES = 2**22, 2**19
SHARD_CHARACTERS = 2**22
PAIRS_AT_ONCE = 2**20

# Segments that repeat in a sample rank last. This saves comparisons without affecting correctness.
SAMPLE_LINES = 2**15
SAMPLE_LENGTH = 2**9
COMMON_BITS = 24
RANK_BITS = 6
RANK_CUTOFFS = (9, 11, 13, 16, 20, 30, 64, 76, 96, 128)

# Posting layout, from high to low bits: 24 bits of the segment hash, the prefix and suffix length
# classes, the scaled pivot ordinal (0 for non-pivots), and the low bits of the line id.
SIDE_BITS, TURN_BITS, ID_BITS = 10, 4, 15
AFTER_SHIFT = TURN_BITS + ID_BITS
KEY_SHIFT = SIDE_BITS + AFTER_SHIFT
N_TURNS = 2**TURN_BITS - 1

# Length classes start as single lengths and widen by under 1% each. The last is unbounded.
CLASS_STARTS = (128 * np.expm1(np.arange(2**SIDE_BITS) / 128)).astype(np.int64)
CLASS_ENDS = np.append(CLASS_STARTS[1:] - 1, 2**31)
_CLASSES = np.repeat(np.arange(2**SIDE_BITS), np.append(np.diff(CLASS_STARTS), 1))
CLASSES_PER_HOT_BUCKET = 32

MIN_VOTES = 2
MATCH_COLUMNS = ["bucket", "line_id", "votes"]


def find_candidate_buckets(
    lines: DataFrame, limit: EditLimit, max_partners: int
) -> DataFrame:
    """Assign lines to buckets so that similar lines share one in which either is ``indexed``.

    All ``lines`` must be at least ``limit.grows_at`` characters long. If a pivot matches more than
    ``max_partners`` postings, their lines are grouped in a hot bucket instead of being paired.
    """
    n_characters = lines.agg(F.sum("length")).first()[0] or 0
    n_shards = max(
        shuffle_partitions(lines.sparkSession), n_characters // SHARD_CHARACTERS
    )
    bitmap = _build_common_segment_bitmap(lines, _segment_size(limit))
    bitmap_broadcast = lines.sparkSession.sparkContext.broadcast(bitmap)

    def emit_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "line", BATCH_BYTES):
            boundaries = 1 + np.flatnonzero(
                np.diff(batch["line_id"].to_numpy() >> ID_BITS)
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield _build_postings(
                    batch[start:stop], limit, bitmap_broadcast.value, n_shards
                )

    def match_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_pivot_matches(
            pa.Table.from_batches(batches), limit, max_partners
        )

    matches = (
        lines.select("line_id", "line")
        .mapInArrow(emit_postings, "shard bigint, base_id bigint, postings binary")
        .groupBy("shard")
        .applyInArrow(match_shard, "bucket bigint, line_id bigint, votes bigint")
        .groupBy("bucket", "line_id")
        .agg(F.sum("votes").alias("votes"))
        .filter(f"bucket < 0 OR votes >= {MIN_VOTES}")
    )
    return _consolidate_buckets(materialize(matches, "matches"))


def _consolidate_buckets(matches: DataFrame) -> DataFrame:
    """Index each line once, under the lowest id in its pivot matches, and route candidates there.

    Near-duplicates usually map to the same bucket, so their text is shuffled once or twice rather
    than once per pair.
    """
    bucket = col("bucket")
    line_id = col("line_id")
    is_pair = col("bucket") >= 0
    pivot_matches = matches.filter("votes > 0").select(
        "bucket",
        when(is_pair, bucket).otherwise(line_id).alias("line_id"),
        when(is_pair, least(bucket, line_id)).otherwise(-1 - bucket).alias("home"),
    )
    indexed_lines = pivot_matches.groupBy("line_id").agg(
        F.min("home").alias("home"), collect_set("bucket").alias("buckets")
    )
    indexed_lines = materialize(indexed_lines, "hosts")
    bucket_mapping = indexed_lines.select(
        "home", explode("buckets").alias("bucket")
    ).distinct()
    probe_lines = join_aggregates(matches, bucket_mapping, "bucket").select(
        "home", "line_id", lit(False)
    )
    members = indexed_lines.select("home", "line_id", lit(True)).union(probe_lines)
    members = members.toDF("bucket", "line_id", "indexed").groupBy("bucket", "line_id")
    return members.agg(F.max("indexed").alias("indexed"))


def _segment_size(limit: EditLimit) -> int:
    """Return a segment size that gives every line enough disjoint segments for its pivots."""
    max_edits = limit.max_edits
    return (2 * max_edits + 1) * limit.per_length // (2 * max_edits * (max_edits + 2))


def _n_extra_pivots(lengths: np.ndarray, limit: EditLimit) -> np.ndarray:
    """Return the pivot count beyond the limit. A second, if it fits, prunes false positives."""
    return np.where(lengths >= 4 * limit.per_length, MIN_VOTES, 1)


def _length_class(n_characters: np.ndarray) -> np.ndarray:
    return _CLASSES.take(n_characters, mode="clip")


def _length_class_bounds(
    classes: np.ndarray, n_pivots: np.ndarray, segment_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max length class of a prefix or suffix, given one edit per pivot in it."""
    min_lengths = CLASS_STARTS[classes]
    max_lengths = CLASS_ENDS[classes]
    return (
        _length_class(min_lengths - np.minimum(n_pivots, min_lengths // segment_size)),
        _length_class(max_lengths + np.minimum(n_pivots, max_lengths // segment_size)),
    )


def _hash_segments(lines: pa.Array, segment_size: int) -> tuple[np.ndarray, ...]:
    """Return two segment hashes per position, line offsets, and positions where no segment fits.

    The second hash covers only the start of the segment and resolves collisions in the first.
    """
    hashes, offsets = to_code_points(lines.to_pylist())
    head_hashes, hashed_length = hashes, 1
    multipliers = mix64(np.arange(segment_size, dtype=np.uint64)).astype(np.uint32) | 1
    while hashed_length < segment_size:
        step = min(hashed_length, segment_size - hashed_length)
        head_hashes = hashes
        hashes = hashes * multipliers[hashed_length]
        hashes[:-step] += head_hashes[step:]
        hashed_length += step
    return (
        hashes * multipliers[0],
        head_hashes,
        offsets,
        (offsets[1:, None] - np.arange(1, segment_size)).ravel(),
    )


def _build_common_segment_bitmap(lines: DataFrame, segment_size: int) -> np.ndarray:
    """Build a bitmap of the segments that repeat in a sample, indexed by their high hash bits."""

    def mark_common_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        hash_chunks = [np.empty(0, np.uint32)]
        for batch in split_batches_by_size(batches, "line", HASHED_BYTES):
            hashes, _, _, invalid_starts = _hash_segments(batch["line"], segment_size)
            hash_chunks.append(np.delete(hashes, invalid_starts))
        sorted_hashes = np.sort(np.concatenate(hash_chunks))
        is_common = np.zeros(2**COMMON_BITS, bool)
        is_common[
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
            >> (32 - COMMON_BITS)
        ] = True
        yield pa.record_batch(
            {"bitmap": [np.packbits(is_common, bitorder="little").tobytes()]}
        )

    truncated_lines = lines.select(
        substring("line", 1, max(segment_size, SAMPLE_LENGTH)).alias("line")
    )
    sample = truncated_lines.coalesce(1).limit(SAMPLE_LINES)
    bitmap = np.zeros(2**COMMON_BITS // 8, np.uint8)
    for row in sample.mapInArrow(mark_common_segments, "bitmap binary").collect():
        bitmap |= np.frombuffer(row.bitmap, np.uint8)
    return bitmap


def _select_pivots(
    ranks: np.ndarray, offsets: np.ndarray, n_pivots: np.ndarray, segment_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of the segments to index and a mask marking the pivots."""
    lengths = np.diff(offsets)
    is_pivot = np.zeros(len(ranks), bool)
    # Skip cutoffs that would leave a line with too few segments even if none were common.
    cutoffs = np.array(RANK_CUTOFFS, np.uint8)
    pending = np.arange(len(lengths))
    cutoff_indices = np.searchsorted(
        cutoffs, 2**RANK_BITS / (lengths / n_pivots - segment_size + 1)
    )
    # Greedily zeroing the rest of each eligible segment, left to right, maximizes disjoint ones.
    segment_regex = re.compile(b"\1" + b"." * (segment_size - 1), re.DOTALL)
    start_marker = b"\1" + bytes(segment_size - 1)
    pending_ranks = ranks
    while len(pending):
        is_eligible = pending_ranks < np.repeat(
            cutoffs[cutoff_indices[pending]], lengths[pending]
        )
        disjoint_starts = np.frombuffer(
            segment_regex.sub(start_marker, is_eligible.tobytes()), bool
        ).nonzero()[0]
        pending_offsets = lengths_to_offsets(lengths[pending])
        disjoint_offsets = np.searchsorted(disjoint_starts, pending_offsets)
        needs_retry = np.diff(disjoint_offsets) < n_pivots[pending]
        done = np.flatnonzero(~needs_retry)
        n_required = n_pivots[pending[done]]
        shifts = offsets[pending[done]] - pending_offsets[done]
        is_pivot[
            disjoint_starts[concat_ranges(disjoint_offsets[done], n_required)]
            + np.repeat(shifts, n_required)
        ] = True
        pending_ranks = pending_ranks[np.repeat(needs_retry, lengths[pending])]
        pending = pending[needs_retry]
        cutoff_indices[pending] += 1
    segment_starts = np.flatnonzero(ranks < np.repeat(cutoffs[cutoff_indices], lengths))
    return segment_starts, is_pivot[segment_starts]


def _packed(
    batch: pa.RecordBatch, limit: EditLimit, common_bitmap: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-packed postings for a batch of lines and the shard id of each posting."""
    segment_size = _segment_size(limit)
    hashes, head_hashes, offsets, invalid_starts = _hash_segments(
        batch["line"], segment_size
    )
    slots = hashes >> (32 - COMMON_BITS)
    low_bits = slots.astype(np.uint8)
    slots >>= 3
    ranks = (low_bits & (2**RANK_BITS - 1)) | (
        common_bitmap.take(slots) >> (low_bits & 7) & 1
    ) << RANK_BITS
    ranks[invalid_starts] = RANK_CUTOFFS[-1]

    lengths = np.diff(offsets)
    n_pivots = limit.of_each(lengths) + _n_extra_pivots(lengths, limit)
    segment_starts, is_pivot = _select_pivots(ranks, offsets, n_pivots, segment_size)
    n_postings = np.diff(np.searchsorted(segment_starts, offsets))
    keys = (
        mix64(
            hashes[segment_starts].astype(np.uint64) << 32 | head_hashes[segment_starts]
        )
        >> 8
    ).view(np.int64)
    packed = np.repeat(batch["line_id"].to_numpy() % 2**ID_BITS, n_postings)
    packed |= (keys & (2**24 - 1)) << (KEY_SHIFT + SIDE_BITS)
    packed |= (
        _length_class(segment_starts - np.repeat(offsets[:-1], n_postings)) << KEY_SHIFT
    )
    packed |= (
        _length_class(
            np.repeat(offsets[1:] - segment_size, n_postings) - segment_starts
        )
        << AFTER_SHIFT
    )
    ordinals = 1 + concat_ranges(0, n_pivots) * N_TURNS // np.repeat(n_pivots, n_pivots)
    packed[np.flatnonzero(is_pivot)] |= ordinals << ID_BITS
    return packed, ((keys >> 24) * n_shards >> 32).astype(np.min_scalar_type(n_shards))


def _build_postings(
    batch: pa.RecordBatch, limit: EditLimit, common_bitmap: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one row of packed postings per shard. Line ids must differ only in their low bits."""
    chunks = split_batches_by_size([batch], "line", HASHED_BYTES)
    packed_chunks = [_packed(chunk, limit, common_bitmap, n_shards) for chunk in chunks]
    packed, shard_ids = map(np.concatenate, zip(*packed_chunks, strict=True))
    packed = packed[np.argsort(shard_ids, kind="stable")].astype("<i8", copy=False)
    shard_sizes = np.bincount(shard_ids)
    nonempty_shards = np.flatnonzero(shard_sizes)
    base_ids = np.full(
        len(nonempty_shards), batch["line_id"][0].as_py() >> ID_BITS << ID_BITS
    )
    postings = to_binary_array(packed, lengths_to_offsets(shard_sizes[nonempty_shards]))
    return pa.record_batch(
        {"shard": nonempty_shards, "base_id": base_ids, "postings": postings}
    )


def _filter_candidate_postings(
    shard: pa.Table, segment_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return postings that may have a match, sorted by segment and position, and their line ids."""
    data, offsets = get_bytes_and_offsets(shard["postings"].combine_chunks())
    packed = data.view("<i8")
    classes = np.arange(2**SIDE_BITS)
    sorted_keys = np.sort(packed >> KEY_SHIFT << KEY_SHIFT | np.arange(len(packed)))
    max_gap = np.abs(
        _length_class_bounds(classes, CLASS_ENDS, segment_size) - classes
    ).max()
    is_near_next = np.diff(sorted_keys >> KEY_SHIFT) <= max_gap
    indices = sorted_keys[
        np.append(is_near_next, False) | np.append(False, is_near_next)
    ] & (2**KEY_SHIFT - 1)
    base_ids = np.repeat(
        shard["base_id"].to_numpy(), np.diff(offsets) // packed.itemsize
    )
    packed = packed[indices]
    return packed, base_ids[indices] + packed % 2**ID_BITS


def _iter_window_postings(
    windows: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the window and posting indices of each window's matching postings, in bounded chunks.

    Each column of ``windows`` holds a start index, a posting count, and inclusive value bounds.
    """
    starts, sizes, min_values, max_values = windows
    for chunk in iter_slices_by_size(sizes, PAIRS_AT_ONCE):
        window_indices = np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])
        posting_indices = concat_ranges(starts[chunk], sizes[chunk])
        posting_values = values[posting_indices]
        in_range = (posting_values >= min_values[window_indices]) & (
            posting_values <= max_values[window_indices]
        )
        yield window_indices[in_range], posting_indices[in_range]


def _exceeds_partner_limit(
    windows: np.ndarray, values: np.ndarray, max_partners: int
) -> np.ndarray:
    """Flag windows that match more than ``max_partners`` postings or are too large to scan."""
    sizes = windows[1]
    scan_limits = (2 * max_partners, 32 * max_partners)
    is_hot = sizes > scan_limits[-1]
    for scan_limit in scan_limits:
        undecided = np.flatnonzero(~is_hot & (sizes > max_partners))
        truncated_windows = windows[:, undecided]
        truncated_windows[1] = np.minimum(truncated_windows[1], scan_limit)
        for window_indices, _ in _iter_window_postings(truncated_windows, values):
            is_hot[
                undecided[np.flatnonzero(np.bincount(window_indices) > max_partners)]
            ] = True
    return is_hot


def _find_pivot_matches(
    shard: pa.Table, limit: EditLimit, max_partners: int
) -> Iterator[pa.RecordBatch]:
    """Match a shard's pivots against its postings and yield batches with ``MATCH_COLUMNS``.

    A candidate pair uses the pivot's line id as its ``bucket``. A hot bucket covers one segment and
    length band, and lists the lines with a posting for that segment. Only lines that have it as a
    pivot get ``votes``. Its ``bucket`` is negative: -1 minus the lowest id among those pivot lines.
    """
    segment_size = _segment_size(limit)
    packed, line_ids = _filter_candidate_postings(shard, segment_size)
    keys = packed >> KEY_SHIFT
    ordinals = packed >> ID_BITS & N_TURNS
    prefix_classes = keys & (2**SIDE_BITS - 1)
    suffix_classes = packed >> AFTER_SHIFT & (2**SIDE_BITS - 1)
    context_lengths = CLASS_STARTS[prefix_classes] + CLASS_STARTS[suffix_classes]

    pivots = np.flatnonzero(ordinals)
    max_lengths = (
        CLASS_ENDS[prefix_classes[pivots]]
        + segment_size
        + CLASS_ENDS[suffix_classes[pivots]]
    )
    n_pivots = limit.of_each(max_lengths) + _n_extra_pivots(max_lengths, limit)
    pivot_ordinals = ordinals[pivots]
    prefix_bounds = _length_class_bounds(
        prefix_classes[pivots], (pivot_ordinals * n_pivots - 1) // N_TURNS, segment_size
    )
    suffix_bounds = _length_class_bounds(
        suffix_classes[pivots],
        (N_TURNS + 1 - pivot_ordinals) * n_pivots // N_TURNS - 1,
        segment_size,
    )
    segment_keys = keys[pivots] - prefix_classes[pivots]
    starts = np.searchsorted(keys, segment_keys + prefix_bounds[0])
    stops = np.searchsorted(keys, segment_keys + prefix_bounds[1], "right")
    windows = np.stack([starts, stops - starts, *suffix_bounds])
    is_hot = _exceeds_partner_limit(windows, suffix_classes, max_partners)

    windows[1, is_hot] = 0
    pivot_line_ids = line_ids[pivots]
    votes = MIN_VOTES // _n_extra_pivots(context_lengths[pivots] + segment_size, limit)
    for pivot_indices, posting_indices in _iter_window_postings(
        windows, suffix_classes
    ):
        is_other_line = pivot_line_ids[pivot_indices] != line_ids[posting_indices]
        yield from _sum_votes(
            pivot_line_ids[pivot_indices[is_other_line]],
            line_ids[posting_indices[is_other_line]],
            votes[pivot_indices[is_other_line]],
        )

    band_keys = (
        segment_keys + _length_class(context_lengths[pivots]) // CLASSES_PER_HOT_BUCKET
    )
    hot_pivots = np.flatnonzero(is_hot)[np.argsort(band_keys[is_hot])]
    _, band_starts, band_sizes = np.unique(
        band_keys[hot_pivots], return_index=True, return_counts=True
    )
    min_context, max_context = (
        CLASS_STARTS[a] + CLASS_STARTS[b]
        for a, b in zip(prefix_bounds, suffix_bounds, strict=True)
    )
    min_line_ids, starts, min_context = (
        np.minimum.reduceat(x[hot_pivots], band_starts)
        for x in (pivot_line_ids, starts, min_context)
    )
    stops, max_context = (
        np.maximum.reduceat(x[hot_pivots], band_starts) for x in (stops, max_context)
    )
    yield from _sum_votes(
        -1 - np.repeat(min_line_ids, band_sizes),
        pivot_line_ids[hot_pivots],
        np.ones_like(hot_pivots),
    )
    for bucket_indices, posting_indices in _iter_window_postings(
        np.stack([starts, stops - starts, min_context, max_context]), context_lengths
    ):
        yield from _sum_votes(
            -1 - min_line_ids[bucket_indices],
            line_ids[posting_indices],
            np.zeros_like(posting_indices),
        )


def _sum_votes(*columns: np.ndarray) -> list[pa.RecordBatch]:
    groups = pa.table(list(columns), MATCH_COLUMNS).group_by(
        ["bucket", "line_id"], use_threads=False
    )
    sums = groups.aggregate([("votes", "sum")]).rename_columns({"votes_sum": "votes"})
    return sums.select(MATCH_COLUMNS).to_batches()
