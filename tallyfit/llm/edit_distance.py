"""Bounded edit distance checks and candidate filters for string pairs."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyfit.llm.arrays import lengths_to_offsets, concat_ranges, iter_slices_by_size

ANCHOR_LENGTH = 10
DIAGONALS_AT_ONCE = 2**16
POINTS_AT_ONCE = 2**20
MAX_STRIDE = 512

# Up to FEW_PAIRS pairs are faster to align individually than as a batch. Likewise, ranges that
# average more than LONG_RUN strings are faster to filter one range at a time.
FEW_PAIRS, LONG_RUN = 4, 512


@dataclass(frozen=True)
class EditLimit:
    """A limit of ``max_edits`` per ``per_length`` characters, rounded, and at least ``max_edits``."""

    max_edits: int
    per_length: int

    def of(self, length: int) -> int:
        """Return the edit limit for a pair whose shorter string has the given length."""
        scaled_limit = (2 * length * self.max_edits + self.per_length) // (
            2 * self.per_length
        )
        return max(self.max_edits, scaled_limit)

    def of_each(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edit limit for each length. Vectorized version of :meth:`of`."""
        scaled_limits = (2 * lengths * self.max_edits + self.per_length) // (
            2 * self.per_length
        )
        return np.maximum(self.max_edits, scaled_limits)

    @property
    def grows_at(self) -> int:
        """The smallest length whose limit exceeds ``max_edits``. Requires non-zero ``max_edits``."""
        return -(-(2 * self.max_edits + 1) * self.per_length // (2 * self.max_edits))

    def allows(self, a: str, b: str) -> bool:
        """Return whether the edit distance between two strings is within their limit."""
        return within_edits(a, b, self.of(min(len(a), len(b))))


def to_code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and each string's offset."""
    points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(np.array([len(string) for string in strings]))


def within_edits(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance, in code points, is at most ``limit``.

    Only the ``2 * limit + 1`` diagonals around the main one are computed, a column at a time, as
    bit vectors of the deltas between adjacent cells (Hyyrö, 2003).
    """
    distance = abs(len(a) - len(b))
    if distance > limit:
        return False
    a, b = _strip_common_affixes(a, b)
    if _distance_upper_bound(a, b, limit) <= limit:
        return True
    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    target_diagonal = 1 << (limit + len(a) - len(b))
    vert_neg = (1 << limit) - 1
    vert_pos = band_mask ^ vert_neg
    # For each character, the column where it last entered the band and its row bitmask at that time.
    char_masks: dict[str, tuple[int, int]] = {}
    last_row_bit = 1 << 2 * limit
    default_entry = (-limit, 0)
    for column in range(-limit, len(b)):
        if column + limit < len(a):
            next_char = a[column + limit]
            last_column, row_mask = char_masks.get(next_char, default_entry)
            char_masks[next_char] = (
                column,
                row_mask >> (column - last_column) | last_row_bit,
            )
        if column < 0:
            continue
        last_column, row_mask = char_masks.get(b[column], default_entry)
        matches = row_mask >> (column - last_column)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & target_diagonal:
            distance += 1
            if distance > limit:
                return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~((diag_zero >> 1) | horiz_pos)) & band_mask
        vert_neg = (diag_zero >> 1) & horiz_pos
    return True


def _distance_upper_bound(a: str, b: str, limit: int) -> int:
    """Return a cheap upper bound on the edit distance.

    Recursively split both strings at a shared substring and count unmatched parts as replaced.
    """
    if min(len(a), len(b)) >= 2 * ANCHOR_LENGTH:
        for a_split in (len(a) // 2, len(a) // 4):
            anchor = a[a_split : a_split + ANCHOR_LENGTH]
            b_split = b.find(
                anchor, max(a_split - limit, 0), a_split + limit + ANCHOR_LENGTH
            )
            if b_split >= 0:
                halves = (a[:a_split], b[:b_split]), (a[a_split:], b[b_split:])
                return sum(
                    _distance_upper_bound(*_strip_common_affixes(*half), limit)
                    for half in halves
                )
    return max(len(a), len(b))


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    min_len = min(len(a), len(b))
    prefix_len = bisect_left(range(1, min_len + 1), True, key=lambda n: a[:n] != b[:n])
    suffix_len = bisect_left(
        range(1, min_len - prefix_len + 1), True, key=lambda n: a[-n:] != b[-n:]
    )
    return a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]


class Aligner:
    """Vectorized :func:`within_edits` for pairs drawn from a fixed list of strings.

    Tracks the furthest-reaching point on each diagonal of the band (Ukkonen, 1985). This takes one
    iteration per edit rather than per character, and each iteration processes all pairs at once.
    """

    def __init__(self, strings: Sequence[str]):
        self._strings = strings
        self._points, offsets = to_code_points([*strings, " " * MAX_STRIDE])
        self._strides = sliding_window_view(self._points, MAX_STRIDE)
        self._starts = offsets[:-2]
        self.lengths = np.diff(offsets[:-1])

    def within(self, a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return whether each string pair, indexed by ``a`` and ``b``, is within its edit limit."""
        is_match = np.zeros(len(a), bool)
        candidates = np.flatnonzero(np.abs(self.lengths[a] - self.lengths[b]) <= limits)
        candidates = candidates[np.argsort(limits[candidates])]
        for batch_slice in iter_slices_by_size(
            2 * limits[candidates] + 1, DIAGONALS_AT_ONCE
        ):
            batch = candidates[batch_slice]
            is_match[batch] = self._align(a[batch], b[batch], limits[batch])
        return is_match

    def _align(self, a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
        is_match, pairs = np.zeros(len(a), bool), np.arange(len(a))
        target_diagonals = self.lengths[b] - self.lengths[a]
        # One row per diagonal, starting at ``min_diagonal``: the aligned prefix length of ``a``.
        furthest = np.zeros((1, len(a)), np.int64)
        min_diagonal = 0
        n_edits = 0
        while len(pairs) > FEW_PAIRS:
            if n_edits:
                padded = np.full((len(furthest) + 4, len(pairs)), -1)
                padded[2:-2] = furthest
                furthest = np.maximum(
                    padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1
                )
                # Prune diagonals that cannot reach the target diagonal with the remaining edits.
                low = max(min_diagonal - 1, (target_diagonals - limits).min() + n_edits)
                high = (target_diagonals + limits).max() - n_edits
                furthest = furthest[low - min_diagonal + 1 : high - min_diagonal + 2]
                min_diagonal = low
            diagonals = np.arange(min_diagonal, min_diagonal + len(furthest))[:, None]
            furthest = self._slid(a, b, diagonals, furthest)
            is_aligned = (
                (diagonals == target_diagonals) & (furthest == self.lengths[a])
            ).any(axis=0)
            is_match[pairs[is_aligned]] = True
            active = np.flatnonzero(~is_aligned & (limits > n_edits))
            pairs, a, b, limits, target_diagonals = (
                arr[active] for arr in (pairs, a, b, limits, target_diagonals)
            )
            furthest = furthest.take(active, axis=1)
            n_edits = n_edits + 1
        for pair, a_index, b_index, limit in zip(
            pairs, a, b, limits.tolist(), strict=True
        ):
            is_match[pair] = within_edits(
                self._strings[a_index], self._strings[b_index], limit
            )
        return is_match

    def _slid(
        self, a: np.ndarray, b: np.ndarray, diagonals: np.ndarray, furthest: np.ndarray
    ) -> np.ndarray:
        """Extend each diagonal up to the next mismatch or the end of either string."""
        ends = np.minimum(self.lengths[a], self.lengths[b] - diagonals)
        a_offsets = (furthest + self._starts[a]).ravel()
        b_offsets = (furthest + diagonals + self._starts[b]).ravel()
        remaining = (ends - furthest).ravel()
        match_lengths = np.zeros(furthest.size, np.int64)
        is_equal = self._points.take(a_offsets, mode="clip") == self._points.take(
            b_offsets, mode="clip"
        )
        active = np.flatnonzero(is_equal & (remaining > 0))
        stride = 1
        while len(active):
            stride = max(8, min(8 * stride, MAX_STRIDE, POINTS_AT_ONCE // len(active)))
            windows = self._strides[:, :stride]
            consumed = match_lengths[active]
            mismatches = (
                windows[a_offsets[active] + consumed]
                != windows[b_offsets[active] + consumed]
            )
            mismatches[:, -1] = True
            n_equal = mismatches.argmax(axis=1)
            match_lengths[active] = consumed = consumed + n_equal
            active = active[(n_equal == stride - 1) & (consumed < remaining[active])]
        return np.minimum(furthest + match_lengths.reshape(furthest.shape), ends)


def _bigram_hashes(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prev_points = np.roll(points, 1)
    prev_points[starts] = 0
    return (prev_points * 257 + points) * np.uint32(0x9E3779B1)


class ParityFilter:
    """A prefilter that rejects most dissimilar pairs of non-empty strings, with no false negatives.

    Characters and bigrams are hashed into buckets, and each string stores one parity bit per bucket
    that is set if its count is odd. One edit flips at most two character bits and four bigram
    bits.
    """

    def __init__(self, strings: Sequence[str]):
        points, offsets = to_code_points(strings)
        starts = offsets[:-1]
        bigram_buckets = _bigram_hashes(points, starts) >> 26
        self._singles = np.bitwise_xor.reduceat(np.uint64(1) << (points % 61), starts)
        self._pairs = np.bitwise_xor.reduceat(np.uint64(1) << bigram_buckets, starts)

    def earlier_candidates(self, index: int, limit: int) -> list[int]:
        """Return the indices of earlier strings that may be within ``limit`` edits of ``index``."""
        return self.may_be_close(slice(index), index, limit).nonzero()[0].tolist()

    def may_be_close(
        self,
        candidates: slice | np.ndarray,
        index: int | np.ndarray,
        limit: int | np.ndarray,
    ) -> np.ndarray:
        """Return whether each candidate may be within ``limit`` edits of the string at ``index``."""
        bigram_mask = (
            np.bitwise_count(self._pairs[candidates] ^ self._pairs[index]) <= 4 * limit
        )
        return bigram_mask & (
            np.bitwise_count(self._singles[candidates] ^ self._singles[index])
            <= 2 * limit
        )


class CountFilter:
    """A :class:`ParityFilter` followed by full bucket counts, which stay selective at large limits.

    Counts are stored in one byte and may overflow, which can only underestimate their differences.
    """

    def __init__(self, strings: Sequence[str]):
        points, offsets = to_code_points(strings)
        self._parities = ParityFilter(strings)
        self._lengths = np.diff(offsets)
        self._singles = self._counts(points % 61, 61)
        self._pairs = self._counts(_bigram_hashes(points, offsets[:-1]) >> 25, 128)

    def _counts(self, buckets: np.ndarray, n_buckets: int) -> np.ndarray:
        counts = np.zeros(len(self._lengths) * n_buckets, np.int8)
        row_offsets = np.repeat(np.arange(0, len(counts), n_buckets), self._lengths)
        np.add.at(counts, row_offsets + buckets, np.int8(1))
        return counts.reshape(-1, n_buckets)

    def earlier_candidates(self, index: int, limit: int) -> list[int]:
        """Return the indices of candidate matches before ``index``, most likely first."""
        return self.candidates(*np.array([[index], [0], [index], [limit]]))[1].tolist()

    def candidates(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        limits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query index with the candidate matches in its range, most likely first."""
        may_be_close = self._parities.may_be_close
        offsets = lengths_to_offsets(sizes)
        if offsets[-1] > LONG_RUN * len(sizes):
            ranges = map(slice, starts.tolist(), (starts + sizes).tolist())
            is_candidate = np.concatenate(
                list(map(may_be_close, ranges, queries.tolist(), limits.tolist()))
            )
        else:
            is_candidate = may_be_close(
                concat_ranges(starts, sizes),
                queries.repeat(sizes),
                limits.repeat(sizes),
            )
        positions = np.flatnonzero(is_candidate)
        n_candidates = np.diff(np.searchsorted(positions, offsets))
        a = queries.repeat(n_candidates)
        b = positions + (starts - offsets[:-1]).repeat(n_candidates)
        limits = limits.repeat(n_candidates)

        selected = np.flatnonzero(np.abs(self._lengths[a] - self._lengths[b]) <= limits)
        for counts, max_diff_per_edit in ((self._singles, 2), (self._pairs, 4)):
            a = a[selected]
            b = b[selected]
            limits = limits[selected]
            count_diffs = np.abs(counts.take(a, axis=0) - counts.take(b, axis=0))
            count_diffs = count_diffs.view(np.uint8).sum(axis=1, dtype=np.uint16)
            selected = np.flatnonzero(count_diffs <= max_diff_per_edit * limits)
        selected = selected[np.argsort(a[selected] << 16 | count_diffs[selected])]
        return a[selected], b[selected]
