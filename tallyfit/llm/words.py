"""Vectorized hashing of the words and word shingles in a batch of texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)

# In lower-cased text, a word is a run of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_IS_WORD_BYTE = bytes(bool(re.match(WORD_PATTERN, chr(byte))) for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray, seed: int = 1) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(_GOLDEN * seed % 2**64)
    values ^= values >> 30
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


class Words:
    """Texts tokenized into lower-cased words, in order. ``counts`` is the word count per text."""

    def __init__(self, texts: pa.Array):
        space = pa.scalar(" ", texts.type)
        delimited = pc.binary_join_element_wise(pc.utf8_lower(texts), space, space)
        data, text_offsets = get_bytes_and_offsets(delimited)
        padded = b" " + data.tobytes() + bytes(8)
        in_word = np.frombuffer(padded.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - self._starts
        self._eight_bytes_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        self.offsets = np.searchsorted(self._starts, text_offsets + 1)
        self.counts = np.diff(self.offsets)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return each word's first ``n_bytes`` bytes (at most eight), packed into an integer."""
        return self._read(self._starts, np.minimum(self._lengths, n_bytes))

    def suffixes(self, n_bytes: int) -> np.ndarray:
        """Return each word's last ``n_bytes`` bytes (at most eight), packed into an integer."""
        lengths = np.minimum(self._lengths, n_bytes)
        return self._read(self._starts + self._lengths - lengths, lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word: the sum of the hashes of its eight-byte chunks."""
        hashes = mix64(self._read(self._starts, self._lengths))
        long_words = np.flatnonzero(self._lengths > 8)
        n_extra = (self._lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra)
        offsets = 8 * concat_ranges(1, n_extra)
        chunks = self._read(
            self._starts[word_idx] + offsets, self._lengths[word_idx] - offsets
        )
        chunk_hashes = mix64(chunks ^ mix64(offsets.view(np.uint64)))
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_extra)[:-1]
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``size``-word shingle, and the shingle count per text.

        A text with at least one but fewer than ``size`` words yields a single shingle.
        """
        hashes = self.hashes.copy()
        ends = self.offsets[1:]
        for step in range(1, min(size, len(hashes))):
            shifted = self.hashes[step:] * np.uint64(pow(_GOLDEN, step, 2**64))
            n_trailing = np.minimum(self.counts, step)
            in_next_text = concat_ranges(ends - n_trailing, n_trailing)
            shifted[in_next_text[in_next_text < len(shifted)]] = 0
            hashes[:-step] += shifted
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return mix64(hashes[concat_ranges(self.offsets[:-1], counts)]), counts

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Return the sorted, distinct :meth:`shingles` of each text."""
        shingles, counts = self.shingles(size)
        return [
            sorted_distinct(hashes)
            for hashes in np.split(shingles, lengths_to_offsets(counts)[1:-1])
        ]
