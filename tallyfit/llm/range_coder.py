"""Block compression of token ids using adaptive context mixing and range coding.

A block is split into lanes that advance in lockstep, so NumPy codes one id per lane at each step.
Each lane has its own range coder. All lanes share one model, which is reset for every block.
All arithmetic uses integers, so decoding is deterministic across machines.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

LANE_LENGTH = 512

# Together these keep every frequency within a signed 32-bit integer.
WEIGHT_BITS = 10
MAX_ORDER_0_BITS = 21

ORDER_2_SLOTS = 2**18
N_CONFIDENCE_STATES = 32
CREDIT_SCALE = 256
CREDIT_UPDATE_INTERVAL = 8
REFIT_INTERVAL = 32
MAX_BLOCK_IDS = 2**MAX_ORDER_0_BITS

_WORD = np.uint64(2**32)
_FULL_RANGE = 2**64 - 1


class _ContextPredictor:
    """Lookup table mapping each context to a predicted id and a confidence from 0 to 3.

    A hit increments the confidence, a miss decrements it, and a miss at 0 replaces the id.
    """

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self._entries = self._table.take(contexts)
        self.ids, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update the table and return the hit mask. For a shared context, the last write wins."""
        hit = self.ids == ids
        miss = ~hit
        entries = self._entries + (hit & (self.confidence < 3)) - miss
        entries += (miss & (self.confidence == 0)) * ((ids << 2) - entries)
        self._table[self._contexts] = entries
        return hit


class _MixtureModel:
    """Weighted mixture of order-0 frequencies and order-1 and order-2 predictions.

    Each order's weight tracks its contribution to the frequencies of the observed ids. Weights are
    learned separately for each state, defined by the two confidences and whether the predictions
    agree. Frequencies sum to at most ``2 ** bits``.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._order_0_bits = min(n_symbols.bit_length() + 4, MAX_ORDER_0_BITS)
        self.bits = np.uint64(self._order_0_bits + WEIGHT_BITS)
        self._counts = np.ones(n_symbols, np.int64)
        self._order_1 = _ContextPredictor(n_symbols)
        self._order_2 = _ContextPredictor(ORDER_2_SLOTS)
        self._credit = np.full((3, N_CONFIDENCE_STATES), CREDIT_SCALE)
        self._last = self._last_two = np.zeros(n_lanes, np.intp)
        self._new_ids, self._step = [], 0
        self._refit()

    def _refit(self) -> None:
        remaining_mass = 2**self._order_0_bits - len(self._counts)
        self._frequency = (
            1 + self._counts * remaining_mass // self._counts.sum()
        ).astype(np.int32)
        self._below = np.cumsum(self._frequency, dtype=np.int32) - self._frequency
        self._symbol_at = None
        weights = 1 + self._credit * (2**WEIGHT_BITS - 4) // self._credit.sum(axis=0)
        self._weights = weights.astype(np.int32)
        self._weights[1:] <<= self._order_0_bits

    def predict(self) -> None:
        """Compute the distribution of the next id for each lane."""
        order_1, order_2 = self._order_1, self._order_2
        order_1.look_up(self._last)
        order_2.look_up(self._last_two)
        self._state = (
            order_1.confidence * 8
            + order_2.confidence * 2
            + (order_1.ids == order_2.ids)
        )
        state = self._state.astype(np.intp)
        self._scale, self._mass_1, self._mass_2 = (
            row.take(state) for row in self._weights
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's cumulative frequency (over all smaller ids) and its own frequency."""
        predicted_1 = self._order_1.ids
        predicted_2 = self._order_2.ids
        indices = ids.astype(np.intp)
        cum_frequencies = self._scale * self._below.take(indices)
        cum_frequencies += self._mass_1 * (predicted_1 < ids) + self._mass_2 * (
            predicted_2 < ids
        )
        frequencies = self._scale * self._frequency.take(indices)
        frequencies += self._mass_1 * (predicted_1 == ids) + self._mass_2 * (
            predicted_2 == ids
        )
        return cum_frequencies.astype(np.uint64), frequencies.astype(np.uint64)

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``.

        Subtracts the mass of the two predictions, then looks up the ids in the order-0 table.
        """
        if self._symbol_at is None:
            symbols = np.arange(len(self._counts), dtype=np.int32)
            self._symbol_at = np.repeat(symbols, self._frequency)
        predicted_1 = self._order_1.ids
        predicted_2 = self._order_2.ids
        offset_1 = (
            points
            - self._scale * self._below.take(predicted_1)
            - self._mass_2 * (predicted_2 < predicted_1)
        )
        offset_2 = (
            points
            - self._scale * self._below.take(predicted_2)
            - self._mass_1 * (predicted_1 <= predicted_2)
        )
        points = points - np.minimum(np.maximum(offset_1, 0), self._mass_1)
        points -= np.minimum(np.maximum(offset_2, 0), self._mass_2)
        return self._symbol_at.take(points // self._scale)

    def learn(self, ids: np.ndarray, frequencies: np.ndarray) -> None:
        """Update the predictors every step, and order-0 frequencies and weights periodically."""
        hit_1 = self._order_1.learn(ids)
        hit_2 = self._order_2.learn(ids)
        self._new_ids.append(ids)
        last_ids = ids.astype(np.intp)
        self._last, self._last_two = last_ids, (self._last * 40503 + last_ids) & (
            ORDER_2_SLOTS - 1
        )
        self._step += 1
        is_power_of_two = self._step.bit_count() == 1
        if is_power_of_two or self._step % CREDIT_UPDATE_INTERVAL == 0:
            hit_mass = np.stack(
                [self._mass_1 * hit_1, self._mass_2 * hit_2], dtype=np.int64
            )
            contributions = hit_mass * CREDIT_SCALE // frequencies.view(np.int64)
            for order, contribution in enumerate(
                [CREDIT_SCALE - contributions.sum(axis=0), *contributions]
            ):
                self._credit[order] += np.bincount(
                    self._state, contribution, N_CONFIDENCE_STATES
                ).astype(np.int64)
        if is_power_of_two or self._step % REFIT_INTERVAL == 0:
            self._counts += np.bincount(
                np.concatenate(self._new_ids), minlength=len(self._counts)
            )
            self._new_ids = []
            self._refit()
            self._credit = self._credit // 4 + CREDIT_SCALE // 4


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a block of 1 to ``MAX_BLOCK_IDS`` unsigned 32-bit ids.

    The output contains the block's distinct ids, the length of each lane, and the encoded words.
    """
    if not 0 < len(ids) <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds from 1 to {MAX_BLOCK_IDS} ids")
    dict_encoded = pa.array(ids).dictionary_encode()
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = dict_encoded.indices.to_numpy()

    model = _MixtureModel(len(dict_encoded.dictionary), n_lanes)
    low, range_size = np.zeros(n_lanes, np.uint64), np.full(
        n_lanes, _FULL_RANGE, np.uint64
    )
    carry = np.zeros(n_lanes, bool)
    words = np.zeros(n_lanes * (n_steps + 2), np.uint64)
    lane_starts = np.arange(n_lanes) * (n_steps + 2)
    write_offsets = lane_starts.copy()

    def add_with_carry(amount: np.ndarray) -> None:
        np.add(low, amount, out=low)
        np.logical_or(carry, low < amount, out=carry)

    def renormalize(lanes: np.ndarray) -> None:
        """Emit the top word of ``low``, storing any carry into the previous word in bit 32."""
        offsets, values = write_offsets[lanes], low[lanes]
        words[offsets] = (values >> 32) + carry[lanes] * _WORD
        write_offsets[lanes], low[lanes], carry[lanes] = (
            offsets + 1,
            values << 32,
            False,
        )
        range_size[lanes] <<= 32

    for step_symbols in np.ascontiguousarray(symbols.reshape(n_lanes, n_steps).T):
        model.predict()
        cum_frequencies, frequencies = model.interval(step_symbols)
        range_size >>= model.bits
        add_with_carry(range_size * cum_frequencies)
        range_size *= frequencies
        renormalize(np.flatnonzero(range_size < _WORD))
        model.learn(step_symbols, frequencies)
    add_with_carry(_WORD - np.uint64(1))
    renormalize(np.arange(n_lanes))

    n_words = write_offsets - lane_starts
    words = words[_used_word_mask(n_words, n_steps)]
    while len(overflow_indices := np.flatnonzero(words >= _WORD)):
        words[overflow_indices] -= _WORD
        words[overflow_indices - 1] += 1
    alphabet = dict_encoded.dictionary.to_numpy().astype("<u4")
    header = zlib.compress(n_words.astype("<u2").tobytes() + alphabet.tobytes())
    return struct.pack("<I", len(header)) + header + words.astype("<u4").tobytes()


def decode_block(block: bytes, n_ids: int) -> np.ndarray:
    """Decompress a block of ``n_ids`` ids produced by :func:`encode_block`."""
    n_lanes, n_steps = _lane_shape(n_ids)
    words_start = 4 + struct.unpack_from("<I", block)[0]
    header = zlib.decompress(block[4:words_start])
    alphabet = np.frombuffer(header, "<u4", offset=2 * n_lanes)
    is_used = _used_word_mask(np.frombuffer(header, "<u2", n_lanes), n_steps)
    words = np.zeros(len(is_used), np.uint32)
    words[is_used] = np.frombuffer(block, "<u4", offset=words_start)

    model = _MixtureModel(len(alphabet), n_lanes)
    read_offsets = np.arange(n_lanes) * (n_steps + 2) + 2
    code = words[read_offsets - 2] * _WORD + words[read_offsets - 1]
    range_size = np.full(n_lanes, _FULL_RANGE, np.uint64)
    symbols = np.empty((n_steps, n_lanes), np.int32)
    for step_symbols in symbols:
        model.predict()
        range_size >>= model.bits
        step_symbols[:] = model.ids_at((code // range_size).astype(np.int32))
        cum_frequencies, frequencies = model.interval(step_symbols)
        code -= range_size * cum_frequencies
        range_size *= frequencies
        lanes = np.flatnonzero(range_size < _WORD)
        offsets = read_offsets[lanes]
        code[lanes], read_offsets[lanes] = (code[lanes] << 32) + words[
            offsets
        ], offsets + 1
        range_size[lanes] <<= 32
        model.learn(step_symbols, frequencies)
    return alphabet.take(symbols.T.ravel()[:n_ids])


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return ``(n_lanes, n_steps)``. The lane count is odd because that transposes faster."""
    n_lanes = -(-n_ids // LANE_LENGTH) | 1
    return n_lanes, -(-n_ids // n_lanes)


def _used_word_mask(n_words: np.ndarray, n_steps: int) -> np.ndarray:
    """Return a mask of the used slots in a buffer where each lane is padded to its maximum size."""
    return (np.arange(n_steps + 2) < n_words[:, None]).ravel()
