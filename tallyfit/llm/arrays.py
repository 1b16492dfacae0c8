"""Helpers for working on Arrow batches with NumPy inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def split_batches_by_size(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds ``max_bytes`` at most, or else a single value."""
    for batch in batches:
        for part in iter_slices_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[part]


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` sum to ``limit`` at most, or that hold a single one."""
    bounds = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """The rows of all batches, as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, followed by where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, but by sorting, which is several times faster on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, uncopied, and each value's offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each offset and the next."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
