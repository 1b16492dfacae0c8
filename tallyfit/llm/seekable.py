"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is a trailing skippable frame, so any Zstandard reader can decompress the whole file.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from tallyfit.llm.arrays import lengths_to_offsets
from tallyfit.llm.task_files import CorruptFileError

# Magic numbers and binary layouts of the seek table header, entries and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
TABLE_HEADER = "<II"
TABLE_ENTRY = np.dtype([("compressed", "<u4"), ("decompressed", "<u4")])
TABLE_FOOTER = "<IBI"


class BundleWriter:
    """Writes checksummed frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._sizes: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the decompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._close_frame()
        location = len(self._sizes), len(self._frame)
        self._frame += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._close_frame()
        table = np.array(self._sizes, TABLE_ENTRY).tobytes()
        table += struct.pack(TABLE_FOOTER, len(self._sizes), 0, SEEKABLE_MAGIC)
        self._stream.write(
            struct.pack(TABLE_HEADER, SKIPPABLE_MAGIC, len(table)) + table
        )

    def _close_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._stream.write(compressed)
            self._sizes.append((len(compressed), len(self._frame)))
            self._frame = bytearray()


class BundleReader:
    """Provides random access to a bundle's frames using its seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(TABLE_FOOTER)
        footer_offset = file.size() - footer_bytes
        if footer_offset < 0:
            raise CorruptFileError("a bundle is cut short")
        footer = file.read_at(footer_bytes, footer_offset)
        self.n_frames, flags, magic = struct.unpack(TABLE_FOOTER, footer)
        table_bytes = self.n_frames * TABLE_ENTRY.itemsize
        if magic != SEEKABLE_MAGIC or flags or table_bytes > footer_offset:
            raise CorruptFileError("a bundle doesn't end with a seek table")
        table = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), TABLE_ENTRY
        )
        self._offsets = lengths_to_offsets(table["compressed"]).tolist()

    def frame(self, index: int) -> bytes:
        """Return the decompressed bytes of one frame without reading any others."""
        start, end = self._offsets[index : index + 2]
        try:
            return self._decompressor.decompress(self._file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} of a bundle is damaged") from error
