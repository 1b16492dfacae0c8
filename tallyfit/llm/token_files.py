"""Write and read a corpus as compressed token ids, sorted by ``doc_id``.

File layout (all numbers are little-endian):

- the eight bytes of ``MAGIC``;
- blocks, each with its token count, byte length, payload CRC-32 (seeded with the token count) and
  token id CRC-32, followed by the range-coded payload. Documents can span blocks, and each block
  can be decoded independently;
- a zlib-compressed index with each document's id, a null flag for that id, and its token count;
- a footer with the offset and CRC-32 of the index, followed by ``MAGIC``.

The ``_manifest`` Parquet table lists the files. Sorting them by name gives the corpus order.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallyfit.llm.arrays import Batches, to_binary_array, lengths_to_offsets, iter_rows
from tallyfit.llm.documents import sanitize_text
from tallyfit.llm.range_coder import MAX_BLOCK_IDS, decode_block, encode_block
from tallyfit.llm.task_files import (
    CorruptFileError,
    TaskFolder,
    repartition_file_listing,
)
from tallyfit.llm.tokens import ID_TYPE, DocumentEncoder
from tallyfit.operators.running import with_running_total
from tallyfit.sources.scratch import write_table

MAGIC = b"TOKMIX01"
BLOCK_HEADER = "<IIII"
FOOTER = "<QI8s"
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_ids", "<i8")])
MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    block_ids: int = MAX_BLOCK_IDS,
    file_ids: int = 2**26,
) -> DataFrame:
    """Tokenize ``docs``, write them to the new directory ``path``, and return the manifest.

    Every document ends with ``end_id``, the only token of a null or empty text. Duplicate rows are
    preserved. Rows are sorted by ``doc_id``, nulls first, with ties broken by a hash of the text.
    Files roll over soon after reaching ``file_ids`` tokens.
    """
    encoder = DocumentEncoder(docs.sparkSession, end_id, tokenizer_path)
    folder = TaskFolder.create(docs.sparkSession, path)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoded = encoder.encode(batches)
        for file_index, first_batch in enumerate(encoded):
            with folder.new_file(file_index, ".tokens") as (name, stream):
                writer = TokenFileWriter(stream, block_ids)
                for batch in chain([first_batch], encoded):
                    writer.add(*batch)
                    if writer.n_tokens >= file_ids:
                        break
                stats = writer.finish()
            yield pa.RecordBatch.from_pylist([{"file": name, **stats}])

    rows = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    sort_keys = ["doc_id", xxhash64("text")]
    ordered = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return write_table(
        ordered.mapInArrow(write_partition, MANIFEST_SCHEMA), f"{path}/_manifest"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the tokenized documents at ``path``. A corrupt file fails the job.

    Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and the ``ids``
    as little-endian unsigned 32-bit integers.
    """
    folder = TaskFolder(spark, path)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for name, start in iter_rows(batches):
            with folder.open(name) as file:
                yield from read_token_file(file, start)

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/_manifest")
    end_offsets = with_running_total(manifest, "end", col("n_tokens"), [], ["file"])
    files = repartition_file_listing(
        end_offsets.select("file", col("end") - col("n_tokens"))
    )
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFileWriter:
    """Writes one token file, buffering at most one block of token ids between calls."""

    def __init__(self, stream: pa.NativeFile, block_ids: int):
        self._stream = stream
        self._block_ids = block_ids
        self._waiting = np.empty(0, ID_TYPE)
        self._index = [np.empty(0, INDEX_ENTRY)]
        self.n_tokens = 0
        stream.write(MAGIC)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents. ``offsets`` marks the document boundaries in ``ids``."""
        entries = np.empty(len(doc_ids), INDEX_ENTRY)
        entries["doc_id"], entries["is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
        entries["n_ids"] = np.diff(offsets)
        self._index.append(entries)
        self.n_tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> dict[str, int]:
        """Write the last block, the index and the footer, and return the file statistics."""
        if len(self._waiting):
            self._write_block()
        entries = np.concatenate(self._index)
        index = zlib.compress(entries.tobytes())
        stream = self._stream
        stream.write(
            index + struct.pack(FOOTER, stream.tell(), zlib.crc32(index), MAGIC)
        )
        return {
            "n_documents": len(entries),
            "n_tokens": self.n_tokens,
            "n_bytes": stream.tell(),
        }

    def _write_block(self) -> None:
        ids, self._waiting = np.split(self._waiting, [self._block_ids])
        block = encode_block(ids)
        checksums = zlib.crc32(block, len(ids)), zlib.crc32(ids)
        self._stream.write(
            struct.pack(BLOCK_HEADER, len(ids), len(block), *checksums) + block
        )


def read_token_file(file: pa.NativeFile, start: int = 0) -> Iterator[pa.RecordBatch]:
    """Stream a file's documents in batches, emitting each once its last block is decoded."""
    index_offset, entries = _read_index(file)
    offsets = lengths_to_offsets(entries["n_ids"])
    buffer, n_emitted = np.empty(0, ID_TYPE), 0
    for ids in _read_blocks(file, index_offset):
        buffer = np.concatenate([buffer, ids])
        n_complete = (
            np.searchsorted(offsets, offsets[n_emitted] + len(buffer), "right") - 1
        )
        complete = entries[n_emitted:n_complete]
        bounds = offsets[n_emitted : n_complete + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    complete["doc_id"].copy(), mask=complete["is_null"].copy()
                ),
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(buffer, bounds - bounds[0]),
            }
        )
        buffer = buffer[bounds[-1] - bounds[0] :]
        n_emitted = n_complete
    if n_emitted < len(entries) or len(buffer):
        raise CorruptFileError("the blocks of a token file don't match its index")


def _read_index(file: pa.NativeFile) -> tuple[int, np.ndarray]:
    footer_offset = file.size() - struct.calcsize(FOOTER)
    if footer_offset < len(MAGIC) or file.read_at(len(MAGIC), 0) != MAGIC:
        raise CorruptFileError("not a token file")
    footer = file.read_at(struct.calcsize(FOOTER), footer_offset)
    offset, checksum, magic = struct.unpack(FOOTER, footer)
    if magic != MAGIC or offset > footer_offset:
        raise CorruptFileError("a token file is cut short")
    index = file.read_at(footer_offset - offset, offset)
    if zlib.crc32(index) != checksum:
        raise CorruptFileError("the index of a token file fails its checksum")
    return offset, np.frombuffer(zlib.decompress(index), INDEX_ENTRY)


def _read_blocks(file: pa.NativeFile, end: int) -> Iterator[np.ndarray]:
    file.seek(len(MAGIC))
    while (offset := file.tell()) < end:
        header = file.read(struct.calcsize(BLOCK_HEADER))
        n_ids, n_bytes, bytes_checksum, ids_checksum = struct.unpack(
            BLOCK_HEADER, header
        )
        block = file.read(min(n_bytes, end - offset))
        if zlib.crc32(block, n_ids) != bytes_checksum or not n_ids:
            raise CorruptFileError(
                f"the block at byte {offset} of a token file fails its checksum"
            )
        ids = decode_block(block, n_ids)
        if zlib.crc32(ids) != ids_checksum:
            raise CorruptFileError(
                f"the block at byte {offset} of a token file decodes wrongly"
            )
        yield ids
