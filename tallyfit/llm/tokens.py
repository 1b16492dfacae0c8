"""Encode documents as token ids using the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyfit.llm.arrays import (
    Batches,
    to_binary_array,
    split_batches_by_size,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from tallyfit.llm.words import mix64

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The dtype of token ids stored in binary columns.
ID_TYPE = np.dtype("<u4")

BATCH_BYTES = 2**20
WORDS_PER_CALL = 64

# Word cache limits: number of entries, bytes per word, and total number of token ids.
MEMORY_SLOTS = 2**21
KEY_BYTES = 24
MEMORY_IDS = 2**23


class _WordCache:
    """Direct-mapped cache of token ids by word. A collision evicts the existing entry."""

    # Key padding for each word length. The byte 0xFF never occurs in UTF-8.
    _FILLERS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
        np.uint64
    )

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        # Each slot stores a word's key, then the packed offset and count of its ids in self._ids.
        self._slots = np.zeros((MEMORY_SLOTS, KEY_BYTES // 8 + 1), np.uint64)
        self._ids = np.empty(MEMORY_IDS, ID_TYPE)
        self._n_ids = 0

    def ids_of(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and token counts of the words delimited by ``offsets``."""
        if self._n_ids + len(data) > len(self._ids):
            self._slots[:] = self._n_ids = 0
            self._ids = np.empty(max(MEMORY_IDS, len(data)), ID_TYPE)
        lengths = np.diff(offsets)
        padded = data.tobytes() + bytes(KEY_BYTES)
        keys = np.ndarray(len(data), f"V{KEY_BYTES}", padded, strides=1)[offsets[:-1]]
        keys = keys.view(np.uint64).reshape(-1, KEY_BYTES // 8)
        keys |= self._FILLERS.take(lengths, axis=0, mode="clip")
        hashes = reduce(lambda acc, part: mix64(acc) ^ part, keys.T)
        slots = (mix64(hashes) & (MEMORY_SLOTS - 1)).view(np.int64)

        *cached_keys, spans = self._slots.take(slots, axis=0).T
        is_miss = (lengths > KEY_BYTES) | (spans == 0)
        for cached_part, part in zip(cached_keys, keys.T, strict=True):
            is_miss |= cached_part != part
        misses = np.flatnonzero(is_miss)
        spans[misses] = self._learn(to_binary_array(data, offsets).take(misses))
        misses = misses[lengths[misses] <= KEY_BYTES]
        misses = misses[np.unique(slots[misses], return_index=True)[1]]
        self._slots[slots[misses]] = np.column_stack([keys[misses], spans[misses]])

        starts = (spans >> 32).view(np.int64)
        counts = (spans & 0xFFFFFFFF).view(np.int64)
        return self._ids.take(concat_ranges(starts, counts)), counts

    def _learn(self, words: pa.Array) -> np.ndarray:
        distinct = words.dictionary_encode()
        ids, offsets = self._encode(distinct.dictionary)
        spans = ((self._n_ids + offsets[:-1]) << 32) + np.diff(offsets)
        self._ids[self._n_ids :][: len(ids)] = ids
        self._n_ids += len(ids)
        return spans[distinct.indices.to_numpy()]


class TextEncoder:
    """Encodes texts with output identical to the underlying tokenizer's.

    Byte-level BPE never merges across word boundaries, so for these tokenizers texts are split
    into words and each word's token ids are cached.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._memory = _WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._token_bytes is None:
            encoded = [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                np.array([len(ids) for ids in encoded])
            )
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, counts = self._memory.ids_of(data, word_offsets)
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in chunks, then recover per-word offsets from the token byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        is_chunk_boundary = ~_find_word_boundaries(data)[offsets]
        is_chunk_boundary[::WORDS_PER_CALL] = True
        chunks = (
            to_binary_array(data, offsets[is_chunk_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), ID_TYPE)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if words can't be encoded independently."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    if (
        (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or definition["normalizer"]
        or any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(
            t["lstrip"] or t["rstrip"] or re.search(r"[\s.,]", t["content"])
            for t in added
        )
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed word boundaries.

    A boundary occurs where a space or line feed follows visible ASCII or a two-byte character from
    U+00C0 upward, and where a full stop or comma follows one of a-z.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    current = data[2:]
    prev = data[1:-1]
    lead = data[:-2]
    is_visible = ((prev > 0x20) & (prev < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    is_boundary[2:-1] = ((current == ord(" ")) | (current == ord("\n"))) & is_visible
    is_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_boundary[2:-1] |= ((current == ord(".")) | (current == ord(","))) & is_letter
    return is_boundary


class DocumentEncoder:
    """Encodes documents with a broadcast tokenizer and appends ``end_id`` to each.

    ``path`` is a file on the driver, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, end_id: int, path: str | None = None):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_text("utf-8")}
        )
        self._end_id = end_id

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``doc_id``s, token ids and offsets for batches of documents. Runs in a task."""
        # Python workers reuse broadcast values across tasks, which also preserves the word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], self._end_id)
            yield batch["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))
