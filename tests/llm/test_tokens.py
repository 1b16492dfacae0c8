from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import tokens
from tallyfit.llm.range_coder import MAX_BLOCK_IDS, decode_block, encode_block
from tallyfit.llm.task_files import CorruptFileError
from tallyfit.llm.token_files import (
    TokenFileWriter,
    read_token_file,
    read_tokens,
    write_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    make_documents_df,
    ids_of,
    tokenizer,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "a",
    "The",
    "é",
    "'s",
    "'",
    ".",
    "12",
]
FRAGMENTS += ["😀", "中", "\x00", "\x00" * 24, ",", "<|endoftext|>"]


@cache
def encoder(name):
    return tokens.TextEncoder(tokenizer(name).to_str())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_token_ids_match_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(["skipped", *texts])[1:])
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encodes_correctly_when_word_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_SLOTS", 4)
    monkeypatch.setattr(tokens, "MEMORY_IDS", 7000)
    small_cache_encoder = tokens.TextEncoder(tokenizer().to_str())
    for start in (0, 3, 100, 0):
        text = " ".join(f"{'w' * (n % 30)}{n}" for n in range(start, start + 200))
        assert [*small_cache_encoder.encode(pa.array([text]))[0], 0] == ids_of(text, 0)


@pytest.mark.parametrize("n_ids", [1, 2, 511, 513, 5000, 70_001])
@pytest.mark.parametrize("n_symbols", [1, 2, 300, 2**32])
def test_block_encoding_round_trips(n_ids, n_symbols):
    rng = np.random.default_rng(n_ids)
    ids = (rng.random(n_ids) ** 3 * n_symbols).astype(np.uint32)
    assert np.array_equal(decode_block(encode_block(ids), n_ids), ids)


def test_max_size_block_of_distinct_ids_round_trips():
    ids = np.arange(MAX_BLOCK_IDS, dtype=np.uint32)
    assert np.array_equal(decode_block(encode_block(ids), len(ids)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    order0_ids = rng.choice(256, 100_000, p=[0.9] + [0.1 / 255] * 255)
    order1_ids = np.tile(rng.permutation(256), 400)
    # Every ID has 16 successors here, but every pair of IDs has only one.
    order2_ids = np.tile(
        [n for a in range(16) for b in range(16, 32) for n in (a, b)], 200
    )
    for ids, max_bits_per_token in [
        (order0_ids, 1.5),
        (order1_ids, 0.4),
        (order2_ids, 0.7),
    ]:
        assert (
            8 * len(encode_block(ids.astype(np.uint32))) / len(ids) < max_bits_per_token
        )


def test_token_files_contain_all_rows_sorted_by_doc_id(
    spark, many_partitions, tmp_path
):
    rows = EDGE_CASE_ROWS + [(n * 37 % 101, f"text # number {n}") for n in range(100)]
    path = str(tmp_path / "with space")
    manifest = write_tokens(
        make_documents_df(spark, rows), path, block_ids=50_000, file_ids=100
    )
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "with space" / "part-0000000-00000-999999.tokens").write_bytes(
        b"unfinished"
    )

    actual = sorted(read_tokens(spark, path).collect(), key=lambda row: row.start)
    assert manifest.count() > 1
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(
        (doc_id, pack_token_ids(ids_of(text, 2))) for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_tokens(make_documents_df(spark, rows), path)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert (
        write_tokens(make_documents_df(spark, []), str(tmp_path / "tokens")).count()
        == 0
    )
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == 0


def test_detects_corruption_and_truncation_at_any_offset():
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, block_ids=4)
    writer.add(
        pa.array([7, None]), np.arange(10, dtype=np.uint32), np.array([0, 6, 10])
    )
    writer.finish()
    data = stream.getvalue().to_pybytes()
    actual = pa.Table.from_batches(read_token_file(pa.BufferReader(data)))
    assert actual["ids"].to_pylist() == [
        pack_token_ids(range(6)),
        pack_token_ids(range(6, 10)),
    ]

    # Simulate corruption by truncating the file or flipping a bit at each byte offset.
    for offset in range(len(data)):
        for corrupted in (
            data[:offset],
            data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :],
        ):
            with pytest.raises(CorruptFileError):
                list(read_token_file(pa.BufferReader(corrupted)))
