"""Tests for ordered list operations and k-gram counting."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat

from tallyfit.errors import ListTooShortError
from tallyfit.functions import lists
from tallyfit.operators import kgrams, sequences
from tallyfit.sources.tables import create_local_dataframe
from tests.support import assert_rows, table

CJK_CHARACTERS = "".join(map(chr, range(0x4E00, 0x5E00)))
TEXTS = [
    None,
    "",
    "z",
    "z",
    "aaaa",
    "a\nb\x00c",
    "🙂🙂🙂é",
    "abcabcabcabc",
    CJK_CHARACTERS * 2,
]


def extract_ngrams(text, k):
    return [text[i : i + k] for i in range(max(len(text) - k + 1, 1))] if text else []


def make_texts_df(spark, texts):
    return create_local_dataframe(spark, [(text,) for text in texts], "text string")


def make_sequence_entries_df(spark, lists_by_id):
    rows = [
        (seq_id, 10 * index, *entry)
        for seq_id, entries in lists_by_id.items()
        for index, entry in enumerate(entries)
    ]
    return table(spark, "sequence_entries", rows[::-1] + rows)


@pytest.mark.parametrize("k", [1, 2, 3, 6])
def test_kgram_counts_match_python_reference(spark, k):
    counts = Counter(gram for text in TEXTS for gram in extract_ngrams(text, k))
    document_counts = Counter(
        gram for text in set(TEXTS) for gram in set(extract_ngrams(text, k))
    )
    texts_df = make_texts_df(spark, TEXTS).coalesce(2)
    assert_rows(kgrams.kgram_counts(texts_df, "text", k), counts.items())
    expected_frequencies = [
        (gram, n, document_counts[gram]) for gram, n in counts.items()
    ]
    assert_rows(
        kgrams.kgram_document_frequencies(texts_df, "text", k), expected_frequencies
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab\n🙂\u0301", max_size=9), min_size=5), st.integers(1, 5))
def test_kgram_expression_and_counts_are_consistent(spark, texts, k):
    texts_df = make_texts_df(spark, texts).coalesce(1)
    kgrams_df = texts_df.withColumn("grams", lists.kgrams(col("text"), k))
    assert_rows(kgrams_df, [(text, extract_ngrams(text, k)) for text in texts])
    counts = Counter(gram for text in texts for gram in extract_ngrams(text, k))
    assert_rows(kgrams.kgram_counts(texts_df, "text", k), counts.items())


@pytest.mark.parametrize(
    "texts, expected",
    [
        (["aaaa"], [("aa", 3)]),
        (["z", "z", "abc"], [("z", 2)]),
        (["ba", "ab"], [("ab", 1)]),
        (["🙂🙂", "\uffff\uffff"], [("\uffff\uffff", 1)]),
        (["", None], []),
    ],
)
def test_most_frequent_kgram(spark, texts, expected):
    assert_rows(
        kgrams.most_frequent_kgram(make_texts_df(spark, texts), "text", 2), expected
    )


def test_kgram_counts_handle_text_larger_than_chunk_size(spark):
    n = kgrams.CHUNK_BYTES
    texts_df = spark.range(2, numPartitions=1).select(
        repeat(lit("ab"), n).alias("text")
    )
    assert_rows(
        kgrams.kgram_counts(texts_df, "text", 2), [("ab", 2 * n), ("ba", 2 * n - 2)]
    )


def test_kgram_length_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        kgrams.most_frequent_kgram(make_texts_df(spark, ["ab"]), "text", 0)


def test_second_to_last_strict_rejects_or_quarantines_short_lists(spark, tmp_path):
    df = make_sequence_entries_df(
        spark, {1: [(4, "a"), (None, "b"), (6, "c")], 77: [(9, "d")]}
    )
    with pytest.raises(ListTooShortError, match="seq_id = 77"):
        sequences.second_to_last_strict(df, "seq_id", ["pos"])

    quarantine_path = str(tmp_path / "short")
    result_df = sequences.second_to_last_strict(df, "seq_id", ["pos"], quarantine_path)
    assert_rows(result_df, [(1, 10, None, "b")])
    assert_rows(spark.read.parquet(quarantine_path), [(77, 0, 9, "d")])


def test_deduplicate_lists_keeps_first_occurrences_and_is_idempotent(spark):
    df = make_sequence_entries_df(
        spark, {1: [(0, word) for word in ["b", "a", "b", None, "", "a", None]]}
    )
    expected = [(1, 0, "b", 1), (1, 10, "a", 2), (1, 30, None, 3), (1, 40, "", 4)]
    for _ in range(2):
        df = sequences.deduplicate_lists(df, "seq_id", "pos", "word")
        assert_rows(df, expected)
