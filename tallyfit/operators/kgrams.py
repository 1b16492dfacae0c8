"""Counting character k-grams in a text column.

A gram is k consecutive code points within one text; grams may overlap. A shorter text counts as a
single gram, and null and empty texts have none. Text is not normalised.

Exploding to a row per gram would mean a row per character. Tasks therefore pre-aggregate chunks of
text in NumPy, and Spark shuffles and sums only the partial counts.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    desc,
    posexplode,
    when,
)

from tallyfit.functions.lists import validate_gram_length, kgrams
from tallyfit.operators.ranking import count_by
from tallyfit.sources.scratch import materialize

# Approximate amount of text a task processes at a time. A text is never split across chunks.
CHUNK_BYTES = 4 * 2**20


def kgram_counts(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return one row per ``gram`` with its exact occurrence count ``n``."""
    return _aggregate_gram_counts(df, column, k, error=0).filter(
        col("gram").isNotNull()
    )


def most_frequent_kgram(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the most frequent ``gram``, if any, and its count ``n``; ties go to the smallest."""
    return kgram_counts(df, column, k).orderBy(desc("n"), "gram").limit(1)


def frequent_kgrams(
    df: DataFrame,
    column: str,
    k: int,
    min_share: float = 0.0005,
    error: float = 0.00005,
) -> DataFrame:
    """Find grams with at least ``min_share`` of all occurrences: ``gram``, ``approx_n``, ``total``.

    Each chunk emits only the grams whose share of that chunk exceeds ``error``, which is fewer
    than ``1 / error`` grams regardless of cardinality. ``approx_n`` therefore undercounts by at
    most ``error * total``. Every gram that reaches ``min_share`` is reported, and none below
    ``min_share - error``.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    counts = materialize(_aggregate_gram_counts(df, column, k, error), "grams")
    total = counts.filter(col("gram").isNull()).select("n").scalar()
    grams = counts.filter(col("gram").isNotNull())
    grams = grams.select("gram", col("n").alias("approx_n"), total.alias("total"))
    return grams.filter(col("approx_n") >= (min_share - error) * col("total"))


def kgram_document_frequencies(df: DataFrame, column: str, k: int) -> DataFrame:
    """Count the occurrences ``n`` of each ``gram`` and the distinct texts ``n_texts`` it is in.

    Meant for short, heavily duplicated texts such as URIs: each distinct text is tokenized once.
    """
    text_counts = count_by(df, column).select(
        "n", kgrams(col(column), k).alias("grams")
    )
    # Emit each gram once per occurrence and once more per text, to avoid shuffling the texts.
    combined = concat("grams", array_distinct("grams"))
    grams = text_counts.withColumn("n_grams", F.size("grams")).select(
        "n", "n_grams", posexplode(combined).alias("place", "gram")
    )
    is_occurrence = col("place") < col("n_grams")
    return grams.groupBy("gram").agg(
        F.sum(when(is_occurrence, col("n"))).alias("n"),
        count_if(~is_occurrence).alias("n_texts"),
    )


def _aggregate_gram_counts(
    df: DataFrame, column: str, k: int, error: float
) -> DataFrame:
    """Return counts per gram, plus a row with a null gram that holds the exact total."""
    validate_gram_length(k)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch.column(0)):
                total = sum(max(len(text) - k + 1, 1) for text in chunk)
                counts = {None: total} | _count_grams(chunk, k, more_than=error * total)
                grams = pa.array(counts.keys(), batch.column(0).type)
                yield pa.record_batch({"gram": grams, "n": list(counts.values())})

    non_empty = df.select(column).filter(col(column) != "")
    partial = non_empty.mapInArrow(count_partition, "gram string, n bigint")
    return partial.groupBy("gram").agg(F.sum("n").alias("n"))


def _iter_chunks(texts: pa.Array) -> Iterator[list[str]]:
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK_BYTES
    _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
    for start, size in zip(starts, sizes):
        yield texts.slice(start, size).to_pylist()


def _count_grams(texts: list[str], k: int, more_than: float) -> dict[str, int]:
    """Count the grams in non-empty texts, keeping those whose count exceeds ``more_than``."""
    short_counts = Counter(text for text in texts if len(text) < k)
    counts = {gram: n for gram, n in short_counts.items() if n > more_than}
    long_texts = [text for text in texts if len(text) >= k]
    if not long_texts:
        return counts

    code_points = np.frombuffer("".join(long_texts).encode("utf-32-le"), "<u4")
    is_gram_start = np.ones(len(code_points), bool)
    text_ends = np.cumsum([len(text) for text in long_texts])
    for offset in range(1, k):
        is_gram_start[text_ends - offset] = False

    grams, n = _count_runs(
        code_points, k, is_gram_start[: len(code_points) - k + 1], more_than
    )
    joined = grams.astype("<u4").tobytes().decode("utf-32-le")
    return counts | dict(
        zip((joined[i : i + k] for i in range(0, len(joined), k)), n.tolist())
    )


def _count_runs(
    code_points: np.ndarray, k: int, mask: np.ndarray, more_than: float
) -> tuple[np.ndarray, np.ndarray]:
    """Count the k-grams selected by ``mask``; return the frequent ones as rows, with counts."""
    is_used = np.bincount(code_points) > 0
    alphabet = np.flatnonzero(is_used)
    base = len(alphabet)
    if base**k >= 2**64:
        grams, n = np.unique(
            sliding_window_view(code_points, k)[mask], axis=0, return_counts=True
        )
        return grams[n > more_than], n[n > more_than]

    # Encode each gram as an integer in base len(alphabet): integers sort far faster than rows.
    dtype = np.uint32 if base**k < 2**32 else np.uint64
    digits = (np.cumsum(is_used) - 1).astype(dtype)[code_points]
    encoded = np.zeros(len(mask), dtype)
    for position in range(k):
        encoded *= base
        encoded += digits[position : position + len(mask)]
    encoded, n = np.unique(encoded[mask], return_counts=True)
    place_values = base ** np.arange(k, dtype=dtype)[::-1]
    return (
        alphabet[encoded[n > more_than, None] // place_values % base],
        n[n > more_than],
    )
