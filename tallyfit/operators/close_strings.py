"""Joining two sets of strings by edit distance, without comparing all pairs.

Every pair within ``max_edits`` shares a blocking key of each of two types:

* ``segment``: of a string's ``max_edits + 1`` segments, one is unedited, though possibly shifted;
* ``ending``: the strings' suffixes match once ``max_edits`` characters are deleted from each.

Addresses often share prefixes, and sometimes suffixes, which skews the keys of one type. So Spark
counts the strings per key, and each string probes the index with only its cheaper key type.
"""

import json
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    from_json,
    levenshtein,
    lit,
    lpad,
    when,
    xxhash64,
)

from tallyfit.operators.joins import join_aggregates
from tallyfit.sources.scratch import materialize

BLOCKING_KEY_TYPES = ("segment", "ending")
SUFFIX_LENGTH = 14


def edit_distance_join(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``distance`` for all pairs within ``max_edits`` edits.

    Both sides have a unique ``id`` and a non-null ``text``. Edits apply to single code points.
    """
    probes = _blocking_keys(left, max_edits, reach=max_edits)
    index = _blocking_keys(right, max_edits, reach=0)
    hits = materialize(
        join_aggregates(probes, index.groupBy("key").count(), "key"), "keys"
    )
    costs = hits.groupBy("id").agg(
        *(
            F.sum(when(col("kind") == kind, col("count"))).alias(kind)
            for kind in BLOCKING_KEY_TYPES
        )
    )
    # A string with no hits for one of the key types cannot have a match.
    cheaper_kind = when(col("segment") < col("ending"), "segment").otherwise("ending")
    selected = hits.join(
        costs.dropna().select("id", cheaper_kind.alias("kind")), ["id", "kind"]
    )
    candidates = (
        selected.select("key", col("id").alias("left_id"))
        .join(index.select("key", col("id").alias("right_id")), "key")
        .select("left_id", "right_id")
        .distinct()
        .join(
            left.select(col("id").alias("left_id"), col("text").alias("a")), "left_id"
        )
        .join(
            right.select(col("id").alias("right_id"), col("text").alias("b")),
            "right_id",
        )
    )
    distance = levenshtein("a", "b", max_edits).alias("distance")
    return candidates.select("left_id", "right_id", distance).filter("distance >= 0")


def _blocking_keys(df: DataFrame, max_edits: int, reach: int) -> DataFrame:
    """Generate each string's blocking keys for matches differing in length by up to ``reach``."""
    segments = _segment_keys(df, max_edits, reach).withColumn("kind", lit("segment"))
    return segments.union(_suffix_keys(df, max_edits).withColumn("kind", lit("ending")))


def _explode_choices(choices: list[tuple[int, ...]]) -> Column:
    return explode(from_json(lit(json.dumps(choices)), "array<array<int>>"))


def _segment_keys(df: DataFrame, max_edits: int, reach: int) -> DataFrame:
    deltas = range(-reach, reach + 1)
    choices = [
        (length_diff, segment, shift)
        for length_diff in deltas
        for segment in range(max_edits + 1)
        for shift in deltas
        if abs(shift) <= segment and abs(shift + length_diff) <= max_edits - segment
    ]
    length_diff, segment, shift = (col("choice")[n] for n in range(3))
    length = F.length("text") + length_diff
    start, end = (
        (length * n / (max_edits + 1)).cast("int") for n in (segment, segment + 1)
    )
    key = xxhash64(length, segment, col("text").substr(start + shift + 1, end - start))
    return df.withColumn("choice", _explode_choices(choices)).select(
        "id", key.alias("key")
    )


def _suffix_keys(df: DataFrame, max_edits: int) -> DataFrame:
    bounds = [
        lit(0),
        *(col("deleted")[n] for n in range(max_edits)),
        lit(SUFFIX_LENGTH + 1),
    ]
    substrings = [
        col("ending").substr(a + 1, b - a - 1) for a, b in zip(bounds, bounds[1:])
    ]
    suffix = lpad(F.right("text", lit(SUFFIX_LENGTH)), SUFFIX_LENGTH, " ")
    return (
        df.select("id", suffix.alias("ending"))
        .withColumn(
            "deleted",
            _explode_choices(
                list(combinations(range(1, SUFFIX_LENGTH + 1), max_edits))
            ),
        )
        .select("id", xxhash64(concat(*substrings)).alias("key"))
    )
