"""Scalable joins: size-checked broadcasts and skew-tolerant joins against aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    xxhash64,
)

from tallyfit.sources.scratch import materialize

# A million rows of a few numbers and a name take 100 to 200 MB.
MAX_BROADCAST_ROWS = 1_000_000

# A Bloom filter of this many 64-bit words has a 2% false positive rate at a million keys.
SIEVE_WORDS = 2**18


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it is small, to avoid shuffling the other side.

    This triggers a count. Larger inputs fall back to a shuffle join, whose hot keys Spark splits.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    This saves an inner join from shuffling unmatched rows; a semi join gains nothing, since Spark
    pushes it below the filter. The keys, which must have the same type on both sides, are broadcast
    as a Bloom filter of bounded size, whose false positive rate grows as it fills.
    """
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 38)
    )
    mask_a, mask_b = (
        call_function("shiftleft", one, position) for position in positions
    )
    bloom_cols = {
        "_word": key_hash.bitwiseAND(SIEVE_WORDS - 1),
        "_bits": mask_a.bitwiseOR(mask_b),
    }
    bloom = (
        keys_df.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    joined = df.withColumns(bloom_cols).join(broadcast(bloom), "_word")
    return joined.filter("(_set & _bits) = _bits").drop("_word", "_bits", "_set")


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed, with the per-key aggregates in ``agg_df``.

    Spark's skew join optimization applies only if both sides come straight from a shuffle, which
    an aggregate doesn't. So the aggregates are materialized first.
    """
    return df.join(materialize(agg_df, "figures"), list(keys), how)
