"""Counts by key and top-k rankings with an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return one row per key with its row count ``n``."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def top_k(df: DataFrame, k: int, *order_by: str | Column) -> DataFrame:
    """Return the first ``k`` rows in the given order, with a 1-based ``rank``.

    Each task keeps only its local top ``k``, and the ranking window sees at most ``k`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def most_common(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the largest ``n``; ties go to the smaller key."""
    return top_k(counts, k, desc("n"), key)


def top_k_per_key(
    df: DataFrame, k: int, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return each key's first ``k`` rows in the given order, with a 1-based ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the
    limit before the shuffle too, so a hot key sends at most ``k`` rows from each task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
