"""Heavy-hitter (frequent item) detection with a fixed amount of memory per task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# A frequent-items sketch with m counters has a count error of at most 3.5 / m of the total.
SKETCH_ERROR_FACTOR = 3.5

# Per-task sketches are merged in this many groups first, so no single task merges them all.
MERGE_GROUPS = 256


def heavy_hitters(
    df: DataFrame,
    key: str,
    item_col: str,
    min_share: float = 0.01,
    error: float = 0.001,
) -> DataFrame:
    """Find the items in at least ``min_share`` of each key's rows, with ``approx_n`` and ``total``.

    ``approx_n`` is within ``error * total / 2`` of the item's true count. Every item that reaches
    ``min_share`` is reported, and none below ``min_share - error``.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    n_counters = lit(math.ceil(SKETCH_ERROR_FACTOR / (error / 2)))
    max_candidates = lit(math.ceil(1 / (min_share - error)))
    sketch = col("sketch")

    partial = (
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(key, "_group")
        .agg(
            call_function("approx_top_k_accumulate", col(item_col), n_counters).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    merged = partial.groupBy(key).agg(
        call_function("approx_top_k_combine", sketch, n_counters).alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = call_function("approx_top_k_estimate", sketch, max_candidates)
    candidates = merged.select(
        key, inline(estimates).alias(item_col, "approx_n"), "total"
    )
    return candidates.filter(col("approx_n") / col("total") >= min_share - error / 2)
