"""Exact and sketch-based approximate percentiles per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    when,
)

from tallyfit.operators.joins import broadcast_if_small
from tallyfit.operators.running import with_running_total

MAX_SKETCH_SIZE = 2**16 - 1


def exact_percentiles(
    histogram: DataFrame, key: str, column: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return, per key, the smallest value with at least p% of the observations at or below it.

    ``histogram`` has one row per non-null key and value, with its count ``n``. ``percents`` maps
    each output column to its p. A key's values are never collected into a single task.
    """
    cumulative = with_running_total(histogram, "_reached", col("n"), [key], [column])
    totals = broadcast_if_small(histogram.groupBy(key).agg(F.sum("n").alias("_size")))
    percentiles = [
        F.min(when(col("_reached") * 100 >= col("_size") * percent, col(column))).alias(
            name
        )
        for name, percent in percents.items()
    ]
    return cumulative.join(totals, key).groupBy(key).agg(*percentiles)


def approximate_percentiles(
    df: DataFrame,
    key: str,
    column: str,
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per key and ``percent``, with the exact non-null count ``n`` and an estimate.

    The estimate is one of the key's observed values, within ``rank_error * n`` of the exact rank.
    Bigints use a dedicated randomised KLL sketch, since large ones lose precision as doubles.
    """
    quantiles = [percent / 100 for percent in percents]
    if dict(df.dtypes)[column] == "bigint":
        sketch = kll_sketch_agg_bigint(
            column, min(int(8 / rank_error), MAX_SKETCH_SIZE)
        )
        estimates = kll_sketch_get_quantile_bigint(sketch, lit(quantiles))
    else:
        estimates = percentile_approx(column, quantiles, int(1 / rank_error))
    summary = (
        df.filter(col(column).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("n"), estimates.alias(column))
        .withColumn("percent", lit(list(percents)))
    )
    exploded = summary.select(key, "n", inline(arrays_zip("percent", column)))
    return exploded.select(key, "percent", "n", column)
