"""Skew-tolerant running totals, running maxima, previous values and row numbers.

A standard window sorts each group in a single task. These functions range-partition the rows by
key and order columns into evenly sized blocks, so a hot key is spread across multiple tasks. The
window is evaluated within each block, and for keys that span blocks it is combined with a carry:
the key's aggregate over all preceding blocks.

In all functions ``keys`` may be empty, and ``order_by`` must be unique within a key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tallyfit.operators.columns import with_column_once
from tallyfit.session import shuffle_partitions
from tallyfit.sources.scratch import materialize

Aggregate = Callable[[Column], Column]

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
ROW_INDEX_MASK = 2**33 - 1

# Sample size for estimating block boundaries. Boundaries affect load balancing, not results.
SAMPLE_ROWS_PER_BLOCK = 100
MAX_SAMPLE_ROWS = 500_000

_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row."""
    partials = _with_block_aggregates(
        df, keys, order_by, F.sum, value, Window.currentRow
    )
    total = zeroifnull("_within") + zeroifnull("_carry")
    return partials.select(*df.columns, total.alias(output_col))


def with_running_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the running maximum of non-null ``value`` per key, including the current row."""
    partials = _with_block_aggregates(
        df, keys, order_by, F.max, value, Window.currentRow
    )
    return partials.select(*df.columns, greatest("_within", "_carry").alias(output_col))


def with_previous(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the last non-null ``value`` among the preceding rows with the same key."""
    sortable = when(value.isNotNull(), struct(*order_by, value.alias("_value")))
    partials = _with_block_aggregates(
        df, keys, order_by, F.max, sortable, Window.currentRow - 1
    )
    return partials.select(
        *df.columns, coalesce("_within", "_carry")["_value"].alias(output_col)
    )


def with_row_number(
    df: DataFrame, output_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    if keys:
        return with_running_total(df, output_col, lit(1), keys, order_by)
    # Without keys, use the row index within each sorted partition to avoid a window shuffle.
    row_number = monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK) + 1
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = sorted_df.withColumns(
        {"_within": row_number, "_block": spark_partition_id()}
    )
    # Materialize the blocks because Spark resamples the range boundaries on every evaluation.
    blocks = _with_composite_key(materialize(numbered, "blocks"), keys)
    partials = _with_carry(blocks, _compute_carries(blocks, F.sum, lit(1)))
    return partials.select(
        *df.columns, (col("_within") + zeroifnull("_carry")).alias(output_col)
    )


def _composite_key(keys: Sequence[str]) -> Column:
    """Combine the key columns into a single value with null-safe equality."""
    return struct(*keys) if keys else lit(0)


def _with_composite_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_key", _composite_key(keys))


def _with_block_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Aggregate,
    value: Column,
    frame_end: int,
) -> DataFrame:
    """Add the in-block aggregate up to ``frame_end`` (``_within``) and the block's ``_carry``.

    ``df`` is evaluated once and shuffled once.
    """
    n_blocks = shuffle_partitions(df.sparkSession)
    keyed = _with_composite_key(materialize(df, "rows"), keys).withColumn(
        "_place", struct("_key", *order_by)
    )
    boundaries = _compute_block_boundaries(keyed, n_blocks)
    blocks = _with_block(keyed, boundaries, n_blocks)

    window = Window.partitionBy("_block", *keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
    partitioned = blocks.drop("_key", "_place").repartitionById(n_blocks, "_block")
    partials = partitioned.withColumn("_within", agg_func(value).over(running_window))

    # Only keys on a block's lower or upper boundary can span multiple blocks.
    lower_key, upper_key = (get(boundaries, col("_block") + i)["_key"] for i in (0, 1))
    boundary_rows = blocks.filter(
        (col("_key") == lower_key) | (col("_key") == upper_key)
    )
    return _with_carry(
        _with_composite_key(partials, keys),
        _compute_carries(boundary_rows, agg_func, value),
    )


def _compute_block_boundaries(df: DataFrame, n_blocks: int) -> Column:
    """Return a constant, sorted array of each block's lower bound on the sort key ``_place``."""
    sample_size = min(SAMPLE_ROWS_PER_BLOCK * n_blocks, MAX_SAMPLE_ROWS)
    sample = df.sample(sample_size / max(df.count(), sample_size), seed=0)
    sorted_sample = sample.agg(sort_array(collect_list("_place")).alias("drawn"))
    boundaries = transform(
        sequence(lit(0), lit(n_blocks - 1)),
        lambda block_id: get(
            "drawn", (block_id / n_blocks * size("drawn")).cast("int")
        ),
    )
    boundaries_json = sorted_sample.select(
        to_json(array_compact(boundaries), _MICROSECOND_FORMAT_OPTIONS)
    ).first()[0]
    array_type = ArrayType(df.schema["_place"].dataType)
    return sort_array(
        from_json(lit(boundaries_json), array_type, _MICROSECOND_FORMAT_OPTIONS)
    )


def _with_block(df: DataFrame, boundaries: Column, n_blocks: int) -> DataFrame:
    """Assign ``_block`` by binary search: the index of the last boundary <= ``_place``, or 0."""
    block_id = col("_block")
    df = df.withColumn("_block", lit(0))
    for bit in reversed(range((n_blocks - 1).bit_length())):
        should_advance = get(boundaries, block_id + 2**bit) <= col("_place")
        df = df.withColumn(
            "_block", block_id + when(should_advance, 2**bit).otherwise(0)
        )
    return with_column_once(df, "_block", block_id)


def _compute_carries(
    boundary_rows: DataFrame, agg_func: Aggregate, value: Column
) -> DataFrame:
    """For each ``_block`` and ``_key``, aggregate the key's rows in all preceding blocks.

    ``boundary_rows`` has at most two keys per block, which bounds the size of both the window and
    the broadcast result.
    """
    totals = boundary_rows.groupBy("_block", "_key").agg(agg_func(value).alias("total"))
    window = Window.partitionBy("_key").orderBy("_block")
    carry = agg_func(col("total")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return totals.select("_block", "_key", carry.alias("_carry"))


def _with_carry(blocks: DataFrame, carries: DataFrame) -> DataFrame:
    return blocks.join(broadcast(carries), ["_block", "_key"], "left")
