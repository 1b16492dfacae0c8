"""Approximate distinct host counts over any date range, using daily HyperLogLog sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from tallyfit.weblog.records import fill_defaults, request_day

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def daily_host_sketches(archive: DataFrame) -> DataFrame:
    """Build one HLL ``sketch`` of hosts per ``request_day``. Duplicate requests have no effect.

    Sketches of late requests can be appended to an existing table; readers union them by day.
    """
    requests = fill_defaults(archive.filter(col("requested_at").isNotNull()))
    # Hash the host first because hll_sketch_agg ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("host"), HLL_LG_CONFIG_K)
    return requests.groupBy(request_day()).agg(sketch.alias("sketch"))


def estimate_hosts_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct hosts from ``start_date`` to ``end_date``, inclusive."""
    sketches_in_range = sketches.filter(
        col("request_day").between(start_date, end_date)
    )
    return sketches_in_range.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[
        0
    ]


def estimate_distinct_hosts(sketches: DataFrame) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative distinct host counts for each day."""
    # The unpartitioned windows are safe: their input is one row per day, regardless of traffic.
    daily_sketches = sketches.groupBy("request_day").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    day_window = Window.orderBy(unix_date("request_day"))

    def estimate_hosts_since(start_offset: int) -> Column:
        range_window = day_window.rangeBetween(start_offset, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg("sketch").over(range_window))

    return daily_sketches.select(
        "request_day",
        hll_sketch_estimate("sketch").alias("hosts_day"),
        estimate_hosts_since(-6).alias("hosts_week"),
        estimate_hosts_since(Window.unboundedPreceding).alias("hosts_to_date"),
    )
