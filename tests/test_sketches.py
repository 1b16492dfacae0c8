"""Check that approximate jobs match exact results within their documented error bounds."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from tallyfit.operators.heavy_hitters import heavy_hitters
from tallyfit.plans import (
    access_log,
    access_log_sql,
    archive,
    archive_sql,
    lists,
    lists_sql,
    tracks,
    tracks_sql,
)
from tallyfit.sources.tables import read_table, table_path
from tallyfit.weblog.audience import daily_host_sketches, estimate_hosts_between
from tests.support import collect_sorted_rows, run_sql, table


def assert_frequent_items(
    result, exact, required_support, min_allowed_support, max_error
):
    """Check frequent items against exact counts. Both tables have rows of (*item, count, total)."""
    estimates = {
        tuple(item): (n, total) for *item, n, total in collect_sorted_rows(result)
    }
    assert estimates
    for *item, n, total in collect_sorted_rows(exact):
        if estimate := estimates.pop(tuple(item), None):
            assert n >= min_allowed_support * total
            assert estimate == (pytest.approx(n, abs=max_error * total), total)
        else:
            assert n < required_support * total
    assert not estimates


def assert_percentiles(result, exact, slack=0.0):
    values_by_key = dict(collect_sorted_rows(exact))
    rows = collect_sorted_rows(result)
    assert {row[:2] for row in rows} == {
        (key, p) for key in values_by_key for p in (50, 90, 99)
    }
    for key, percentile, n, estimate in rows:
        values = values_by_key[key]
        assert n == len(values)
        assert min(abs(value - estimate) for value in values) <= slack
        assert (
            sum(value < estimate - slack for value in values)
            <= n * (percentile + 0.5) / 100
        )
        assert (
            sum(value <= estimate + slack for value in values)
            >= n * (percentile - 0.5) / 100
        )


def test_heavy_hitters(spark, tables):
    exact = run_sql(access_log_sql.EXACT_ITEM_COUNTS, tables)
    assert_frequent_items(
        access_log.approx_heavy_hitters(spark, tables), exact, 0.01, 0.009, 0.001
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_col = when(col("id") % 100 == 0, "at the limit").when(
        col("id") % 3 == 0, "hot"
    )
    df = spark.range(300_000, numPartitions=4).select(
        lit("all").alias("key"),
        item_col.otherwise(col("id").cast("string")).alias("item"),
    )
    exact = df.groupBy("key", "item").count().withColumn("total", lit(300_000))
    assert_frequent_items(heavy_hitters(df, "key", "item"), exact, 0.01, 0.009, 0.001)


def test_frequent_kgrams(spark, tables):
    exact = run_sql(lists_sql.EXACT_SIX_GRAM_COUNTS, tables)
    assert_frequent_items(
        lists.approx_frequent_kgrams(spark, tables), exact, 5e-4, 4.5e-4, 5e-5
    )


def test_size_percentiles(spark, tables):
    exact = run_sql(archive_sql.DAILY_SIZES, tables)
    assert_percentiles(archive.approx_size_quantiles(spark, tables), exact)


def test_size_percentiles_preserve_bigint_precision_on_large_input(spark, tmp_path):
    rows = [
        (n, "a", datetime(2024, 1, 1), "/", 200, 2**53 + 1 + 2 * n)
        for n in range(100_000)
    ]
    table(spark, "request_archive", rows).write.parquet(
        table_path(tmp_path, "request_archive")
    )
    exact = run_sql(archive_sql.DAILY_SIZES, tmp_path)
    assert_percentiles(
        archive.approx_size_quantiles(spark, str(tmp_path)), exact, slack=0
    )


def test_error_percentiles(spark, tables):
    exact = run_sql(tracks_sql.ABSOLUTE_ERRORS, tables)
    assert_percentiles(tracks.approx_error_quantiles(spark, tables), exact, slack=1e-9)


def test_distinct_hosts(spark, tables):
    estimates = sorted(collect_sorted_rows(archive.approx_unique_hosts(spark, tables)))
    exact = sorted(
        collect_sorted_rows(run_sql(archive_sql.EXACT_DISTINCT_HOSTS, tables))
    )
    for (day, *estimated_counts), (exact_day, *exact_counts) in zip(
        estimates, exact, strict=True
    ):
        assert day == exact_day
        assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketches_from_overlapping_loads_merge_without_double_counting(
    spark, hostile_dir
):
    requests_df = read_table(spark, hostile_dir, "request_archive")
    duplicates_df = requests_df.filter("status = 404")
    sketches_df = daily_host_sketches(requests_df).union(
        daily_host_sketches(duplicates_df)
    )
    n_hosts = (
        requests_df.dropna(subset="requested_at")
        .fillna("0")
        .select("host")
        .distinct()
        .count()
    )
    assert (
        estimate_hosts_between(sketches_df, date(2024, 1, 1), date(2024, 12, 31))
        == n_hosts
    )
    assert estimate_hosts_between(sketches_df, date(2020, 1, 1), date(2020, 1, 2)) == 0
