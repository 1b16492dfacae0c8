"""Standard traffic and error reports for a log, computed with one scan and one large shuffle.

The result has one row per ``report`` and ``rank``:

* rankings, with the ``item`` and its request count ``n``: ``statuses``, ``top_hosts``,
  ``error_paths`` (any non-200 status), ``top_not_found``, and ``not_found_paths``, which lists
  missing URIs in alphabetical order;
* scalar metrics in ``n``: ``min_bytes``, ``max_bytes``, ``unique_hosts`` and ``not_found_count``;
* ``mean_bytes``, with its value in ``mean``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    grouping_id,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyfit.operators.ranking import top_k_per_key
from tallyfit.sources.scratch import materialize
from tallyfit.sources.text_files import read_lines
from tallyfit.weblog.records import is_failure, count_not_found, parse_log

# Maximum number of rows in each ranking.
RANKING_SIZES = {
    "statuses": 100,
    "top_hosts": 10,
    "error_paths": 10,
    "not_found_paths": 40,
    "top_not_found": 20,
}


def build_log_overview(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Build all reports for the log file or directory of log files at ``path``."""
    counts = materialize(
        aggregate_request_counts(parse_log(read_lines(spark, path, line_separator))),
        "tallies",
    )
    return build_overview_report(
        rank(candidates(counts)), counts, n_hosts=count("host")
    )


def aggregate_request_counts(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate requests by ``status``, by ``host``, by ``failed_uri`` and overall.

    At most one of these three columns is non-null in each row. ``extra_aggs`` are additional
    aggregate expressions. Supports both batch and streaming DataFrames.
    """
    keys = ["status", "host", "failed_uri"]
    records = records.withColumn("failed_uri", when(is_failure(), col("request_uri")))
    return records.groupingSets([[], *([key] for key in keys)], *keys).agg(
        (grouping_id() == 2 ** len(keys) - 1).alias("is_total"),
        count("*").alias("n"),
        count_not_found(),
        F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"),
        # Sum as double because a few extreme sizes would overflow a bigint.
        F.sum(col("bytes").cast("double")).alias("sum_bytes"),
        *extra_aggs,
    )


def candidates(counts: DataFrame) -> DataFrame:
    """Return one row (``report``, ``item``, ``n``) per ranking and candidate item."""
    missing_uri = when(col("n_not_found") > 0, col("failed_uri"))
    report_columns = {
        "statuses": (col("status").cast("string"), "n"),
        "top_hosts": (col("host"), "n"),
        "error_paths": (col("failed_uri"), "n"),
        "not_found_paths": (missing_uri, "n_not_found"),
        "top_not_found": (missing_uri, "n_not_found"),
    }
    entries = [
        struct(
            lit(report).alias("report"), item.alias("item"), col(count_col).alias("n")
        )
        for report, (item, count_col) in report_columns.items()
    ]
    return counts.select(inline(array(*entries))).dropna(subset="item")


def rank(entries: DataFrame) -> DataFrame:
    """Return the top :func:`candidates` for each report, with their ``rank``."""
    report = col("report")
    order = [
        when(report != "not_found_paths", col("n")).desc(),
        when(report == "statuses", col("item").try_cast("int")),
        "item",
    ]
    max_rank = create_map(
        *(lit(part) for entry in RANKING_SIZES.items() for part in entry)
    )[report]
    ranked = top_k_per_key(entries, max(RANKING_SIZES.values()), ["report"], order)
    return ranked.filter(col("rank") <= max_rank).select("report", "rank", "item", "n")


def build_overview_report(
    rankings: DataFrame, counts: DataFrame, n_hosts: Column
) -> DataFrame:
    """Combine the rankings and scalar metrics. ``n_hosts`` is an aggregate over ``counts``."""

    def get_total(col_name: str) -> Column:
        return F.max(when(col("is_total"), col(col_name)))

    def build_metric(
        report: str, n: Column | None = None, mean: Column | None = None
    ) -> Column:
        return struct(
            lit(report).alias("report"),
            lit(1).alias("rank"),
            lit(n).cast("bigint").alias("n"),
            lit(mean).cast("double").alias("mean"),
        )

    metrics = array(
        build_metric("min_bytes", n=get_total("min_bytes")),
        build_metric("max_bytes", n=get_total("max_bytes")),
        build_metric("mean_bytes", mean=get_total("sum_bytes") / get_total("n")),
        build_metric("unique_hosts", n=n_hosts),
        build_metric("not_found_count", n=zeroifnull(get_total("n_not_found"))),
    )
    metric_rows = counts.agg(metrics.alias("figures")).select(inline("figures"))
    return rankings.unionByName(metric_rows, allowMissingColumns=True)
