"""Sessionization: split each host's requests into sessions at gaps longer than a timeout.

Time is divided into buckets the length of the timeout. A host's requests within one bucket always
belong to the same session, so they are pre-aggregated into one *span*. Only spans are sorted, and
with a 30-minute timeout even the busiest host has at most 48 spans per day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from tallyfit.functions.clock import time_bucket_index, time_bucket_start
from tallyfit.operators.columns import sum_columns
from tallyfit.operators.running import with_running_total
from tallyfit.weblog.records import deduplicate_requests, count_requests, sum_bytes

SESSION_TIMEOUT = timedelta(minutes=30)
HOUR = timedelta(hours=1)


def has_host_and_time() -> Column:
    """Return whether a request has the host and timestamp required for sessionization."""
    return col("host").isNotNull() & col("requested_at").isNotNull()


def aggregate_session_spans(
    requests: DataFrame, max_gap: timedelta, *extra: Column
) -> DataFrame:
    """Compute ``started_at``, ``ended_at``, totals and ``extra`` aggregates per host and time bucket."""
    if max_gap < timedelta(seconds=1) or max_gap.microseconds:
        raise ValueError("max_gap must be a positive number of whole seconds")
    bucket = time_bucket_index(col("requested_at"), max_gap).alias("_slot")
    spans = requests.groupBy("host", bucket).agg(
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        count_requests(),
        sum_bytes(),
        *extra,
    )
    return spans.drop("_slot")


def join_spans(spans: DataFrame, max_gap: timedelta, *extra: Column) -> DataFrame:
    """Merge each host's spans into sessions where they overlap or are at most ``max_gap`` apart."""
    host_window = Window.partitionBy("host").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("started_at") > prev_max_end + lit(max_gap)
    numbered_spans = spans.withColumn("_follows_gap", is_new_session).withColumn(
        "_visit", count_if("_follows_gap").over(host_window)
    )
    sessions = numbered_spans.groupBy("host", "_visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *sum_columns("n_requests", "total_bytes"),
        *extra,
    )
    return sessions.drop("_visit")


def sessionize_requests(
    archive: DataFrame, max_gap: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Return each session's start and end times, request count, bytes, and entry and exit URIs."""
    requests = deduplicate_requests(
        archive.filter(has_host_and_time()),
        "host",
        "requested_at",
        "request_uri",
        "bytes",
    )
    request = struct("requested_at", "request_id", "request_uri")
    spans = aggregate_session_spans(
        requests, max_gap, F.min(request).alias("first"), F.max(request).alias("last")
    )
    return join_spans(
        spans,
        max_gap,
        F.min("first")["request_uri"].alias("entry_uri"),
        F.max("last")["request_uri"].alias("exit_uri"),
    )


def count_concurrent_sessions(
    archive: DataFrame, max_gap: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Compute hourly active sessions, peak concurrency and the time the peak is first reached.

    A session is active from its first request to its last, inclusive. Hours with no active session
    are omitted. Only session start and end timestamps are sorted, regardless of session length.
    """
    # Duplicate requests don't change session boundaries, so deduplication is unnecessary.
    sessions = join_spans(
        aggregate_session_spans(archive.filter(has_host_and_time()), max_gap), max_gap
    )
    boundaries = (
        sessions.select(posexplode(array("started_at", "ended_at")).alias("end", "at"))
        .groupBy("at")
        .agg(F.sum(1 - col("end")).alias("starts"), F.sum("end").alias("ends"))
    )
    running_counts = with_running_total(
        boundaries, "left_open", col("starts") - col("ends"), [], ["at"]
    )
    n_active = col("left_open") + col("ends")
    hourly_stats = running_counts.groupBy(
        time_bucket_index(col("at"), HOUR).alias("hour")
    ).agg(
        min_by(n_active - col("starts"), "at").alias("carried_in"),
        max_by("left_open", "at").alias("carried_out"),
        F.sum("starts").alias("starts"),
        F.max(n_active).alias("peak"),
        F.min(struct(-n_active, "at"))["at"].alias("reached_at"),
    )

    # Forward-fill active sessions into hours with no start or end. The window has one row per hour.
    hour = col("hour")
    carried_out = col("carried_out")
    fill_until = when(
        carried_out > 0, lead(hour).over(Window.orderBy(hour)) - 1
    ).otherwise(hour)
    hours = hourly_stats.withColumn("until", fill_until).withColumn(
        "each", explode(sequence(hour, "until"))
    )
    hour_start = time_bucket_start(col("each"), HOUR)
    is_filled = col("each") > hour
    peaks_at_start = is_filled | (col("peak") == col("carried_in"))
    n_sessions = col("carried_in") + col("starts")
    return hours.select(
        hour_start.alias("hour_start"),
        when(is_filled, carried_out).otherwise(n_sessions).alias("n_visits"),
        when(is_filled, carried_out).otherwise(col("peak")).alias("peak_visits"),
        when(peaks_at_start, hour_start).otherwise(col("reached_at")).alias("peak_at"),
    )
