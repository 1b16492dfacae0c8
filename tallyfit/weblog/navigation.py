"""Clickstream analysis of how hosts navigate the site.

Each report takes an archive of requests and excludes those without a host or timestamp. A host's
requests are ordered by timestamp, then by ``request_id``. A *page view* is a request with status
200 for a URI that ends in ``/`` or ``.html``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when

from tallyfit.functions.clock import interval_to_seconds
from tallyfit.operators.columns import sum_columns
from tallyfit.operators.ranking import count_by
from tallyfit.operators.running import with_previous, with_row_number
from tallyfit.operators.sequences import get_last_two_entries
from tallyfit.weblog.records import (
    HTTP_NOT_FOUND,
    deduplicate_requests,
    fill_defaults,
    is_failure,
    is_not_found,
    count_requests,
)
from tallyfit.weblog.sessions import SESSION_TIMEOUT, has_host_and_time

REQUEST_ORDER = ["requested_at", "request_id"]


def _is_page_view() -> Column:
    uri = col("request_uri")
    return ~is_failure() & (uri.endswith("/") | uri.endswith(".html"))


def _get_requests_after_page_views(archive: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return requests made within ``max_gap`` of their host's previous ``page`` view."""
    requests = deduplicate_requests(
        archive.filter(has_host_and_time()),
        "host",
        "requested_at",
        "request_uri",
        "status",
    )
    page = when(_is_page_view(), struct("requested_at", "request_uri"))
    with_prev_page = with_previous(requests, "page", page, ["host"], REQUEST_ORDER)
    return with_prev_page.filter(
        col("requested_at") <= col("page.requested_at") + lit(max_gap)
    )


def broken_link_sources(
    archive: DataFrame, max_gap: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Count 404s and affected hosts by missing URI and the page the host last viewed."""
    is_broken_link = is_not_found() & col("request_uri").isNotNull()
    broken_links = _get_requests_after_page_views(
        archive.filter(_is_page_view() | is_broken_link), max_gap
    ).filter(is_broken_link)
    source_uri = col("page.request_uri")
    missing_uri = col("request_uri")
    return (
        count_by(
            broken_links,
            source_uri.alias("source_uri"),
            missing_uri.alias("missing_uri"),
            "host",
        )
        .groupBy("source_uri", "missing_uri")
        .agg(*sum_columns("n"), count("*").alias("n_hosts"))
    )


def page_transitions(
    archive: DataFrame, max_gap: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Count page-to-page transitions, with the mean dwell time on the source page in seconds."""
    transitions = _get_requests_after_page_views(
        archive.filter(_is_page_view()), max_gap
    )
    dwell_seconds = interval_to_seconds(col("requested_at") - col("page.requested_at"))
    return transitions.groupBy(
        col("page.request_uri").alias("from_uri"), col("request_uri").alias("to_uri")
    ).agg(count("*").alias("n"), avg(dwell_seconds).alias("mean_stay_s"))


def count_exit_paths(archive: DataFrame) -> DataFrame:
    """Count hosts by their last two URIs, including how many exited on a 404."""
    requests = archive.filter(has_host_and_time()).select(
        "host", *REQUEST_ORDER, "request_uri", "status"
    )
    exit_paths = get_last_two_entries(
        fill_defaults(requests), "host", REQUEST_ORDER
    ).dropna(subset="before_last")
    return exit_paths.groupBy(
        col("before_last.request_uri").alias("previous_uri"),
        col("last.request_uri").alias("exit_uri"),
    ).agg(
        count("*").alias("n_hosts"),
        count_if(col("last.status") == HTTP_NOT_FOUND).alias("n_not_found"),
    )


def get_first_uri_visits(archive: DataFrame) -> DataFrame:
    """Return each host's distinct URIs, numbered by ``step`` in order of first request."""
    valid_requests = archive.filter(
        has_host_and_time() & col("request_uri").isNotNull()
    )
    first_visits = (
        deduplicate_requests(valid_requests, "host", "requested_at", "request_uri")
        .groupBy("host", "request_uri")
        .agg(F.min(struct(*REQUEST_ORDER)).alias("first"), count_requests())
        .select("host", "request_uri", "first.*", "n_requests")
    )
    return with_row_number(first_visits, "step", ["host"], REQUEST_ORDER).select(
        "host",
        "request_uri",
        "step",
        col("requested_at").alias("first_at"),
        "n_requests",
    )
