"""Jobs on the typed requests in ``request_archive``."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.sources.scratch import create_scratch_folder
from tallyfit.sources.stored_table import StoredTable
from tallyfit.sources.tables import read_table
from tallyfit.weblog import audience, forecast, navigation, sessions, traffic


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_archive")


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct hosts, failures and bytes per day."""
    return traffic.compute_daily_traffic(_read_archive(spark, data_dir))


def hourly_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's error rate alongside the rate over the preceding 24 hours.

    A rate far above this trailing baseline indicates an incident.
    """
    return traffic.compute_hourly_error_rates(_read_archive(spark, data_dir))


def daily_top_not_found_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 URIs with the most 404 responses for each day.

    The distinct host count distinguishes a broken link from a single client retrying.
    """
    return traffic.get_daily_top_not_found_paths(_read_archive(spark, data_dir))


def content_size_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean, and exact median and p99 of response size per status.

    The mean is reported both with null sizes treated as 0 and excluded, since the two can differ.
    """
    return traffic.compute_size_stats_by_status(_read_archive(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response size per day.

    A sketch avoids the sort required for exact percentiles; the rank error is at most 0.1%.
    """
    return traffic.estimate_daily_size_percentiles(_read_archive(spark, data_dir))


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's traffic, distinct URIs, top URI, and first and last request times."""
    return traffic.build_host_profiles(_read_archive(spark, data_dir))


def host_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's peak requests per minute, to help detect crawlers and request floods."""
    return traffic.compute_host_peak_rates(_read_archive(spark, data_dir))


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic and distinct hosts at each level of the site's directory tree.

    Shows which sections of the site get the most traffic and the most 404s.
    """
    return traffic.compute_directory_rollup(_read_archive(spark, data_dir))


def new_and_returning_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and cumulative distinct hosts per day."""
    return traffic.count_new_and_returning_hosts(_read_archive(spark, data_dir))


def approx_unique_hosts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct hosts from stored daily sketches.

    Distinct counts aren't additive across days, but sketches can be merged, with about 1% error.
    """
    sketches = StoredTable(
        spark, work_dir or create_scratch_folder(spark, "host-sketches")
    )
    sketches.replace(audience.daily_host_sketches(_read_archive(spark, data_dir)))
    return audience.estimate_distinct_hosts(sketches.read())


def late_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lateness of out-of-order requests per day.

    Shows how long to wait for late-arriving data before finalizing a day's metrics.
    """
    return traffic.summarize_late_requests(_read_archive(spark, data_dir))


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's requests, splitting on inactivity gaps of more than 30 minutes."""
    return sessions.sessionize_requests(_read_archive(spark, data_dir))


def concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions and peak concurrent sessions per hour.

    Server capacity should be based on the peak rather than the hourly total.
    """
    return sessions.count_concurrent_sessions(_read_archive(spark, data_dir))


def broken_link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which pages contain broken links from the page view preceding each 404."""
    return navigation.broken_link_sources(_read_archive(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and the mean dwell time before each transition."""
    return navigation.page_transitions(_read_archive(spark, data_dir))


def path_before_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosts by their last two requested URIs, and how many of them exited on a 404.

    Exits on a 404 suggest that a broken link is causing drop-off.
    """
    return navigation.count_exit_paths(_read_archive(spark, data_dir))


def host_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's distinct URIs, numbered in order of first visit."""
    return navigation.get_first_uri_visits(_read_archive(spark, data_dir))


def path_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each URI's next-day request count with a model trained on 7-day windows.

    Useful for deciding what to cache. Forecasts aren't clipped, so they can be negative.
    """
    return forecast.forecast_demand(_read_archive(spark, data_dir))
