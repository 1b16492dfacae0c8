"""Jobs on the raw log lines in ``access_lines``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tallyfit.operators.ranking import count_by, top_k, most_common
from tallyfit.operators.sequences import first_occurrences
from tallyfit.sources import text_files
from tallyfit.sources.scratch import create_scratch_folder
from tallyfit.sources.tables import read_for_parsing, read_table
from tallyfit.weblog import loading, overview, records, redirects, reports

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "access_lines")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_log(_lines(spark, data_dir).drop("log_file"))


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all standard traffic and error reports in one run over the log's text files.

    Gives an overview of response sizes, statuses, top hosts, and failing and missing URIs. The
    table is first written out as text so that the job runs as it would on real server logs.
    """
    text_dir = f"{create_scratch_folder(spark, 'log')}/text"
    text_files.write_lines(read_table(spark, data_dir, "access_lines"), text_dir)
    return overview.build_log_overview(spark, text_dir, line_separator="\n")


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log to text files and read it back with line numbers.

    The file name and line number trace each line to its source. They don't depend on how Spark
    splits the files.
    """
    text_dir = f"{create_scratch_folder(spark, 'log')}/text"
    raw_lines = read_table(spark, data_dir, "access_lines")
    text_files.write_named_files(
        raw_lines, text_dir, file_name="log_file", order_by="line_id"
    )
    lines = text_files.read_numbered_lines(spark, text_dir)
    return lines.select(col("file").alias("log_file"), "line_no", "line")


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line into a typed record, using defaults for unparseable fields.

    No lines are dropped, so the record count always equals the line count.
    """
    return _read_records(spark, data_dir)


def ingest_access_log_strict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load only log files with no malformed lines, and report which files were accepted.

    Use this when rejecting a file is preferable to loading defaults. A size of "-" is malformed.
    """
    work_dir = work_dir or create_scratch_folder(spark, "clean-logs")
    return loading.load_clean_logs(_lines(spark, data_dir), work_dir)


def drop_unparsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records only for lines that contain a parseable request.

    Drops server messages and truncated lines, which would otherwise be counted under the URI "0".
    """
    return records.parse_requests_only(_lines(spark, data_dir).drop("log_file"))


def publish_request_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the log files in batches into a persistent request table, partitioned by day.

    Downstream reports can then prune partitions and skip parsing. Lines without a valid date are
    quarantined.
    """
    table = loading.RequestTable(
        spark, work_dir or create_scratch_folder(spark, "requests")
    )
    for batch in loading.batch_by_file(_lines(spark, data_dir), n_batches=2):
        table.load(batch)
    return table.requests()


def merge_host_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the stored per-host totals from the archive, then merge in batches of log files.

    Each line is counted exactly once, so the job is safe to rerun after files are added or
    appended to.
    """
    totals = loading.HostTotals(
        spark, work_dir or create_scratch_folder(spark, "host-totals")
    )
    totals.load_archive(read_table(spark, data_dir, "request_archive"))
    for batch in loading.batch_by_file(_lines(spark, data_dir), n_batches=2):
        totals.load(batch)
    return totals.table.read()


def export_failed_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export non-200 requests, partitioned by status.

    Each status can then be queried without scanning the others. Rerunning with the same
    ``work_dir`` replaces the export. The output path is logged and is also available from
    ``loading.get_latest_export_path``.
    """
    work_dir = work_dir or create_scratch_folder(spark, "failures")
    exported = loading.export_failures(_read_records(spark, data_dir), work_dir)
    log.info("exported to %s", loading.get_latest_export_path(spark, work_dir))
    return exported


def log_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field falls back to its default, per log file.

    Reports treat defaults as real values, so this shows how much they distort the results.
    """
    return reports.compute_parse_quality(_lines(spark, data_dir))


def dedupe_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the whole log and renumber them in order of first occurrence.

    Removes duplicate deliveries; ``n_copies`` is the number of times each line occurred.
    """
    return first_occurrences(
        read_table(spark, data_dir, "access_lines"), "line_id", "line"
    )


def response_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response size of every line, without parsing the other fields."""
    return _read_records(spark, data_dir).select("line_id", "bytes")


def filter_non_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a non-200 status."""
    return records.filter_by_status(
        _read_records(spark, data_dir), records.is_failure()
    )


def filter_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with status 404."""
    return records.filter_by_status(
        _read_records(spark, data_dir), records.is_not_found()
    )


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean response size, treating missing sizes as 0."""
    return reports.compute_content_size_stats(_read_records(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status."""
    return count_by(_read_records(spark, data_dir), "status")


def top_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent statuses."""
    return most_common(
        status_counts(spark, data_dir), "status", overview.RANKING_SIZES["statuses"]
    )


def statuses_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all statuses by ascending request count.

    Unusual responses and parsing errors show up at the top of the ranking.
    """
    return reports.rank_statuses_by_rarity(_read_records(spark, data_dir))


def host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per host."""
    return count_by(_read_records(spark, data_dir), "host")


def unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct hosts."""
    return _read_records(spark, data_dir).agg(
        count_distinct("host").alias("unique_hosts")
    )


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hosts by request count."""
    return reports.get_top_hosts(_read_records(spark, data_dir))


def frequent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hosts by request count among those with more than 10 requests."""
    return reports.get_top_hosts(_read_records(spark, data_dir), more_than=10)


def error_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure count, 404 count and failure rate of each URI with any failures.

    The rate distinguishes broken URIs from high-traffic ones that fail intermittently.
    """
    return reports.compute_path_failure_stats(_read_records(spark, data_dir))


def top_error_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 URIs with the most non-200 responses."""
    counts = count_by(filter_non_ok(spark, data_dir), "request_uri")
    return most_common(counts, "request_uri", overview.RANKING_SIZES["error_paths"])


def not_found_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404 responses."""
    return _read_records(spark, data_dir).agg(records.count_not_found())


def not_found_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404 responses per URI."""
    return reports.count_not_found_by_path(_read_records(spark, data_dir))


def distinct_not_found_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 40 distinct 404 URIs in alphabetical order."""
    limit = overview.RANKING_SIZES["not_found_paths"]
    return top_k(not_found_path_counts(spark, data_dir), limit, "request_uri")


def top_not_found_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 URIs with the most 404 responses."""
    limit = overview.RANKING_SIZES["top_not_found"]
    return most_common(not_found_path_counts(spark, data_dir), "request_uri", limit)


def not_found_kgrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent 8-character substrings of 404 URIs.

    A substring shared by many of these URIs suggests a moved directory or a common typo.
    """
    return reports.get_top_not_found_substrings(_read_records(spark, data_dir))


def newly_broken_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URIs that returned 200 in the archive but whose latest response is a 404.

    Unlike mistyped URIs, these used to work, so they are good candidates for redirects.
    """
    archive = read_table(spark, data_dir, "request_archive")
    return reports.find_newly_broken_paths(_read_records(spark, data_dir), archive)


def suggest_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a redirect target for each 404 URI.

    The target is the most likely match among successfully served URIs within edit distance 2.
    """
    return redirects.suggestions(_read_records(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which hosts, failing URIs and 404 URIs make up at least 1% of their category.

    Sketches keep memory usage constant regardless of host and URI cardinality. The count error is
    at most 0.05% of the category total.
    """
    return reports.estimate_frequent_items(_read_records(spark, data_dir))
