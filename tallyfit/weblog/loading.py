"""Load log lines (``line_id``, ``log_file``, ``line``) into stored tables.

Incremental tables track the loaded line range of each log file in a manifest. Batches can therefore
arrive out of order, overlap or be rerun after an interruption, and only newly appended lines are
loaded. A file with lines inserted anywhere other than at its end is rejected.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyfit.errors import StoredStateError
from tallyfit.functions import log_fields
from tallyfit.operators.columns import sum_columns
from tallyfit.operators.joins import broadcast_if_small
from tallyfit.operators.strict_loads import load_clean_files, require_valid_lines
from tallyfit.sources.scratch import materialize
from tallyfit.sources.stored_table import AggregateTable, StoredTable
from tallyfit.weblog.records import (
    FIELDS,
    deduplicate_requests,
    fill_defaults,
    find_fields,
    is_failure,
    is_not_found,
    count_missing_fields,
    count_not_found,
    count_requests,
    parse_log,
    request_day,
    sum_bytes,
)

LOAD_MANIFEST_SCHEMA = (
    "log_file string, n_lines bigint, first_line_id bigint, last_line_id bigint"
)


def parse_log_strictly(lines: DataFrame) -> DataFrame:
    """Parse log lines, raising ``MalformedLineError`` if any line is missing a field."""
    parsed = find_fields(lines)
    require_valid_lines(parsed, count_missing_fields() > 0)
    return parsed.drop("line")


def load_clean_logs(lines: DataFrame, path: str) -> DataFrame:
    """Load the files that have no missing fields and return a report covering all files."""
    error_conditions = {"n_bad": count_missing_fields() > 0}
    return load_clean_files(
        lines, "log_file", find_fields, error_conditions, ["line_id", *FIELDS], path
    )


def export_failures(records: DataFrame, path: str) -> DataFrame:
    """Write non-200 records partitioned by status, replacing any previous export."""
    export = StoredTable(records.sparkSession, path, partition_by="status")
    export.replace(records.filter(is_failure()).withColumn("not_found", is_not_found()))
    return export.read()


def get_latest_export_path(spark: SparkSession, path: str) -> str:
    """Return the latest export directory under ``path`` (plain Parquet, partitioned by status)."""
    export_dirs = StoredTable(spark, path).current_folders()
    if not export_dirs:
        raise StoredStateError(f"nothing has been exported to {path}")
    return export_dirs[-1]


def batch_by_file(lines: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the lines into ``n_batches``, keeping each log file within a single batch."""
    bucket = pmod(xxhash64("log_file"), lit(n_batches))
    return [lines.filter(bucket == batch_id) for batch_id in range(n_batches)]


def _get_new_lines(
    lines: DataFrame, files: Collection[str] | None, manifest: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the lines after those recorded in ``manifest`` and their per-file manifest entries."""
    if files is not None:
        lines = lines.filter(col("log_file").isin(list(files)))
    loaded_ranges = manifest.groupBy("log_file").agg(
        F.sum("n_lines").alias("n_loaded"),
        F.min("first_line_id").alias("loaded_from"),
        F.max("last_line_id").alias("loaded_to"),
    )
    lines = lines.join(broadcast_if_small(loaded_ranges), "log_file", "left")
    line_id = col("line_id")
    is_new = col("loaded_to").isNull() | (line_id > col("loaded_to"))
    is_changed = (count_if(~is_new) > F.max("n_loaded")) | (
        F.min(line_id) < F.max("loaded_from")
    )
    file_stats = lines.groupBy("log_file").agg(
        count_if(is_new).alias("n_lines"),
        F.min(when(is_new, line_id)).alias("first_line_id"),
        F.max(line_id).alias("last_line_id"),
        is_changed.alias("is_changed"),
    )
    file_stats = materialize(file_stats, "receipts")
    if changed := file_stats.filter("is_changed").first():
        raise StoredStateError(
            f"{changed.log_file} has new lines among those already loaded"
        )
    new_lines = lines.filter(is_new).select("line_id", "log_file", "line")
    return new_lines, file_stats.filter("n_lines > 0").drop("is_changed")


class RequestTable:
    """Parsed requests, partitioned by UTC request date rather than log file date.

    Lines without a valid date are quarantined with their raw text in a separate partition, so each
    batch is written in a single pass and a single commit.
    """

    COLUMNS = [
        "line_id",
        "request_day",
        "requested_at",
        "host",
        "request_uri",
        "status",
        "bytes",
    ]

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, partition_by="request_day")

    def load(self, lines: DataFrame, files: Collection[str] | None = None) -> None:
        """Append new lines from ``files`` (default: all). Existing partitions keep their rows."""
        new_lines, manifest_entries = _get_new_lines(
            lines, files, self.table.receipts(LOAD_MANIFEST_SCHEMA)
        )
        if self.table.exists() and manifest_entries.isEmpty():
            return
        records = fill_defaults(find_fields(new_lines))
        timestamped = records.withColumn(
            "requested_at", log_fields.parse_utc_timestamp(col("date"))
        )
        undated = when(col("requested_at").isNull(), struct("log_file", "line"))
        rows = timestamped.select("*", request_day()).select(
            *self.COLUMNS, undated.alias("undated")
        )
        self.table.append(rows, receipts=manifest_entries)

    def requests(self) -> DataFrame:
        return (
            self.table.read()
            .filter(col("request_day").isNotNull())
            .select(self.COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        return (
            self.table.read()
            .filter(col("request_day").isNull())
            .select("line_id", "undated.*")
        )


class HostTotals:
    """Request, 404 and byte totals per host. ``is_new`` flags hosts absent from the archive."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AggregateTable(spark, path, _merge_host_totals)

    def load_archive(self, archive: DataFrame) -> None:
        """Backfill the totals from the archive, unless it has already been loaded."""
        requests = fill_defaults(
            deduplicate_requests(archive, "host", "status", "bytes")
        )
        self.table.merge(_compute_host_totals(requests, is_new=False), ["archive"])

    def load(self, lines: DataFrame, files: Collection[str] | None = None) -> None:
        """Upsert host totals, adding the new lines from ``files`` (default: all)."""
        new_lines, manifest_entries = _get_new_lines(
            lines, files, self.table.receipts(LOAD_MANIFEST_SCHEMA)
        )
        if not self.table.exists() or not manifest_entries.isEmpty():
            self.table.merge(
                _compute_host_totals(parse_log(new_lines), is_new=True),
                receipts=manifest_entries,
            )


def _compute_host_totals(records: DataFrame, is_new: bool) -> DataFrame:
    totals = records.groupBy("host").agg(
        count_requests(), count_not_found(), sum_bytes()
    )
    return totals.withColumn("is_new", lit(is_new))


def _merge_host_totals(totals: DataFrame) -> DataFrame:
    metrics = sum_columns("n_requests", "n_not_found", "total_bytes")
    return totals.groupBy("host").agg(*metrics, bool_and("is_new").alias("is_new"))
