"""Parse raw log lines into typed request records, and clean archives with duplicates and nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from tallyfit.functions import log_fields
from tallyfit.operators.columns import with_column_once

# Record fields, mapped to the default used when the field is missing.
FIELD_DEFAULTS = {"host": "0", "date": "0", "request_uri": "0", "status": 0, "bytes": 0}
FIELDS = list(FIELD_DEFAULTS)

OK = 200
HTTP_NOT_FOUND = 404


def find_fields(lines: DataFrame) -> DataFrame:
    """Extract the five log fields from ``line`` into new columns, null where missing.

    Supports streaming DataFrames. Spark prunes the extraction of fields unused downstream.
    """
    line = col("line")
    return lines.withColumns(
        {
            "host": log_fields.host(line),
            "date": log_fields.extract_date(line),
            "request_uri": log_fields.request_uri(line),
            "status": log_fields.status(line),
            "bytes": log_fields.extract_response_bytes(line),
        }
    )


def fill_defaults(records: DataFrame) -> DataFrame:
    """Fill nulls with ``"0"`` or 0 in whichever of the five log fields are present."""
    return records.fillna(
        {
            name: FIELD_DEFAULTS[name]
            for name in records.columns
            if name in FIELD_DEFAULTS
        }
    )


def parse_log(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its five parsed fields. Malformed lines are kept and never fail the job."""
    return fill_defaults(find_fields(lines)).drop("line")


def parse_requests_only(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_log`, but drop lines with no parseable request URI."""
    parsed = with_column_once(find_fields(lines), "request_uri", col("request_uri"))
    return fill_defaults(parsed.dropna(subset="request_uri")).drop("line")


def filter_by_status(records: DataFrame, condition: Column) -> DataFrame:
    """Filter freshly parsed records by status without evaluating the status extraction twice."""
    return with_column_once(records, "status", col("status")).filter(condition)


def deduplicate_requests(archive: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request, with ``request_id`` and ``columns``.

    Duplicates match in every column, so a partial hash aggregate collapses them before the shuffle.
    """
    return archive.select("request_id", *columns).distinct()


def count_missing_fields() -> Column:
    """Count each row's nulls among the fields added by :func:`find_fields`."""
    return sum(col(name).isNull().cast("int") for name in FIELDS)


def is_failure() -> Column:
    """Return true for any status other than 200, including redirects and a null status."""
    return ~col("status").eqNullSafe(OK)


def is_not_found() -> Column:
    """Return whether the status is 404, or null if the status is null."""
    return col("status") == HTTP_NOT_FOUND


def request_day() -> Column:
    """Return the UTC date of ``requested_at``."""
    return col("requested_at").cast("date").alias("request_day")


def count_requests() -> Column:
    """Return an aggregate that counts requests."""
    return count("*").alias("n_requests")


def count_failures() -> Column:
    """Return an aggregate that counts non-200 responses."""
    return count_if(is_failure()).alias("n_non_ok")


def count_not_found() -> Column:
    """Return an aggregate that counts 404 responses."""
    return count_if(is_not_found()).alias("n_not_found")


def sum_bytes() -> Column:
    """Return an aggregate that sums response bytes, treating null sizes as 0."""
    return F.sum(zeroifnull("bytes")).alias("total_bytes")
