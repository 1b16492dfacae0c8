"""Independent extractors for five fields of a Common Log Format line.

    host - user [dd/Mon/yyyy:HH:mm:ss -zzzz] "METHOD uri PROTOCOL" status bytes

Each function returns null if its field is missing or invalid, so a malformed field does not affect
the others. If a line has several matches, e.g. when two lines were concatenated, the last match is
used. Whitespace, digit and word character classes are ASCII-only.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    get,
    lit,
    make_dt_interval,
    regexp_extract_all,
    substring,
    substring_index,
    try_make_timestamp_ntz,
    when,
)

# Log date format and its month abbreviations.
DATE_PATTERN = r"\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d [-+]\d{4}"
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

MAX_OFFSET_MINUTES = 18 * 60


def _extract_group(text: Column, pattern: str) -> Column:
    # Null if there is no match. ``nullif(regexp_extract(...), '')`` would search twice in a filter.
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def _extract_after_last(
    line: Column, delimiter: str, pattern: str, nth_last: int = 1
) -> Column:
    """Extract the capture group of ``pattern`` after the last ``delimiter`` followed by a match.

    In a well-formed line this is the ``nth_last`` delimiter, the last possible candidate. Trying it
    first halves the work; only the few irregular lines fall back to a full scan.
    """
    # With too few delimiters, substring_index returns the whole string. The "#" prefix prevents a
    # false match in that case, since no pattern can start with it.
    expected_suffix = substring_index(concat(lit("#"), line), delimiter, -nth_last)
    fallback_match = _extract_group(line, rf"(?s)^.*{re.escape(delimiter)}{pattern}")
    return coalesce(_extract_group(expected_suffix, rf"(?s)^{pattern}"), fallback_match)


def host(line: Column) -> Column:
    """Extract the token at the start of the line, if it is followed by whitespace."""
    return _extract_group(line, r"^(\S+)\s")


def extract_date(line: Column) -> Column:
    """Extract the last bracketed string in the log date format, without validating the date."""
    return _extract_after_last(line, "[", rf"({DATE_PATTERN})\]")


def request_uri(line: Column) -> Column:
    """Extract the token after the last quoted method, stopping at the line's last quote if reached.

    The regex alternation keeps matching linear on a long URI with no closing quote.
    """
    return _extract_after_last(
        line, '"', r'\w+\s+((?>\S+)(?=[^"]*")|\S+(?="))', nth_last=2
    )


def _extract_response(line: Column) -> Column:
    """Extract the rest of the line from the last token that follows a quote and whitespace."""
    return _extract_after_last(line, '"', r"\s+(\S.*)")


def status(line: Column) -> Column:
    """Extract the first token after the request, if it is all digits and fits in an int."""
    return _extract_group(_extract_response(line), r"^(\d+)(?!\S)").try_cast("int")


def extract_response_bytes(line: Column) -> Column:
    """Extract the token ending the line after the status, if it is all digits and fits in a bigint."""
    return _extract_group(_extract_response(line), r"\s(\d+)\z").try_cast("bigint")


def parse_utc_timestamp(log_date: Column) -> Column:
    """Parse a log date into a UTC ``timestamp_ntz``, or null if the date or time is invalid.

    Fields are parsed by position because Spark's datetime parser matches months case-insensitively
    and depends on the session's parser policy.
    """

    def parse_int(start: int, length: int = 2) -> Column:
        return substring(log_date, start, length).try_cast("int")

    year = parse_int(8, 4)
    second = parse_int(19)
    offset_minute = parse_int(25)
    month = array_position(lit(MONTHS), substring(log_date, 4, 3)).cast("int")
    local_time = try_make_timestamp_ntz(
        year, month, parse_int(1), parse_int(13), parse_int(16), second
    )
    offset = parse_int(23) * 60 + offset_minute
    minutes_to_utc = when(substring(log_date, 22, 1) == "-", offset).otherwise(-offset)
    is_valid = (
        (year > 0)
        & (second < 60)
        & (offset_minute < 60)
        & (offset <= MAX_OFFSET_MINUTES)
    )
    return when(is_valid, local_time + make_dt_interval(mins=minutes_to_utc))
