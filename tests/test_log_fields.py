"""Tests for log line parsing. All lines, including the malformed ones, are synthetic."""

import random
import re
from datetime import datetime

from pyspark.sql.functions import col

from tallyfit.functions.log_fields import parse_utc_timestamp
from tallyfit.sources.tables import create_local_dataframe
from tallyfit.weblog.overview import build_log_overview
from tallyfit.weblog.records import FIELDS, find_fields, parse_log, parse_requests_only
from tests.hostile_tables import generate_log_line
from tests.support import assert_rows, make_lines_df

T = "01/Jul/1995:00:00:01 -0400"

TYPICAL_CASES = {
    f'a - - [{T}] "GET /index.html HTTP/1.0" 200 1000': (
        "a",
        T,
        "/index.html",
        200,
        1000,
    ),
    f'a - - [{T}] "GET /gone.html HTTP/1.0" 404 -': ("a", T, "/gone.html", 404, 0),
    f'a - - [{T}] "GET /logo.gif HTTP/1.0" 304 0': ("a", T, "/logo.gif", 304, 0),
    f'b - - [{T}] "GET /gone.html" 404 100': ("b", T, "/gone.html", 404, 100),
    f'b - - [{T}] "POST /find?q=1 HTTP/1.0" 200 400': ("b", T, "/find?q=1", 200, 400),
    f'c - - [{T}] "GET /my file.html HTTP/1.0" 404 100': ("c", T, "/my", 404, 100),
    f'c - - [{T}] "GET" 400 -': ("c", T, "0", 400, 0),
    "truncated": ("0", "0", "0", 0, 0),
}

EDGE_CASES = {
    "": ("0", "0", "0", 0, 0),
    ' a "GET /x" 200 5': ("0", "0", "/x", 200, 5),
    'a\t"GET\t/x"\t200\t5': ("a", "0", "/x", 200, 5),
    'a "GET /x" OK 1000': ("a", "0", "/x", 0, 1000),
    'a "GET /x" 200': ("a", "0", "/x", 200, 0),
    'a "GET /x" 200 5 ': ("a", "0", "/x", 200, 0),
    'a "GET /x" 200 3000000000': ("a", "0", "/x", 200, 3000000000),
    'a "GET /x" 2147483648 9223372036854775808': ("a", "0", "/x", 0, 0),
    'a "GET /x" 200 5 "-" "agent 2"': ("a", "0", "2", 0, 0),
    'a "GET /x"y" 200 5': ("a", "0", '/x"y', 200, 5),
    'a "GET /x" 200 5b "GET /y" 404 6': ("a", "0", "/y", 404, 6),
    'GET /x" 200 5': ("GET", "0", "0", 200, 5),
    'a "GET /' + "x" * 200_000: ("a", "0", "0", 0, 0),
}


def reference_parse_line(line):
    """Parse the five log fields with an unoptimized reference implementation."""

    def find_last_match(pattern):
        matches = list(re.finditer(f"(?={pattern})", line, re.ASCII | re.DOTALL))
        return matches[-1] if matches else None

    def parse_int(match, bits):
        is_number = match and re.fullmatch("[0-9]+", match[1])
        return int(match[1]) if is_number and int(match[1]) < 2**bits else None

    host = find_last_match(r"^(\S+)\s")
    date = find_last_match(r"\[(\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d [-+]\d{4})\]")
    uri = find_last_match(r'"\w+\s+(\S+).*"')
    status = find_last_match(r'"\s+(\S+)')
    last_token = find_last_match(r"\s(\S+)\Z")
    size = (
        last_token
        if status and last_token and last_token.start(1) > status.start(1)
        else None
    )
    string_fields = [match and match[1] for match in (host, date, uri)]
    return (*string_fields, parse_int(status, 31), parse_int(size, 63))


def test_missing_fields_default_independently(spark):
    cases = TYPICAL_CASES | EDGE_CASES
    records_df = parse_log(make_lines_df(spark, cases, "access_lines")).drop("log_file")
    assert_rows(
        records_df, [(i, *fields) for i, fields in enumerate(cases.values(), start=1)]
    )


def test_fields_match_reference_parser_on_fuzzed_lines(spark):
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        " ",
        " ",
        "\t",
        "GET",
        "/x",
        "200",
        "7",
        "#",
        "[",
        f"[{T}]",
        "\n",
    ]
    lines = [generate_log_line(rng) for _ in range(5000)]
    lines += ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(15000)]
    parsed_df = find_fields(make_lines_df(spark, lines, "access_lines")).select(
        "line", *FIELDS
    )
    assert_rows(parsed_df, [(line, *reference_parse_line(line)) for line in lines])


def test_literal_zero_uri_is_not_treated_as_missing(spark):
    lines_df = make_lines_df(
        spark, ['a "GET 0" 200 5', 'a "GET" 400 -'], "access_lines"
    )
    assert_rows(
        parse_requests_only(lines_df).select("line_id", "request_uri"), [(1, "0")]
    )


def test_only_valid_timestamps_are_converted_to_utc(spark):
    cases = {
        "29/Feb/2024:19:00:13 -0500": datetime(2024, 3, 1, 0, 0, 13),
        "01/Jan/2024:05:00:00 +0545": datetime(2023, 12, 31, 23, 15),
        "10/Mar/2024:02:30:00 -0000": datetime(2024, 3, 10, 2, 30),
        "10/Mar/2024:00:00:00 -0030": datetime(2024, 3, 10, 0, 30),
        "02/Mar/2024:00:00:00 +1800": datetime(2024, 3, 1, 6),
        "02/Mar/2024:00:00:00 +1801": None,
        "02/Mar/2024:00:00:00 +0060": None,
        "29/Feb/2023:00:00:00 -0500": None,
        "00/Mar/2024:00:00:00 -0500": None,
        "01/MAR/2024:00:00:00 -0500": None,
        "01/Mar/0000:00:00:00 -0500": None,
        "01/Mar/2024:24:00:00 -0500": None,
        "01/Mar/2024:23:59:60 -0500": None,
        "0": None,
    }
    dates_df = create_local_dataframe(spark, [(date,) for date in cases], "date string")
    assert_rows(
        dates_df.withColumn("time", parse_utc_timestamp(col("date"))), cases.items()
    )


def test_build_log_overview(spark, tmp_path):
    (tmp_path / "access.log").write_bytes("\r\n".join(TYPICAL_CASES).encode())
    rankings = {
        "statuses": [("404", 3), ("200", 2), ("0", 1), ("304", 1), ("400", 1)],
        "top_hosts": [("a", 3), ("b", 2), ("c", 2), ("0", 1)],
        "error_paths": [("/gone.html", 2), ("0", 2), ("/logo.gif", 1), ("/my", 1)],
        "not_found_paths": [("/gone.html", 2), ("/my", 1)],
        "top_not_found": [("/gone.html", 2), ("/my", 1)],
        "min_bytes": [(None, 0)],
        "max_bytes": [(None, 1000)],
        "unique_hosts": [(None, 4)],
        "not_found_count": [(None, 3)],
    }
    expected = [
        (report, rank, item, n, None)
        for report, items in rankings.items()
        for rank, (item, n) in enumerate(items, start=1)
    ]
    overview_df = build_log_overview(spark, str(tmp_path / "access.log"))
    assert_rows(overview_df, [*expected, ("mean_bytes", 1, None, None, 200.0)])
