"""Tests for loading log files into stored tables. All log lines are synthetic."""

from datetime import date, datetime

import pytest

from tallyfit.errors import MalformedLineError, StoredStateError
from tallyfit.weblog.loading import (
    HostTotals,
    RequestTable,
    get_latest_export_path,
    export_failures,
    load_clean_logs,
    parse_log_strictly,
)
from tallyfit.weblog.records import parse_log
from tests.support import (
    Stopped,
    assert_rows,
    collect_sorted_rows,
    interrupt_at_commit,
    table,
)


def line(host, day, status=200, size="10"):
    return f'{host} - - [{day:02}/Mar/2024:12:00:00 +0000] "GET /x HTTP/1.1" {status} {size}'


@pytest.fixture
def lines(spark):
    rows = [
        (1, "first.log", line("old", 1)),
        (2, "second.log", line("new", 2, 404, "-")),
        (3, "second.log", line("old", 1)),
        (4, "second.log", "worker restarted"),
        (5, "third.log", line("new", 3, 302, "0")),
    ]
    return table(spark, "access_lines", rows)


def test_strict_parsing_reports_first_malformed_line(lines):
    with pytest.raises(MalformedLineError, match="line 2 .*404 -"):
        parse_log_strictly(lines.filter("log_file = 'second.log'"))
    assert parse_log_strictly(lines.filter("log_file = 'third.log'")).count() == 1


def test_load_skips_files_with_malformed_lines(spark, lines, tmp_path):
    load_clean_logs(lines, str(tmp_path))
    assert_rows(
        spark.read.parquet(str(tmp_path / "records")).select("line_id"), [(1,), (5,)]
    )


def test_request_load_handles_late_overlapping_and_interrupted_batches(
    spark, lines, tmp_path
):
    RequestTable(spark, str(tmp_path)).load(lines, ["first.log", "third.log"])
    with pytest.raises(Stopped), interrupt_at_commit(1):
        RequestTable(spark, str(tmp_path)).load(lines, ["second.log"])

    request_table = RequestTable(spark, str(tmp_path))
    for files in (["second.log", "first.log"], ["second.log"]):
        request_table.load(lines, files)
    expected = [
        (line_id, date(2024, 3, day))
        for line_id, day in [(1, 1), (2, 2), (3, 1), (5, 3)]
    ]
    assert_rows(request_table.requests().select("line_id", "request_day"), expected)
    assert_rows(request_table.quarantine(), [(4, "second.log", "worker restarted")])
    assert list(tmp_path.glob("data/*/request_day=2024-03-01/*.parquet"))


def test_host_totals_count_each_file_exactly_once(spark, lines, tmp_path):
    request = (7, "old", datetime(2024, 1, 1), "/x", 404, None)
    archive_df = table(spark, "request_archive", [request, request])
    HostTotals(spark, str(tmp_path)).load_archive(archive_df)
    with pytest.raises(Stopped), interrupt_at_commit(2):
        for files in (["third.log"], ["second.log"]):
            HostTotals(spark, str(tmp_path)).load(lines, files)

    host_totals = HostTotals(spark, str(tmp_path))
    host_totals.load_archive(archive_df)
    for files in (
        ["third.log"],
        ["first.log", "second.log", "third.log"],
        ["first.log"],
    ):
        host_totals.load(lines, files)
    expected = [
        ("old", 3, 1, 20, False),
        ("new", 2, 1, 0, True),
        ("worker", 1, 0, 0, True),
    ]
    assert_rows(host_totals.table.read(), expected)


def test_export_replaces_previous_export(spark, lines, tmp_path):
    records_df = parse_log(lines)
    assert export_failures(records_df, str(tmp_path)).count() == 3
    second_export_df = export_failures(records_df.filter("line_id <= 2"), str(tmp_path))
    assert_rows(
        second_export_df.select("line_id", "status", "not_found"), [(2, 404, True)]
    )
    assert all("/status=404/" in file for file in second_export_df.inputFiles())
    parquet_df = spark.read.parquet(get_latest_export_path(spark, str(tmp_path)))
    assert_rows(
        parquet_df.select(second_export_df.columns),
        collect_sorted_rows(second_export_df),
    )


def test_incremental_load_ingests_appended_lines_and_rejects_rewritten_files(
    spark, tmp_path
):
    def make_log_df(line_ids):
        return table(
            spark, "access_lines", [(n, "today.log", line("a", 1)) for n in line_ids]
        )

    request_table = RequestTable(spark, str(tmp_path / "requests"))
    host_totals = HostTotals(spark, str(tmp_path / "totals"))
    for target in (request_table, host_totals):
        for n_lines in (100, 200, 100):
            target.load(make_log_df(range(0, 2 * n_lines, 2)))
        with pytest.raises(StoredStateError, match="today.log"):
            target.load(make_log_df(range(400)))
    assert_rows(
        request_table.requests().select("line_id"), [(n,) for n in range(0, 400, 2)]
    )
    assert_rows(host_totals.table.read(), [("a", 200, 0, 2000, True)])
    assert not any(
        "today.log" in entry.read_text() for entry in tmp_path.glob("*/journal/*.json")
    )
