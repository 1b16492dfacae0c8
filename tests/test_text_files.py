import gzip

import pytest

from tallyfit.operators import joins
from tallyfit.plans import access_log, models
from tallyfit.sources.tables import table_path
from tallyfit.sources.text_files import (
    read_first_lines,
    read_numbered_lines,
    write_lines,
)
from tests.expected_sql import EXPECTED_SQL_BY_JOB
from tests.support import assert_matches_sql, assert_rows, make_lines_df, table


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_only_lf_and_cr_terminate_lines(spark, tmp_path):
    (tmp_path / "a b+c%20.log").write_bytes(
        'one\r\n\n "two" \rthree\x0b\u2028\x85\nlast'.encode()
    )
    (tmp_path / "z.log.gz").write_bytes(gzip.compress(b"packed\n"))
    (tmp_path / "nothing.log").touch()
    lines = ["one", "", ' "two" ', "three\x0b\u2028\x85", "last"]
    expected = [("a b+c%20.log", i, i, line) for i, line in enumerate(lines, start=1)]
    expected.append(("z.log.gz", 1, 6, "packed"))
    assert_rows(read_numbered_lines(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_line_numbers_are_independent_of_input_splits(
    spark, tmp_path, tiny_splits, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    lines = [f"{i} " + "é" * (3000 if i == 100 else i % 7) for i in range(1000)]
    for file_name in ("a.log", "b.log"):
        (tmp_path / file_name).write_bytes("\r\n".join(lines).encode())
    expected = [
        (file_name, i, offset + i, line)
        for file_name, offset in (("a.log", 0), ("b.log", 1000))
        for i, line in enumerate(lines, start=1)
    ]
    assert_rows(read_numbered_lines(spark, str(tmp_path)), expected)


def test_round_trip_preserves_line_order(spark, tmp_path, many_partitions):
    lines = [f"line {i}" if i % 9 else "" for i in range(500)]
    write_lines(
        make_lines_df(spark, lines).repartition(5), str(tmp_path / "text"), "line_id"
    )
    assert len(list((tmp_path / "text").glob("part-*"))) > 1
    numbered_df = read_numbered_lines(spark, str(tmp_path / "text"))
    assert_rows(numbered_df.select("line_id", "line"), enumerate(lines, start=1))


@pytest.mark.parametrize("folder", ["parts", "file=big.log"])
def test_part_files_sort_numerically_beyond_five_digits(spark, tmp_path, folder):
    part_numbers = ["00001", "20000", "100000"]
    (tmp_path / folder).mkdir()
    for number in part_numbers:
        (tmp_path / folder / f"part-{number}-x.txt").write_text(number)
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert_rows(numbered_df.select("line_id", "line"), enumerate(part_numbers, start=1))


def test_read_first_lines_uses_first_split_of_first_file(spark, tmp_path, tiny_splits):
    lines = [f"{i:09}" for i in range(1000)]
    (tmp_path / "a b%.log").write_text("\n".join(lines))
    (tmp_path / "b.log").write_text("later\n" * 5000)
    assert read_first_lines(spark, str(tmp_path), 7) == lines[:7]
    assert read_first_lines(spark, str(tmp_path), 500) == lines[:100]


@pytest.fixture(params=[1, 7])
def n_parts(request, spark, many_partitions):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_lines_starting_with_bom_character_are_preserved(spark, tmp_path, n_parts):
    # Synthetic lines, most of which begin with U+FEFF.
    log_rows = [
        (n, f"{n % 3}.log", '\ufeffhost "GET /x HTTP/1.1" 404 1') for n in range(40)
    ]
    song_rows = [f"{1950 + n * n % 61},{n % 7},{n % 11}" for n in range(2000)]
    song_rows = [
        (n, "a.csv", line if n % 10 == 9 else f"\ufeff{line}")
        for n, line in enumerate(song_rows)
    ]
    for table_name, rows in {"access_lines": log_rows, "song_lines": song_rows}.items():
        table(spark, table_name, rows).repartition(n_parts).write.parquet(
            table_path(tmp_path, table_name)
        )
    jobs = (
        access_log.scan_text_lines,
        access_log.access_log_report,
        models.song_year_regression,
    )
    for job in jobs:
        assert_matches_sql(
            job(spark, str(tmp_path)), EXPECTED_SQL_BY_JOB[job], tmp_path
        )
