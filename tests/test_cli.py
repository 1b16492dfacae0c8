import random
import re
from pathlib import Path
from unittest import mock

import pytest

from tallyfit.cli import main
from tallyfit.learning import workflow
from tallyfit.learning.splits import StoredSplits
from tallyfit.plans.catalog import JOBS
from tallyfit.sources.journal import Journal
from tallyfit.sources.text_files import read_numbered_lines
from tests.support import assert_rows, collect_sorted_rows


def test_every_job_is_listed_with_description(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(JOBS)


def test_every_job_is_documented():
    documentation = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"^- \*\*`(\w+)`", documentation, re.MULTILINE) == list(JOBS)


def test_job_writes_result_to_output_path(spark, hostile_dir, tmp_path):
    assert (
        main(["run", "top_hosts", hostile_dir, "--output", str(tmp_path / "out")]) == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).filter("rank = 1").first().host
        == "proxy"
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "x"],
        ["top_hosts", "x", "--work-dir", "y"],
        ["ridge_fit", "x", "--alpha", "0.1"],
        ["gd_fit", "x", "--steps", "0"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments])


def test_data_error_is_reported_on_stderr(spark, empty_dir, capsys):
    assert main(["run", "ridge_fit", empty_dir]) == 1
    assert "no points" in capsys.readouterr().err


def test_compare_models_writes_report_and_quarantines_malformed_lines(
    spark, tmp_path, capsys
):
    rng = random.Random(3)
    features = [(rng.randrange(20), rng.randrange(10)) for _ in range(900)]
    lines = [
        "year,a,b",
        *(f"{1950 + 2 * a + b + rng.randrange(3)},{a},{b}" for a, b in features),
    ]
    (tmp_path / "songs.csv").write_text("\n".join(lines))

    assert (
        main(
            ["compare-models", str(tmp_path / "songs.csv"), "--work-dir", str(tmp_path)]
        )
        == 0
    )
    assert "tuned_ridge" in capsys.readouterr().out
    report = Journal(spark, str(tmp_path / "report")).state
    assert (report["summary"]["n_lines"], report["n_bad_lines"]) == (901, 1)
    assert report["first_lines"] == lines[:5]
    assert report["first_point"]["features"] == list(features[0])
    assert report["ridge_weights"] == pytest.approx([2, 1], abs=0.05)
    report_series = [
        report[name]
        for name in ("descent_errors", "validation_predictions", "test_labels")
    ]
    assert list(map(len, report_series)) == [50, 10, 50]
    quarantine_df = StoredSplits(spark, str(tmp_path / "splits")).quarantine()
    assert_rows(quarantine_df, [("songs.csv", 1, 1, "year,a,b", "malformed")])


def test_diverging_descent_succeeds_with_smaller_step_size(spark, tmp_path, capsys):
    (tmp_path / "songs.csv").write_text(
        "\n".join(f"{1950 + n % 60},{n}e5" for n in range(300))
    )
    assert main(["compare-models", str(tmp_path / "songs.csv")]) == 1
    assert "smaller step size" in capsys.readouterr().err
    options = ["--alpha", "1e-15", "--steps", "7", "--work-dir", str(tmp_path)]
    assert main(["compare-models", str(tmp_path / "songs.csv"), *options]) == 0
    assert len(Journal(spark, str(tmp_path / "report")).state["descent_errors"]) == 7


@pytest.mark.parametrize("first_file", [["2001,1"] * 5, ["2001,1"], ["header"] * 5])
def test_input_is_copied_only_if_first_file_is_too_short_or_malformed(
    spark, tmp_path, first_file
):
    second_file = [f"{1950 + n % 60},{n % 17}" for n in range(300)]
    (tmp_path / "csv").mkdir()
    for name, lines in {"a.csv": first_file, "b.csv": second_file}.items():
        (tmp_path / "csv" / name).write_text("\n".join(lines))
    with mock.patch.object(
        workflow, "read_numbered_lines", wraps=read_numbered_lines
    ) as read_spy:
        report = workflow.compare_models(spark, str(tmp_path / "csv"), str(tmp_path))
    assert report.first_lines == (first_file + second_file)[:5]
    assert read_spy.called == (first_file != ["2001,1"] * 5)


def test_incremental_report_matches_full_recompute_from_logs_and_imported_table(
    spark, tmp_path
):
    def run_cli(output_name, *arguments):
        assert (
            main([*map(str, arguments), "--output", str(tmp_path / output_name)]) == 0
        )
        return spark.read.parquet(str(tmp_path / output_name))

    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    # Synthetic traffic in which the last of twelve hosts is outside the top ten until the last day.
    for day, hosts in enumerate([[*range(11), *range(12)], [], [11, 11, 12]]):
        lines = (
            f'h{host:02} - - "GET /{host} HTTP/1.1" 404 {host}\n' for host in hosts
        )
        (log_dir / f"{day}.log").write_text("".join(lines))
        updated_df = run_cli(
            f"updated-{day}", "update-log-report", log_dir, tmp_path / "state"
        )

    assert updated_df.filter("report = 'top_hosts' AND rank = 1").first().item == "h11"
    assert_rows(
        run_cli("fresh", "log-report", log_dir), collect_sorted_rows(updated_df)
    )
    imported_df = run_cli("files", "import", "access_lines", log_dir, tmp_path)
    assert_rows(imported_df, [("0.log", 23), ("2.log", 3)])
    assert_rows(
        run_cli("from-table", "run", "access_log_report", tmp_path),
        collect_sorted_rows(updated_df),
    )


def test_strict_import_reports_malformed_line_and_writes_nothing(
    spark, tmp_path, capsys
):
    (tmp_path / "songs.csv").write_text("2001,1\n2002,n/a\n")
    arguments = [
        "import",
        "song_lines",
        str(tmp_path / "songs.csv"),
        str(tmp_path / "tables"),
    ]
    assert main([*arguments, "--strict"]) == 1
    assert "line 2 cannot be read: '2002,n/a'" in capsys.readouterr().err
    assert not (tmp_path / "tables").exists()
