"""Command-line interface. See ``python -m tallyfit --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit.errors import TallyfitError
from tallyfit.learning.points import infer_width, parse_points_strictly
from tallyfit.learning.workflow import compare_models
from tallyfit.operators.ranking import count_by
from tallyfit.plans.catalog import JOBS
from tallyfit.session import get_session
from tallyfit.sources.scratch import create_scratch_folder, write_table
from tallyfit.sources.tables import LINE_TABLES, read_line_table, table_path
from tallyfit.streaming.feeds import read_text_stream
from tallyfit.streaming.log_lines import LiveOverview
from tallyfit.weblog.loading import parse_log_strictly
from tallyfit.weblog.overview import build_log_overview

# Maps job-specific parameters to their CLI flags.
JOB_OPTIONS = {"work_dir": "--work-dir", "alpha": "--alpha", "n_steps": "--steps"}


def _run_log_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_log_overview(spark, args.path).orderBy("report", "rank")


def _update_log_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = read_text_stream(spark, args.folder, args.files_per_batch)
    return LiveOverview(spark, args.work_dir).catch_up(lines).orderBy("report", "rank")


def _run_line_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = read_line_table(spark, args.path, args.table)
    if args.strict and args.table == "access_lines":
        parse_log_strictly(lines)
    elif args.strict:
        parse_points_strictly(lines, infer_width(lines))
    imported_df = write_table(lines, table_path(args.data_dir, args.table))
    return count_by(imported_df, LINE_TABLES[args.table])


def _compare_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    work_dir = args.work_dir or create_scratch_folder(spark, "regression")
    report = compare_models(
        spark, args.path, work_dir, **_get_provided_options(args, "alpha", "n_steps")
    )
    return report.score_table(spark)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return JOBS[args.job](
        spark, args.data_dir, **_get_provided_options(args, *JOB_OPTIONS)
    )


def _get_provided_options(args: argparse.Namespace, *names: str) -> dict:
    return {name: value for name in names if (value := getattr(args, name)) is not None}


def _make_positive_parser(number_type: type) -> Callable[[str], float]:
    def positive_number(text: str) -> float:
        if not number_type(text) > 0:
            raise ValueError(text)
        return number_type(text)

    return positive_number


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--show", type=int, default=200, help="rows to print without --output"
    )
    storage_parser = argparse.ArgumentParser(add_help=False)
    storage_parser.add_argument(
        "--work-dir", help="keep tables, models and checkpoints in this folder"
    )
    descent_parser = argparse.ArgumentParser(add_help=False)
    descent_parser.add_argument(
        "--alpha",
        type=_make_positive_parser(float),
        help="step size of gradient descent",
    )
    descent_parser.add_argument(
        "--steps",
        type=_make_positive_parser(int),
        dest="n_steps",
        help="number of steps",
    )
    job_parents = [common_parser, storage_parser, descent_parser]

    parser = argparse.ArgumentParser(
        prog="tallyfit", description=sys.modules["tallyfit"].__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    subparser = subparsers.add_parser(
        "log-report", parents=[common_parser], help="report on an access log"
    )
    subparser.add_argument("path", help="a log file, or a folder of them")
    subparser.set_defaults(action=_run_log_report)

    subparser = subparsers.add_parser(
        "update-log-report",
        parents=[common_parser],
        help="add new log files to a running report",
    )
    subparser.add_argument(
        "folder", help="the folder in which finished log files appear"
    )
    subparser.add_argument("work_dir", help="where the counts are kept between runs")
    subparser.add_argument("--files-per-batch", type=int, default=1000)
    subparser.set_defaults(action=_update_log_report)

    subparser = subparsers.add_parser(
        "compare-models", parents=job_parents, help="fit and compare linear models"
    )
    subparser.add_argument(
        "path", help="a CSV file of label and features, or a folder of them"
    )
    subparser.set_defaults(action=_compare_models)

    subparser = subparsers.add_parser(
        "import",
        parents=[common_parser],
        help="turn text files into an input table of the jobs",
    )
    subparser.add_argument("table", choices=LINE_TABLES)
    subparser.add_argument("path", help="a text file, or a folder of them")
    subparser.add_argument("data_dir", help="the folder of the input tables")
    subparser.add_argument(
        "--strict", action="store_true", help="import nothing if a line is bad"
    )
    subparser.set_defaults(action=_run_line_import)

    subparser = subparsers.add_parser(
        "run", parents=job_parents, help="run a ready-made job"
    )
    subparser.add_argument("job", help="one of the names that the command 'jobs' lists")
    subparser.add_argument("data_dir", help="the folder of the input tables")
    subparser.set_defaults(action=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return 0
    if args.command == "run":
        if args.job not in JOBS:
            parser.error(f"there is no job named {args.job}")
        for name in _get_provided_options(args, *JOB_OPTIONS):
            if name not in inspect.signature(JOBS[args.job]).parameters:
                parser.error(f"{args.job} takes no {JOB_OPTIONS[name]}")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyfit").setLevel(logging.INFO)
    try:
        result = args.action(get_session(args.master), args)
    except TallyfitError as error:
        print(f"tallyfit: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=100)
    return 0
