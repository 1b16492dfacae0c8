"""Run a corpus job: ``python -m tallyfit.llm <job> <data_dir> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from tallyfit.llm import jobs
from tallyfit.session import get_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.toxicity_scores,
        jobs.personal_data,
        jobs.deduplicated_lines,
        jobs.similar_documents,
        jobs.benchmark_contamination,
        jobs.nearest_vectors,
        jobs.packed_sequences,
        jobs.token_files,
        jobs.page_archive,
        jobs.balanced_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m tallyfit.llm")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output", help="a new Parquet folder for the result")
        if "work_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--work-dir", help="keep the job's own files in this folder"
            )
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    output = options.pop("output")
    job(get_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
