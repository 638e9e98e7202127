"""Command-line entry point for running corpus jobs from a shell or a scheduler."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from assayer.cli import add_job_arguments, format_job_descriptions, run_job
from assayer.jobs.catalog import get_module_jobs
from assayer.llm import jobs
from assayer.session import build_session
from assayer.sources.results import resolve_output_folder


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    available_jobs = get_module_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="assayer.llm", description="Prepare a training corpus on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")
    add_job_arguments(
        subparsers.add_parser("run", help="run one job and store its result"),
        available_jobs,
    )
    args = parser.parse_args(argv)
    if args.command == "list":
        print(format_job_descriptions(available_jobs))
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    result = run_job(
        spark,
        available_jobs[args.job],
        args.data_dir,
        resolve_output_folder(spark, args.out),
    )
    result.show(args.show, truncate=100)
    return 0
