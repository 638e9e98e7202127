"""Command-line interface for running jobs and SQL file tests from a shell, scheduler or CI step."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.jobs.catalog import FAMILIES, Job, get_all_jobs, get_family_jobs
from assayer.jobs.suites import jobs as suites
from assayer.session import build_session
from assayer.sources.catalog import name_result
from assayer.sources.files import list_names, scratch_scope
from assayer.sources.results import ResultTable, resolve_output_folder
from assayer.sql.rewrites import compare_sql_texts
from assayer.sql.templates import InputSource, run_sql_tests

_JOBS_THAT_SKIP_INVALID_SUITES = (
    suites.flat_case_suite,
    suites.chained_test_suite,
    suites.sql_current_verdicts,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "expose":
        name_result(ResultTable(spark, args.table), args.name)
        return 0
    if args.command == "test":
        return _run_sql_tests(spark, args)
    job = get_all_jobs()[args.job]
    out_dir = resolve_output_folder(spark, args.out)
    result = run_job(spark, job, args.data_dir, out_dir)
    if args.schema:
        _register_tables(spark, out_dir, args.schema)
    result.show(args.show, truncate=100)
    if not args.gate:
        return 0
    error_count = (
        suites.suite_call_errors(spark, args.data_dir).count()
        if job in _JOBS_THAT_SKIP_INVALID_SUITES
        else 0
    )
    return _get_exit_code(result, error_count)


def _run_sql_tests(spark: SparkSession, args: argparse.Namespace) -> int:
    inputs: dict[str, InputSource] = {}
    for name, _, path in (spec.partition("=") for spec in args.inputs):
        if name in inputs:
            print(f"the input {name} is given twice")
            return 2
        inputs[name] = partial(spark.read.parquet, path) if path else name
    out_dir = resolve_output_folder(spark, args.out)
    results_path = f"{out_dir}/sql_verdicts"
    details_path = f"{out_dir}/sql_failures"
    if args.against is None:
        run_tests = partial(
            run_sql_tests, spark, args.query, actual=args.actual, expected=args.expected
        )
    else:
        run_tests = partial(compare_sql_texts, spark, args.against, args.query)
    results = run_tests(inputs, results_path, details_path, parameters=dict(args.set))
    results.select("test_id", "isFailed", "row_count", "violations").orderBy(
        "test_id"
    ).show(len(inputs), False)
    if not (failures := ResultTable(spark, details_path).read()).isEmpty():
        failures.show(args.show, truncate=100)
    errors = results.filter("is_error").select("test_id", "message").collect()
    for test_id, message in errors:
        print(f"{test_id}: {message}")
    return _get_exit_code(results, len(errors))


def _text_of_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator or name in ("", "input"):
        raise argparse.ArgumentTypeError(
            "expected NAME=VALUE, with a name other than 'input'"
        )
    return name, value


def _register_tables(spark: SparkSession, out_dir: str, schema: str) -> None:
    for name in list_names(spark, out_dir):
        if (table := ResultTable(spark, f"{out_dir}/{name}")).exists():
            name_result(table, f"{schema}.{name}")


def _get_exit_code(result: DataFrame, error_count: int) -> int:
    """Return 0 only if the result is non-empty, every row passed and there were no errors."""
    if "published" in result.columns:
        passed = F.col("published")
    elif "isFailed" in result.columns:
        passed = ~F.col("isFailed")
    else:
        print("the result has neither isFailed nor published to gate on")
        return 2
    total_count, passed_count = result.agg(F.count("*"), F.count_if(passed)).first()
    print(
        f"{total_count - passed_count} of {total_count} rows failed, {error_count} errors"
    )
    return 0 if 0 < passed_count == total_count and not error_count else 1


def run_job(spark: SparkSession, job: Job, data_dir: str, out_dir: str) -> DataFrame:
    """Run a job with ``out_dir`` as its output directory and save its result to ``<out_dir>/results/<job>``."""
    writes_tables = "out_dir" in inspect.signature(job).parameters
    with scratch_scope(spark):
        result = (
            job(spark, data_dir, out_dir) if writes_tables else job(spark, data_dir)
        )
        return (
            ResultTable(spark, f"{out_dir}/results/{job.__name__}", result.schema)
            .replace(result)
            .read()
        )


def add_job_arguments(parser: argparse.ArgumentParser, jobs: Mapping[str, Job]) -> None:
    """Add the arguments for selecting one of ``jobs`` and setting its input and output."""
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="a name that 'list' shows"
    )
    parser.add_argument(
        "data_dir",
        help="the folder with each input table as <name>.parquet, or catalog:<schema>",
    )
    parser.add_argument(
        "--out",
        help="the folder for written tables (default: a new one under spark.checkpoint.dir)",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )


def format_job_descriptions(jobs: Mapping[str, Job]) -> str:
    """Format one line per job with its name and docstring summary."""
    lines = (
        f"  {name:<33}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    return "\n".join(lines).replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="assayer", description="Check tables and test transforms on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")
    run = subparsers.add_parser("run", help="run one job and store its result")
    add_job_arguments(run, get_all_jobs())
    run.add_argument(
        "--gate",
        action="store_true",
        help="exit with status 1 on any failure or error, or on no verdict",
    )
    run.add_argument(
        "--schema",
        help="a catalog schema in which every table of the output folder then gets its name",
    )
    test = subparsers.add_parser(
        "test",
        help="test a SQL file on several inputs, and exit with status 1 if any fails",
    )
    test.add_argument(
        "query",
        type=_text_of_file,
        help="a file with one query that reads IDENTIFIER(:input)",
    )
    test.add_argument(
        "inputs",
        nargs="+",
        metavar="input",
        help="a table, a WITH clause, or <name>=<Parquet path>",
    )
    test.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="bind :NAME",
    )
    test.add_argument(
        "--actual",
        default="actual",
        metavar="COLUMN",
        help="the column with the computed values",
    )
    test.add_argument(
        "--expected",
        default="expected",
        metavar="COLUMN",
        help="the column that they should equal",
    )
    test.add_argument(
        "--against",
        type=_text_of_file,
        metavar="FILE",
        help="expect the rows of this query instead",
    )
    test.add_argument(
        "--out", help="the folder for the tables sql_verdicts and sql_failures"
    )
    test.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many failing rows to print",
    )
    expose = subparsers.add_parser(
        "expose", help="let plain SQL read a written table by name"
    )
    expose.add_argument("table", help="the folder of a table that a job wrote")
    expose.add_argument(
        "name",
        help="the catalog table to point at its current rows, as <schema>.<name>",
    )
    return parser


def _format_job_list() -> str:
    return "\n".join(
        f"{family}:\n{format_job_descriptions(get_family_jobs(family))}"
        for family in FAMILIES
    )
