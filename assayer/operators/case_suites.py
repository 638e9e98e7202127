"""Run data-driven test suites: ``suites`` lists the case names, and ``case_rows`` holds the case data.

All suites run together using joins. Each case is transformed once however often it is listed, and an invalid
entry produces an error row instead of an exception, so an error in one suite never blocks another.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.operators.cases import (
    DETAIL_FIELDS,
    Transform,
    compare_expected,
    stack_cases,
    summarize_comparisons,
)
from assayer.operators.checks import (
    ORDER_LABEL,
    unpivot_screening_results,
    screen_ids_against_times,
)
from assayer.plans.concurrency import run_concurrently
from assayer.plans.joins import salted_join
from assayer.plans.lineage import materialize
from assayer.sources.results import ResultTable
from assayer.sources.schemas import CASE

# Prefix for case names in chained results, to distinguish transform tests from dataset tests.
CASE_TEST_ID_PREFIX = "UDF "

_DETAIL_SCHEMA = """transaction_id bigint, created_at timestamp, expire_time_after_purchase timestamp,
              expected timestamp, isFailed boolean"""
FLAT_RESULTS_SCHEMA = (
    f"suite_id bigint, test_no bigint, test_id string, row_id bigint, {_DETAIL_SCHEMA}"
)
CHAINED_RESULTS_SCHEMA = f"suite_id bigint, test_id string, isFailed boolean, info array<struct<{_DETAIL_SCHEMA}>>"
SERIALIZED_RESULTS_SCHEMA = (
    "suite_id bigint, test_id string, isFailed boolean, info array<string>"
)


class SuiteRunResult(NamedTuple):
    """The output of a suite run: the test results and one diagnostic row per error."""

    verdicts: DataFrame
    errors: DataFrame


def run_flat_suites(
    suites: DataFrame,
    case_rows: DataFrame,
    results_path: str,
    transform: Transform = stack_cases,
) -> SuiteRunResult:
    """Run each suite's cases and overwrite the result table with one row per entry and case row.

    A suite aborts at its first error and produces no results. A null on either side passes the comparison.
    """
    compared = compare_expected(transform(case_rows), null_safe=False).select(
        *CASE, "row_id", *DETAIL_FIELDS
    )
    result_rows = salted_join(
        compared, _get_runnable_entries(suites, case_rows), CASE, like=case_rows
    )
    results = ResultTable(
        suites.sparkSession, results_path, FLAT_RESULTS_SCHEMA
    ).clear()
    results.append(result_rows.withColumnRenamed("case_name", "test_id"))
    return SuiteRunResult(results.read(), find_first_suite_errors(suites, case_rows))


def run_chained_suites(
    suites: DataFrame,
    case_rows: DataFrame,
    results_path: str,
    transform: Transform = stack_cases,
    max_info: int | None = None,
    as_json: bool = False,
) -> SuiteRunResult:
    """Like ``run_flat_suites``, but with one nested verdict per entry, then both dataset tests.

    The dataset tests look at the suite's first case. ``max_info`` shortens the row details, which
    otherwise must fit in one value per case, and ``as_json`` stores each of them as JSON text.
    """
    entries = materialize(_get_runnable_entries(suites, case_rows))
    results = ResultTable(
        suites.sparkSession,
        results_path,
        SERIALIZED_RESULTS_SCHEMA if as_json else CHAINED_RESULTS_SCHEMA,
    ).clear()

    def append_case_results() -> None:
        compared = compare_expected(transform(case_rows), null_safe=False)
        case_results = summarize_comparisons(
            compared, CASE, ["row_id"], max_info=max_info, as_json=as_json
        )
        entry_results = entries.join(case_results, list(CASE))
        results.append(
            entry_results.select(
                "suite_id", case_test_id().alias("test_id"), "isFailed", "info"
            )
        )

    _, dataset_results = run_concurrently(
        suites.sparkSession,
        [append_case_results, partial(_screen_first_cases, entries, case_rows)],
    )
    results.append(unpivot_screening_results(dataset_results, ["suite_id"]))
    return SuiteRunResult(results.read(), find_first_suite_errors(suites, case_rows))


def run_chained_suites_flat(
    suites: DataFrame, case_rows: DataFrame, transform: Transform = stack_cases
) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``run_chained_suites`` and their details as flat rows, which supports cases of any size.

    Both DataFrames have ``suite_id`` and a ``turn`` sort key: entries in listed order, then the dataset tests.
    """
    entries = materialize(_get_runnable_entries(suites, case_rows))
    compared = materialize(
        compare_expected(transform(case_rows), null_safe=False)[
            *CASE, "row_id", *DETAIL_FIELDS
        ]
    )

    def build_sort_key(is_dataset_test: bool, position: Column) -> Column:
        return F.struct(
            F.lit(is_dataset_test).alias("last"),
            position.cast("bigint").alias("number"),
        ).alias("turn")

    entry_sort_key = build_sort_key(False, F.col("test_no"))
    entry_results = entries.join(aggregate_case_verdicts(compared), list(CASE))
    dataset_results = unpivot_screening_results(
        _screen_first_cases(entries, case_rows), ["suite_id"]
    )
    results = entry_results.select(
        "suite_id", entry_sort_key, case_test_id().alias("test_id"), "isFailed"
    ).union(
        dataset_results.select(
            "suite_id",
            build_sort_key(True, F.col("test_id") == ORDER_LABEL),
            "test_id",
            "isFailed",
        )
    )
    details = salted_join(compared, entries, CASE).select(
        "suite_id", entry_sort_key, "row_id", *DETAIL_FIELDS
    )
    return materialize(results), details


def run_isolated_suites(
    suites: DataFrame, case_rows: DataFrame, transform: Transform = stack_cases
) -> SuiteRunResult:
    """Run each entry independently with null-safe comparison, and count passes, failures and errors per suite."""
    case_results = aggregate_case_verdicts(compare_expected(transform(case_rows)))
    is_failed = F.col("isFailed")
    suite_results = (
        _explode_suite_entries(suites, keep_empty=True)
        .join(case_results, list(CASE), "left")
        .groupBy("suite_id")
        .agg(
            F.count_if(~is_failed).alias("tests_passed"),
            F.count_if(is_failed).alias("tests_failed"),
            (F.count("test_no") - F.count(is_failed)).alias("tests_errored"),
        )
        .withColumn("isFailed", F.col("tests_failed") + F.col("tests_errored") > 0)
    )
    return SuiteRunResult(
        suite_results, _build_error_rows(_find_invalid_entries(suites, case_rows))
    )


def evaluate_listed_cases(
    suites: DataFrame, case_rows: DataFrame, transform: Transform = stack_cases
) -> DataFrame:
    """Return one result per distinct case listed in each runnable suite. A null on either side passes the comparison."""
    case_results = aggregate_case_verdicts(
        compare_expected(transform(case_rows), null_safe=False)
    )
    listed_results = case_results.join(
        _get_runnable_entries(suites, case_rows), list(CASE), "semi"
    )
    return listed_results.select(
        "suite_id", case_test_id().alias("test_id"), "isFailed"
    )


def find_first_suite_errors(suites: DataFrame, case_rows: DataFrame) -> DataFrame:
    """Return a diagnostic row for the first entry in each suite that references a null or unknown case."""
    first_entry = F.min(F.struct("test_no", "case_name")).alias("_first")
    return _build_error_rows(
        _find_invalid_entries(suites, case_rows)
        .groupBy("suite_id")
        .agg(first_entry)
        .select("suite_id", "_first.*")
    )


def aggregate_case_verdicts(compared: DataFrame) -> DataFrame:
    """Return one row per case, marked as failed if any of its rows failed."""
    return compared.groupBy(*CASE).agg(F.bool_or("isFailed").alias("isFailed"))


def case_test_id() -> Column:
    """Build the ``test_id`` under which a case's result is reported."""
    return F.concat(F.lit(CASE_TEST_ID_PREFIX), "case_name")


def _screen_first_cases(entries: DataFrame, case_rows: DataFrame) -> DataFrame:
    fixtures = case_rows.select(*CASE, "transaction_id", "created_at")
    first_cases = salted_join(
        fixtures, entries.filter(F.col("test_no") == 1), CASE, "semi"
    )
    return screen_ids_against_times(materialize(first_cases), ["suite_id"])


def _explode_suite_entries(suites: DataFrame, keep_empty: bool = False) -> DataFrame:
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = suites.select("suite_id", explode("tests").alias("_index", "case_name"))
    return exploded.select(
        "suite_id", (F.col("_index") + 1).cast("bigint").alias("test_no"), "case_name"
    )


def _find_invalid_entries(suites: DataFrame, case_rows: DataFrame) -> DataFrame:
    return _explode_suite_entries(suites).join(
        case_rows.select(*CASE).distinct(), list(CASE), "anti"
    )


def _get_runnable_entries(suites: DataFrame, case_rows: DataFrame) -> DataFrame:
    """Return the entries of suites in which every entry references an existing case."""
    known_cases = case_rows.select(*CASE).distinct().withColumn("_known", F.lit(True))
    return (
        _explode_suite_entries(suites)
        .join(known_cases, list(CASE), "left")
        .withColumn(
            "_runnable",
            F.bool_and(F.col("_known").isNotNull()).over(
                Window.partitionBy("suite_id")
            ),
        )
        .filter("_runnable")
        .select(*CASE, "test_no")
    )


def _build_error_rows(invalid_entries: DataFrame) -> DataFrame:
    quoted_name = F.coalesce(
        F.concat(F.lit("'"), "case_name", F.lit("'")), F.lit("NULL")
    )
    message = F.format_string(
        "Suite %d has no test case named %s", "suite_id", quoted_name
    )
    statement = F.format_string("run case %s", quoted_name)
    return invalid_entries.select(
        "suite_id",
        "test_no",
        F.col("case_name").alias("test_id"),
        message.alias("message"),
        F.format_string("suite:%d > entry:%d", "suite_id", "test_no").alias(
            "stack_trace"
        ),
        statement.alias("statement_text"),
        F.format_string(
            "%s\n  at entry %d (%s)\n  at suite %d",
            message,
            "test_no",
            statement,
            "suite_id",
        ).alias("formatted_stack_trace"),
    )
