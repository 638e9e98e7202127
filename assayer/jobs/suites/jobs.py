"""Jobs that test the stacking rule against stored cases and evaluate the quality of those tests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayer.functions.lists import register_stack_function
from assayer.operators import case_suites
from assayer.operators.cases import (
    compare_expected,
    diagnose_failures,
    stack_cases,
    summarize_comparisons,
)
from assayer.operators.installed_functions import (
    CASE_ELEMENT_SCHEMA,
    check_packed_cases,
    pack_cases,
)
from assayer.operators.mutation import branch_coverage, kill_matrix
from assayer.operators.regression_cases import sample_regression_cases
from assayer.operators.report_parts import report_parts, write_report_text
from assayer.operators.reports import parse_reports, report_json, report_rows
from assayer.operators.run_history import (
    find_flaky_tests,
    get_latest_run_verdicts,
    compute_verdict_trends,
)
from assayer.operators.shrinking import shrink_failing_cases
from assayer.plans.lineage import materialize
from assayer.plans.sizing import spread
from assayer.sources.catalog import name_result, write_results
from assayer.sources.files import stores_its_result
from assayer.sources.results import ResultTable, resolve_output_folder
from assayer.sources.schemas import CASE, EXPIRY_COL
from assayer.sources.tables import qualify_library_name, read_table
from assayer.sql.rewrites import compare_sql_texts
from assayer.sql.stacking import (
    DEDUPLICATED_STACKING_TEMPLATE,
    STACKING_TEMPLATE,
    build_case_chains,
    build_history_chains,
    build_subscription_chains,
)
from assayer.sql.templates import InputSource, run_sql_tests

CASE_FUNCTION = "stack_case"
CURRENT_VERDICTS_SCHEMA = (
    "suite_id bigint, test_id string, isFailed boolean, run_id bigint"
)


@stores_its_result
def flat_case_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply stacking to each suite's listed cases and compare each row with its expected expiry.

    Recreates ``flat_results``. A suite that references an unknown case produces no rows.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/flat_results"
    return case_suites.run_flat_suites(
        _read_suites(spark, data_dir), _read_case_rows(spark, data_dir), path
    ).verdicts


@stores_its_result
def chained_test_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Chain each suite's stacking cases and both dataset tests into one table of verdicts with nested details.

    Starts the table ``chained_results`` afresh. A suite that lists an unknown case gives no rows.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/chained_results"
    return case_suites.run_chained_suites(
        _read_suites(spark, data_dir), _read_case_rows(spark, data_dir), path
    ).verdicts


@stores_its_result
def suite_json_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the chained suites and return one JSON report per suite for programmatic use.

    Recreates ``reported_results``, which stores each row's details already serialized as JSON.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/reported_results"
    suite_run = case_suites.run_chained_suites(
        _read_suites(spark, data_dir),
        _read_case_rows(spark, data_dir),
        path,
        as_json=True,
    )
    return report_json(suite_run.verdicts, by=["suite_id"], serialized="info")


@stores_its_result
def suite_report_parts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each chained suite's JSON report in numbered parts, so suites of any size can be reported.

    Overwrites ``report_parts`` and also writes the reports as ordered text files to its ``_json`` subdirectory.
    """
    verdicts, details = case_suites.run_chained_suites_flat(
        _read_suites(spark, data_dir), _read_case_rows(spark, data_dir)
    )
    table = ResultTable(spark, f"{resolve_output_folder(spark, out_dir)}/report_parts")
    table.replace(
        report_parts(
            verdicts, details, test=["turn"], order_by=["row_id"], by=["suite_id"]
        )
    )
    write_report_text(table.read(), f"{table.folder}/_json")
    return table.read()


@stores_its_result
def sql_template_tests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test the stacking SQL template against named inputs, reporting the underlying error for invalid ones.

    Overwrites ``template_verdicts`` and ``template_failures``. Two inputs demonstrate error reporting: the load log
    lacks the columns the query needs, and the last input is undefined.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    inputs = {
        **_build_chain_inputs(spark, data_dir),
        "loads": partial(read_table, spark, data_dir, "load_log"),
        "missing": qualify_library_name(spark, "missing"),
    }
    paths = f"{output_dir}/template_verdicts", f"{output_dir}/template_failures"
    verdicts = run_sql_tests(
        spark,
        STACKING_TEMPLATE,
        inputs,
        *paths,
        "expire_ms",
        "expected_ms",
        null_safe=False,
    )
    last_expiry = F.col("greatest_actual").cast("bigint").alias("last_expire_ms")
    return verdicts.select(
        "test_id",
        "isFailed",
        "row_count",
        "violations",
        last_expiry,
        "message",
        "statement_text",
    )


@stores_its_result
def sql_rewrite_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the current stacking query with a proposed rewrite that deduplicates purchases, on each input.

    Overwrites ``rewrite_verdicts`` and ``rewrite_changes``. The latter lists every removed or added row.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    inputs = _build_chain_inputs(spark, data_dir)
    paths = f"{output_dir}/rewrite_verdicts", f"{output_dir}/rewrite_changes"
    verdicts = compare_sql_texts(
        spark, STACKING_TEMPLATE, DEDUPLICATED_STACKING_TEMPLATE, inputs, *paths
    )
    return verdicts.select(
        "test_id", "isFailed", "row_count", "lost_rows", "gained_rows", "message"
    )


def suite_call_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a diagnostic row, instead of raising, for each suite that aborts on an entry that cannot run."""
    return case_suites.find_first_suite_errors(
        _read_suites(spark, data_dir), _read_case_rows(spark, data_dir)
    )


@stores_its_result
def isolated_suite_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each listed test in isolation so errors cannot mask other verdicts, and return one go/no-go row per suite.

    Overwrites ``suite_outcomes`` and ``entry_errors``. The latter has a message for every entry that could not run.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    suite_run = case_suites.run_isolated_suites(
        _read_suites(spark, data_dir), _read_case_rows(spark, data_dir)
    )
    ResultTable(spark, f"{output_dir}/entry_errors").replace(suite_run.errors)
    return (
        ResultTable(spark, f"{output_dir}/suite_outcomes")
        .replace(suite_run.verdicts)
        .read()
    )


def compare_expected_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare computed and expected expiries row by row with null-safe equality, so a null on one side fails."""
    one_side_null = F.col(EXPIRY_COL).isNull() != F.col("expected").isNull()
    compared = compare_expected(stack_cases(_read_case_rows(spark, data_dir)))
    return compared.select(
        "row_id",
        *CASE,
        EXPIRY_COL,
        "expected",
        "isFailed",
        one_side_null.alias("one_side_null"),
    )


def summarize_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one verdict per test case, with full counts and a sample of its 100 most relevant rows."""
    return summarize_comparisons(
        compare_expected(stack_cases(_read_case_rows(spark, data_dir))),
        CASE,
        ["row_id"],
    )


def case_failure_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each failing case's first mismatch, its magnitude, and whether a single error explains all failures."""
    return diagnose_failures(
        stack_cases(_read_case_rows(spark, data_dir)), CASE, "row_id"
    )


def minimal_failing_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each failing case to the fewest rows that reproduce one of its failures when stacked in isolation."""
    return shrink_failing_cases(_read_case_rows(spark, data_dir))


@stores_its_result
def installed_function_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test the catalog function ``assayer.stack_case`` on every case, then test a variant that extends by 31 days.

    Recreates ``function_verdicts``. The correct version is always re-registered afterwards, even on error.
    """
    function_name = qualify_library_name(spark, CASE_FUNCTION)
    register_function = partial(
        register_stack_function,
        spark,
        function_name,
        StructType.fromDDL(CASE_ELEMENT_SCHEMA),
        persistent=True,
    )
    results = ResultTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/function_verdicts"
    ).clear()
    cases = materialize(pack_cases(_read_case_rows(spark, data_dir)))
    try:
        for days in (30, 31):
            register_function(extension_days=days)
            verdicts = check_packed_cases(cases, function_name)
            results.append(
                verdicts.select(F.lit(days).cast("bigint").alias("extension_days"), "*")
            )
    finally:
        register_function()
    return results.read()


def mutation_kill_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which mutants of the stacking rule are killed by each suite's passing cases."""
    return kill_matrix(_read_case_rows(spark, data_dir))


def suite_branch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each suite's cases hit each branch of the stacking rule, to find coverage gaps."""
    return branch_coverage(_read_case_rows(spark, data_dir))


@stores_its_result
def record_regression_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record five complete purchase histories per product, with their current expiries, as regression cases.

    Overwrites ``regression_cases``. Sampling is deterministic.
    """
    cases = sample_regression_cases(read_table(spark, data_dir, "purchase_summary"))
    return (
        ResultTable(spark, f"{resolve_output_folder(spark, out_dir)}/regression_cases")
        .replace(cases)
        .read()
    )


@stores_its_result
def append_test_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one verdict per case to a fresh copy of the run history and return the full table.

    Writes ``test_results``, registered in the catalog as ``assayer.test_results``. Omitted columns are set to null.
    """
    compared = compare_expected(
        stack_cases(_read_case_rows(spark, data_dir)), null_safe=False
    )
    verdicts = case_suites.aggregate_case_verdicts(compared).select(
        "suite_id",
        case_suites.case_test_id().alias("test_id"),
        F.col("isFailed").alias("is_failed"),
    )
    table_name = qualify_library_name(spark, "test_results")
    results = ResultTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/test_results"
    )
    name_result(
        results.replace(read_table(spark, data_dir, "test_run_history")), table_name
    )
    write_results(verdicts, table_name)
    return spark.table(table_name)


@stores_its_result
def sql_current_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep each suite's current verdicts where plain SQL reads them by name, as ``assayer.current_verdicts``.

    The table ``current_verdicts`` starts from each suite's latest recorded run. Every suite that can run now then
    replaces all of its verdicts.
    """
    table_name = qualify_library_name(spark, "current_verdicts")
    table = ResultTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/current_verdicts",
        CURRENT_VERDICTS_SCHEMA,
    )
    recorded_verdicts = get_latest_run_verdicts(
        read_table(spark, data_dir, "test_run_history")
    )
    name_result(
        table.replace(
            recorded_verdicts.drop("run_at").withColumnRenamed("is_failed", "isFailed")
        ),
        table_name,
    )
    new_verdicts = case_suites.evaluate_listed_cases(
        _read_suites(spark, data_dir), _read_case_rows(spark, data_dir)
    )
    name_result(table.upsert(new_verdicts, ["suite_id"]), table_name)
    return spark.sql(f"SELECT suite_id, test_id, isFailed, run_id FROM {table_name}")


def test_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test's latest verdict with the previous one and report when it started failing."""
    return compute_verdict_trends(read_table(spark, data_dir, "test_run_history"))


def flaky_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tests that both passed and failed on the same code."""
    return find_flaky_tests(read_table(spark, data_dir, "test_run_history"))


@stores_its_result
def parse_archived_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse archived JSON reports into typed verdict and detail rows, and flag malformed reports.

    Overwrites ``report_rows`` and ``unreadable_reports``. The latter retains the raw text of malformed reports.
    """
    is_malformed = F.col("tests").isNull()
    reports = parse_reports(
        spread(read_table(spark, data_dir, "report_archive"), "report_id"),
        "report_text",
    )
    parsed = materialize(
        reports.withColumn("report_text", F.when(is_malformed, F.col("report_text")))
    )
    output_dir = resolve_output_folder(spark, out_dir)
    ResultTable(spark, f"{output_dir}/unreadable_reports").replace(
        parsed.filter(is_malformed).drop("tests")
    )
    return (
        ResultTable(spark, f"{output_dir}/report_rows")
        .replace(report_rows(parsed, "report_id"))
        .read()
    )


def _read_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_suites")


def _build_chain_inputs(spark: SparkSession, data_dir: str) -> dict[str, InputSource]:
    load_table = partial(read_table, spark, data_dir)
    return {
        "cases": lambda: build_case_chains(load_table("test_case_rows")),
        "histories": lambda: build_history_chains(load_table("purchase_history")),
        "purchases": lambda: build_subscription_chains(load_table("purchase_summary")),
    }


def _read_case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_case_rows")
