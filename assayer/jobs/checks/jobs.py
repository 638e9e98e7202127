"""Jobs that run data quality checks on the production tables."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.predicates import all_not_null, has_pay_status
from assayer.functions.times import to_utc_date
from assayer.operators import checks
from assayer.operators.cases import DETAIL_FIELDS, compare_expected, stack_cases
from assayer.operators.disorder import count_out_of_order_rows
from assayer.operators.gaps import find_id_gaps
from assayer.operators.graphs import find_one_to_one_conflicts
from assayer.operators.reconciliation import reconcile_transactions
from assayer.operators.reports import report_json, verdict_lines
from assayer.operators.rule_discovery import to_check_rules, measure_candidate_rules
from assayer.operators.rules import run_rules
from assayer.operators.scorecard import check_scorecard
from assayer.operators.suites import run_suite
from assayer.plans.concurrency import run_concurrently
from assayer.sources.files import stores_its_result
from assayer.sources.results import ResultTable, resolve_output_folder
from assayer.sources.schemas import CASE, PRODUCTION_TABLES, PURCHASE_COLUMNS
from assayer.sources.tables import read_table, make_table_readers
from assayer.sql.bursts import (
    BURST_FRAGMENTS_SCHEMA,
    REPEATED_CHARGES_SQL,
    make_burst_rule,
)
from assayer.sql.table_functions import register_batch_function

# Tables that a configured rule may reference.
CHECKABLE_TABLES = (*PRODUCTION_TABLES, "load_log", "subscription_products")
FAILING_ROWS_TABLE = "failing_case_rows"


def dataset_test_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both dataset tests on the purchase and payment tables, with a count of violations for each.

    One test compares the numbers of distinct ids and times. The other counts the rows whose place differs
    between id order and time order.
    """
    results = _check_production_tables(spark, data_dir, checks.check_ids_against_times)
    return results.withColumn("info", F.lit(None).cast("string"))


def dataset_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both dataset tests on the purchase and payment tables as lines that end in passed or failed."""
    screening_results = _check_production_tables(
        spark, data_dir, checks.screen_ids_against_times
    )
    return verdict_lines(
        checks.unpivot_screening_results(screening_results, ["table_name"]),
        keep=["table_name"],
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the purchase and payment tables by full row, by purchase and by transaction id."""

    def check_keys(df: DataFrame) -> DataFrame:
        return checks.check_nested_keys(
            df,
            {"row": df.columns, "purchase": PURCHASE_COLUMNS, "id": ["transaction_id"]},
        )

    return _check_production_tables(spark, data_dir, check_keys)


def one_time_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions that do not have exactly one distinct creation timestamp."""
    purchases = read_table(spark, data_dir, "purchase_summary")
    renames = {
        "distinct_values": "distinct_times",
        "least": "first_created_at",
        "greatest": "last_created_at",
    }
    return checks.find_dependency_violations(
        purchases, ["transaction_id"], "created_at"
    ).withColumnsRenamed(renames)


def id_time_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids and timestamps that violate the one-to-one mapping into connected components.

    A component with ``counts_balance`` has as many ids as timestamps, so comparing distinct counts cannot detect it.
    """
    components = find_one_to_one_conflicts(
        read_table(spark, data_dir, "purchase_summary"), "transaction_id", "created_at"
    )
    return components.select(
        F.col("least_key").alias("group_id"),
        F.col("least_value").alias("first_created_at"),
        F.col("key_count").alias("id_count"),
        F.col("value_count").alias("time_count"),
        "pair_count",
        (F.col("key_count") == F.col("value_count")).alias("counts_balance"),
    )


def rank_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchases whose global rank by timestamp differs from their rank by id."""
    mismatches = checks.rank_mismatches(
        _read_purchases_with_id_and_time(spark, data_dir),
        "transaction_id",
        "created_at",
    )
    return mismatches.select(
        "transaction_id", "created_at", "created_at_rank", "transaction_id_rank"
    )


def rank_agreement_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each user's transaction ids increase with creation time."""
    purchases = read_table(spark, data_dir, "purchase_summary")
    return checks.check_rank_agreement_by_group(
        purchases, "transaction_id", "created_at", by=["user_id"]
    )


def fewest_rows_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per arrival date, the minimum number of purchases to remove so that id and timestamp order agree.

    One out-of-order row can shift thousands of ranks, so this measures severity better than a mismatch count.
    """
    purchases = _read_purchases_with_id_and_time(spark, data_dir).withColumn(
        "received_day", to_utc_date("received_at")
    )
    return count_out_of_order_rows(
        purchases, "transaction_id", "created_at", by=["received_day"]
    )


def daily_check_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all dataset checks per arrival date to show when and how purchase data quality degraded."""
    purchases = read_table(spark, data_dir, "purchase_summary")
    return check_scorecard(
        purchases.withColumn("received_day", to_utc_date("received_at")),
        by="received_day",
    )


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the id ranges missing from the purchases, and how many ids in each were charged upstream."""
    purchases, payments = (
        read_table(spark, data_dir, name) for name in PRODUCTION_TABLES
    )
    return find_id_gaps(purchases, payments, "transaction_id").select(
        "gap_start",
        "gap_end",
        (F.col("gap_end") - F.col("gap_start") + 1).alias("missing_ids"),
        F.col("upstream_count").alias("charged_ids"),
    )


def payment_purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions with a missing or mismatched purchase or payment, ignoring declined charges."""
    purchases, payments = (
        read_table(spark, data_dir, name) for name in PRODUCTION_TABLES
    )
    return reconcile_transactions(
        purchases, payments.filter(~has_pay_status("declined"))
    )


def sql_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges repeated within an hour under different ids, using a stateful SQL table function."""
    register_batch_function(
        spark,
        "burst_pieces",
        make_burst_rule(timedelta(hours=1)),
        BURST_FRAGMENTS_SCHEMA,
    )
    return spark.sql(
        REPEATED_CHARGES_SQL,
        payments=read_table(spark, data_dir, "payment_transaction"),
    )


@stores_its_result
def rule_driven_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the checks configured in ``check_rules`` as one suite, reporting invalid rules as error rows.

    Overwrites the ``rule_verdicts`` table.
    """
    results = run_rules(
        read_table(spark, data_dir, "check_rules"),
        make_table_readers(spark, data_dir, CHECKABLE_TABLES),
    )
    return (
        ResultTable(spark, f"{resolve_output_folder(spark, out_dir)}/rule_verdicts")
        .replace(results)
        .read()
    )


@stores_its_result
def suggest_check_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the production tables for uniqueness, dependency and ordering rules with at most 5% violations.

    Overwrites ``suggested_rules``, which has the same columns as ``check_rules``, with the qualifying rules, and
    ``candidate_rules`` with the metrics for all candidates.
    """
    folder = resolve_output_folder(spark, out_dir)
    tables = {
        name: read_table(spark, data_dir, name)
        for name in (*PRODUCTION_TABLES, "load_log")
    }
    rule_metrics = (
        ResultTable(spark, f"{folder}/candidate_rules")
        .replace(measure_candidate_rules(tables))
        .read()
    )
    ResultTable(spark, f"{folder}/suggested_rules").replace(
        to_check_rules(rule_metrics)
    )
    return rule_metrics.drop("rule_id")


@stores_its_result
def production_health_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine health checks, dataset checks and the stacking test across several tables into one JSON report.

    Gives a scheduler or CI step the overall status, with complete counts, in a single call. Overwrites the
    ``failing_case_rows`` table with every row that fails the stacking test, including its suite, case and row id.
    """
    purchases, payments = (
        read_table(spark, data_dir, name) for name in PRODUCTION_TABLES
    )
    histories, case_rows = (
        read_table(spark, data_dir, name)
        for name in ("purchase_history", "test_case_rows")
    )
    failures_table = ResultTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/{FAILING_ROWS_TABLE}"
    )
    failures_table.replace(
        compare_expected(stack_cases(case_rows))
        .filter("isFailed")
        .select(*CASE, "row_id", *DETAIL_FIELDS)
    )

    def check_stacking() -> DataFrame:
        result = checks.verdicts(failures_table.read(), {"stacking": F.count("*")})
        return result.withColumn("rows_in", F.lit(FAILING_ROWS_TABLE))

    tests = {
        "purchases exist": partial(checks.check_min_rows, purchases),
        "payments exist": partial(checks.check_min_rows, payments),
        "no purchase twice": partial(checks.check_unique, purchases, PURCHASE_COLUMNS),
        "one time per id": partial(
            checks.check_dependency, purchases, ["transaction_id"], "created_at"
        ),
        "lists are sorted": partial(
            checks.check_array_sorted, histories, "purchases", "created_at"
        ),
        "stacking is as expected": check_stacking,
    }
    return report_json(
        run_suite(spark, tests).select("test_id", "isFailed", "violations", "rows_in")
    )


def _check_production_tables(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def run_check(name: str) -> DataFrame:
        return check(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, (partial(run_check, name) for name in PRODUCTION_TABLES)
        ),
    )


def _read_purchases_with_id_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_summary").filter(
        all_not_null("transaction_id", "created_at")
    )
