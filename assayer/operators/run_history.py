"""Analyze test run history for regressions, flaky tests and the latest status of each suite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import all_not_null, is_true
from assayer.plans.joins import salted_join
from assayer.plans.windows import OrderedGroups, running_max

_TEST_KEY = ("suite_id", "test_id")
RUN_ORDER = ("run_at", "run_id")


def compute_verdict_trends(history_df: DataFrame) -> DataFrame:
    """Return each test's latest verdict, its ``trend`` since the previous one, and the start of any ongoing failure."""
    completed_df = history_df.filter(all_not_null("is_failed")).withColumnRenamed(
        "is_failed", "failed"
    )
    verdicts_df = completed_df.groupBy(*_TEST_KEY, *RUN_ORDER).agg(
        F.bool_or("failed").alias("failed")
    )
    verdict = F.struct(*RUN_ORDER, "failed")
    ordered_verdicts = OrderedGroups.of(
        verdicts_df, _TEST_KEY, RUN_ORDER, totals_from=completed_df
    )
    with_previous_df = ordered_verdicts.running(
        _before=running_max(verdict).before()
    ).rows

    starts_failing = F.col("failed") & ~is_true(F.col("_before.failed"))
    summary_df = with_previous_df.groupBy(*_TEST_KEY).agg(
        F.count("*").alias("verdict_count"),
        F.max(verdict.withField("failed_before", F.col("_before.failed"))).alias(
            "_last"
        ),
        F.max(F.when(starts_failing, F.col("run_at"))).alias("_started_failing"),
    )
    failed = F.col("_last.failed")
    previous_failed = F.col("_last.failed_before")
    trend = (
        F.when(previous_failed.isNull(), "new")
        .when(failed == previous_failed, "same")
        .when(failed, "regressed")
    )
    return summary_df.select(
        *_TEST_KEY,
        "verdict_count",
        F.col("_last.run_id").alias("last_run_id"),
        failed.alias("isFailed"),
        trend.otherwise("fixed").alias("trend"),
        F.when(failed, F.col("_started_failing")).alias("failing_since"),
    )


def find_flaky_tests(history_df: DataFrame) -> DataFrame:
    """Return tests that both passed and failed on the same code revision, with counts and the latest flaky run time."""
    is_flaky = F.col("_flaky")
    return (
        history_df.filter(all_not_null("is_failed", "code_revision"))
        .groupBy(*_TEST_KEY, "code_revision", "run_id")
        .agg(F.bool_or("is_failed").alias("failed"), F.max("run_at").alias("run_at"))
        .groupBy(*_TEST_KEY, "code_revision")
        .agg(
            (F.min("failed") != F.max("failed")).alias("_flaky"),
            F.count_if("failed").alias("failures"),
            F.max("run_at").alias("run_at"),
        )
        .groupBy(*_TEST_KEY)
        .agg(
            F.count("*").alias("revisions"),
            F.count_if(is_flaky).alias("flaky_revisions"),
            F.sum(F.when(is_flaky, F.col("failures"))).alias("flaky_failures"),
            F.max(F.when(is_flaky, F.col("run_at"))).alias("last_flaky_at"),
        )
        .filter(F.col("flaky_revisions") > 0)
    )


def get_latest_run_verdicts(history_df: DataFrame) -> DataFrame:
    """Return one row per test in each suite's latest run.

    ``is_failed`` is true if any of the test's rows failed, and null if it is null in all of them.
    """
    latest_runs_df = (
        history_df.groupBy("suite_id")
        .agg(F.max(F.struct(*RUN_ORDER)).alias("_run"))
        .select("suite_id", "_run.*")
    )
    latest_results_df = salted_join(
        history_df, latest_runs_df, ["suite_id", *RUN_ORDER], "semi"
    )
    return latest_results_df.groupBy(*_TEST_KEY, *RUN_ORDER).agg(
        F.bool_or("is_failed").alias("is_failed")
    )


def get_latest_run_status(history_df: DataFrame) -> DataFrame:
    """Return each suite's latest run with its total, failed and aborted test counts."""
    failed = F.col("failed")
    aborted = F.col("failed").isNull()
    status = F.struct(
        *RUN_ORDER,
        F.count("*").alias("test_count"),
        F.count_if(failed).alias("failed_tests"),
        F.count_if(aborted).alias("aborted_tests"),
        F.bool_or(aborted | failed).alias("isFailed"),
    )
    return (
        history_df.groupBy(*_TEST_KEY, *RUN_ORDER)
        .agg(F.bool_or("is_failed").alias("failed"))
        .groupBy("suite_id", *RUN_ORDER)
        .agg(status.alias("_status"))
        .groupBy("suite_id")
        .agg(F.max("_status").alias("_status"))
        .select("suite_id", "_status.*")
    )
