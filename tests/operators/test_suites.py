from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from assayer.operators.case_suites import run_chained_suites, run_flat_suites
from assayer.operators.cases import (
    check_transform,
    compare_expected,
    summarize_comparisons,
)
from assayer.operators.checks import check_min_rows, check_unique
from assayer.operators.reports import report_json
from assayer.operators.suites import ERROR_FIELDS, run_suite
from assayer.sources.tables import read_table
from tests.support import assert_rows_equal, frame, records, collect_tuples


@pytest.fixture
def mixed_tests(spark):
    df = spark.range(3)
    return {
        "passes": partial(check_unique, df),
        "fails": partial(check_min_rows, df, 5),
        "breaks when planned": partial(
            spark.sql, "SELECT no_such_column > 0 AS isFailed"
        ),
        "breaks when run": partial(
            check_unique, df.selectExpr("raise_error(string(id)) IS NULL AS x")
        ),
        "gives no verdict": lambda: check_unique(df).limit(0),
    }


def test_raises_errors_by_default(spark, mixed_tests):
    with pytest.raises(AnalysisException):
        run_suite(spark, mixed_tests)


def test_capture_mode_returns_result_for_every_test(spark, mixed_tests):
    results_df = run_suite(spark, mixed_tests, on_error="capture")
    expected = [("passes", False, 0, False), ("fails", True, 2, False)]
    expected += [(name, True, None, True) for name in list(mixed_tests)[2:]]
    assert_rows_equal(
        results_df.select("test_id", "isFailed", "violations", "is_error"), expected
    )
    assert all(
        bool(row[field]) == row["is_error"]
        for row in records(results_df)
        for field in ERROR_FIELDS
    )


def test_stop_mode_returns_only_first_error(spark, mixed_tests):
    [row] = records(run_suite(spark, mixed_tests, on_error="stop"))
    assert (row["test_id"], row["statement_text"]) == (
        "breaks when planned",
        "no_such_column",
    )
    assert (
        run_suite(spark, dict(list(mixed_tests.items())[:2]), on_error="stop").count()
        == 2
    )


def test_empty_suite_reports_empty_json_array(spark):
    assert collect_tuples(report_json(run_suite(spark, {}))) == [("[]",)]


@pytest.mark.parametrize(("null_safe", "failing"), [(True, [2, 3, 4]), (False, [2])])
def test_null_mismatch_fails_only_null_safe_comparison(spark, null_safe, failing):
    df = frame(
        spark,
        [(0, 1, 1), (1, None, None), (2, 1, 2), (3, None, 1), (4, 1, None)],
        "n int, got int, want int",
    )
    compared_df = compare_expected(df, "got", "want", null_safe)
    assert_rows_equal(
        compared_df.select("n", "isFailed"), [(n, n in failing) for n in range(5)]
    )


def test_summary_details_prioritize_failures_and_stay_sorted(spark):
    compared_df = spark.range(10).selectExpr("id", "id IN (6, 8) AS isFailed")
    summary_df = summarize_comparisons(compared_df, [], ["id"], ["id"], max_info=3)
    assert collect_tuples(summary_df.withColumn("info", F.col("info.id"))) == [
        (True, 10, 2, [0, 6, 8])
    ]


def test_check_transform_fails_on_empty_input(spark):
    result_df = check_transform(
        spark.range(0), lambda df: df, ["id"], "id", "id", ["id"]
    )
    assert collect_tuples(result_df) == [(True, 0, 0, [])]


@pytest.mark.parametrize("run", [run_flat_suites, run_chained_suites])
def test_stored_suites_return_results_or_errors_and_reset_between_runs(
    spark, odd_dir, tmp_path, run
):
    suites_df, case_rows_df = (
        read_table(spark, odd_dir, name) for name in ("test_suites", "test_case_rows")
    )
    result = run(suites_df, case_rows_df, tmp_path)
    assert_rows_equal(
        result.verdicts.select("suite_id").distinct(), [[0], [1], [6], [7], [8]]
    )
    assert_rows_equal(
        result.errors.select("suite_id", "test_no"), [(4, 2), (5, 1), (9, 1)]
    )
    assert_rows_equal(
        run(suites_df.filter("suite_id = 1"), case_rows_df, tmp_path)
        .verdicts.select("suite_id")
        .distinct(),
        [[1]],
    )
