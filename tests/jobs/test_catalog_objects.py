"""Tests for functions and result tables accessed through the catalog with plain SQL."""

from unittest.mock import patch
from assayer.jobs.suites import jobs as suites
from assayer.operators import installed_functions
from assayer.sources.tables import read_table
from tests.support import assert_rows_equal, day, write_tables

CASE_ROWS = [
    (n, 1, "stacks", 1, 1, None, n, day(n), day(30 + 30 * n)) for n in range(3)
]


def test_case_rows_are_nested_once_for_both_function_versions(spark, tmp_path):
    data_dir = write_tables(tmp_path, test_case_rows=CASE_ROWS)
    with patch.object(
        installed_functions, "nest_rows", wraps=installed_functions.nest_rows
    ) as nest_rows_spy:
        assert suites.installed_function_test(spark, data_dir).count() == 2
    assert nest_rows_spy.call_count == 1


def test_new_run_replaces_all_verdicts_of_its_own_suite_only(spark, tmp_path):
    history = [(7, suite, day(0), None, "old", True) for suite in (1, 2)]
    suite_rows = [(1, None, ["stacks", "stacks"]), (2, None, ["gone"])]
    data_dir = write_tables(
        tmp_path / "in",
        test_case_rows=CASE_ROWS,
        test_run_history=history,
        test_suites=suite_rows,
    )
    for _ in range(2):
        suites.sql_current_verdicts(spark, data_dir, tmp_path / "out")
        actual = spark.newSession().sql("SELECT * FROM assayer.current_verdicts")
        assert_rows_equal(actual, [(1, "UDF stacks", False, None), (2, "old", True, 7)])
