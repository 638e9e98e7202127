from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pytest

from assayer.jobs.suites.jobs import sql_template_tests
from assayer.sources.results import read_result
from assayer.sources.schemas import CASE, EXPIRY_COL, PURCHASE_ORDER, SUBSCRIPTION_KEY
from assayer.sql.templates import run_sql_tests
from tests.support import (
    EPOCH,
    assert_rows_equal,
    frame,
    nulls_first,
    read_rows,
    records,
    reference_stacked_expiries,
    collect_tuples,
)

DIVISION_SQL = "SELECT 10 DIV n AS actual, expected FROM IDENTIFIER(:input)"


def reference_chains(data_dir: str) -> dict[str, list[list[tuple]]]:
    """Return each input's purchase chains as ordered lists of (purchase time, expected expiry) pairs."""

    def read_chains(
        table_name: str, group_by: tuple, order_by: tuple, expected_col: str
    ) -> list[list[tuple]]:
        chains_by_key = defaultdict(list)
        for row in sorted(
            read_rows(data_dir, table_name),
            key=lambda row: nulls_first(row[name] for name in order_by),
        ):
            chains_by_key[tuple(row[name] for name in group_by)].append(
                (row["created_at"], row[expected_col])
            )
        return list(chains_by_key.values())

    histories = (
        row["purchases"] or [] for row in read_rows(data_dir, "purchase_history")
    )
    return {
        "cases": read_chains("test_case_rows", CASE, ("row_id",), "expected"),
        "histories": [
            [(item["created_at"], item[EXPIRY_COL]) for item in items if item]
            for items in histories
        ],
        "purchases": read_chains(
            "purchase_summary",
            SUBSCRIPTION_KEY,
            (*PURCHASE_ORDER, EXPIRY_COL),
            EXPIRY_COL,
        ),
    }


@pytest.mark.parametrize("tables", ["sample", "odd_dir", "empty_dir"])
def test_job_matches_reference_and_persists_all_failing_rows(
    spark, request, tmp_path, data_root, tables
):
    data_dir = (
        str(data_root / "sf0.01")
        if tables == "sample"
        else request.getfixturevalue(tables)
    )
    if tables == "odd_dir":
        request.getfixturevalue("tiny_slices")
    expected_results = [
        ("loads", True, None, None, None),
        ("missing", True, None, None, None),
    ]
    expected_failures = Counter()
    for name, chains in reference_chains(data_dir).items():
        rows = [
            (actual, row[1])
            for chain in chains
            for actual, row in zip(
                reference_stacked_expiries(row[0] for row in chain), chain
            )
        ]
        comparisons = [
            (actual, (expected - EPOCH) // timedelta(microseconds=1))
            for actual, expected in rows
            if expected
        ]
        mismatches = [
            (name, str(actual))
            for actual, expected in comparisons
            if actual is not None and actual * 1000 != expected
        ]
        max_expiry = max(
            (actual for actual, _ in rows if actual is not None), default=None
        )
        expected_results.append(
            (name, bool(mismatches), len(rows), len(mismatches), max_expiry)
        )
        expected_failures.update(mismatches)

    results_df = sql_template_tests(spark, data_dir, tmp_path)
    assert_rows_equal(results_df.drop("message", "statement_text"), expected_results)
    assert_rows_equal(
        read_result(spark, tmp_path / "template_failures").select("test_id", "actual"),
        expected_failures.elements(),
    )
    errors = dict(
        collect_tuples(
            results_df.dropna(subset="statement_text").select("test_id", "message")
        )
    )
    assert errors.keys() == {"loads", "missing"}
    assert (
        "UNRESOLVED_COLUMN" in errors["loads"]
        and "TABLE_OR_VIEW_NOT_FOUND" in errors["missing"]
    )


@pytest.fixture
def run(spark, tmp_path):
    return partial(
        run_sql_tests,
        spark,
        results_path=f"{tmp_path}/verdicts",
        details_path=f"{tmp_path}/failures",
    )


def test_runtime_error_or_sql_injection_does_not_affect_other_inputs(
    spark, run, tmp_path
):
    def make_input(*rows: tuple):
        return partial(frame, spark, rows, "n int, expected int")

    inputs = {
        "sound": make_input((2, 5)),
        "unset": make_input((5, None)),
        "zero": make_input((5, 1), (0, 0)),
    }
    # Simulate a SQL injection attempt through the table name.
    inputs["hostile"] = "t; DROP TABLE t"
    tables_before = spark.catalog.listTables()
    results = {row["test_id"]: row for row in records(run(DIVISION_SQL, inputs))}
    outcomes = {
        name: (row["isFailed"], row["violations"]) for name, row in results.items()
    }
    assert outcomes == {
        "sound": (False, 0),
        "unset": (True, 1),
        "zero": (True, None),
        "hostile": (True, None),
    }
    assert (
        "DIVIDE_BY_ZERO" in results["zero"]["message"]
        and DIVISION_SQL in results["zero"]["statement_text"]
    )
    assert_rows_equal(
        read_result(spark, f"{tmp_path}/failures"),
        [("unset", "2", None, '{"actual":2,"expected":null}')],
    )
    assert spark.catalog.listTables() == tables_before


def test_invalid_sql_fails_all_inputs_and_results_reset_between_runs(
    spark, run, tmp_path
):
    cte_sql = f"WITH good(n, expected) AS (VALUES (2, 5)), bad(n, expected) AS (VALUES (2, 6)) {DIVISION_SQL}"
    assert_rows_equal(
        run(cte_sql, ["good", "bad"]).select("test_id", "violations"),
        [("good", 0), ("bad", 1)],
    )
    errors_df = run("SELEC 1", ["a", "b"]).selectExpr(
        "test_id", "is_error", "message LIKE '%PARSE_SYNTAX_ERROR%'"
    )
    assert_rows_equal(errors_df, [("a", True, True), ("b", True, True)])
    assert_rows_equal(read_result(spark, f"{tmp_path}/failures"), [])
    assert_rows_equal(run(DIVISION_SQL, []), [])
