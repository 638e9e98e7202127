from collections import Counter, defaultdict
from functools import partial

import pytest

from assayer.jobs.suites.jobs import sql_rewrite_check
from assayer.sources.results import read_result
from assayer.sources.schemas import EXPIRY_COL, PURCHASE_ORDER, SUBSCRIPTION_KEY
from assayer.sql.rewrites import compare_sql_texts
from tests.support import (
    assert_rows_equal,
    frame,
    nulls_first,
    read_rows,
    records,
    reference_stacked_expiries,
)

SELECT_ALL_SQL = "SELECT * FROM IDENTIFIER(:input)"


def reference_stacked_rows(purchases: list[dict], collection_type: type) -> Counter:
    """Count the expected stacked rows, collecting each subscription's purchases into a ``list`` or a ``set``."""
    rows_by_key = defaultdict(list)
    row_counts = Counter()
    for row in purchases:
        rows_by_key[tuple(row[name] for name in SUBSCRIPTION_KEY)].append(
            tuple(row[name] for name in (*PURCHASE_ORDER, EXPIRY_COL))
        )
    for key, group_rows in rows_by_key.items():
        sorted_rows = sorted(collection_type(group_rows), key=nulls_first)
        row_counts.update(
            (key, *row)
            for row in zip(
                sorted_rows,
                reference_stacked_expiries(purchase[0] for purchase in sorted_rows),
            )
        )
    return row_counts


@pytest.mark.parametrize("tables", ["sample", "odd_dir", "empty_dir"])
def test_job_matches_reference_and_persists_all_changed_rows(
    spark, request, tmp_path, data_root, tables
):
    data_dir = (
        str(data_root / "sf0.01")
        if tables == "sample"
        else request.getfixturevalue(tables)
    )
    if tables == "odd_dir":
        request.getfixturevalue("tiny_slices")
    old, new = (
        reference_stacked_rows(read_rows(data_dir, "purchase_summary"), collection_type)
        for collection_type in (list, set)
    )
    history_item_count = sum(
        bool(item)
        for row in read_rows(data_dir, "purchase_history")
        for item in row["purchases"] or []
    )
    expected = [
        ("cases", False, len(read_rows(data_dir, "test_case_rows")), 0, 0, None),
        ("histories", False, history_item_count, 0, 0, None),
        (
            "purchases",
            old != new,
            old.total(),
            (old - new).total(),
            (new - old).total(),
            None,
        ),
    ]
    assert_rows_equal(sql_rewrite_check(spark, data_dir, tmp_path), expected)
    expected_changes = [
        ("purchases", old[row], new[row]) for row in old | new if old[row] != new[row]
    ]
    assert_rows_equal(
        read_result(spark, tmp_path / "rewrite_changes").drop("row_json"),
        expected_changes,
    )


@pytest.fixture
def compare(spark, tmp_path):
    return partial(
        compare_sql_texts,
        spark,
        results_path=f"{tmp_path}/verdicts",
        details_path=f"{tmp_path}/changes",
    )


def test_comparison_counts_duplicates_and_nulls_but_ignores_order(
    spark, compare, tmp_path
):
    def make_input(*rows: tuple):
        return partial(frame, spark, rows, "`a.b` double, row array<int>")

    inputs = {
        "same": make_input((float("nan"), [None]), (None, []), (1.0, [1])),
        "copies": make_input(*[(1.0, [1])] * 3),
        "null": make_input((None, None)),
    }
    results_df = compare(
        SELECT_ALL_SQL,
        "SELECT DISTINCT nvl(row, array()) AS row, `a.b` FROM IDENTIFIER(:input)",
        inputs,
    )
    expected = [
        ("same", False, 3, 0, 0),
        ("copies", True, 3, 2, 0),
        ("null", True, 1, 1, 1),
    ]
    assert_rows_equal(
        results_df["test_id", "isFailed", "row_count", "lost_rows", "gained_rows"],
        expected,
    )
    expected_changes = [
        ('{"a.b":1.0,"row":[1]}', 3, 1),
        ('{"a.b":null,"row":null}', 1, 0),
        ('{"a.b":null,"row":[]}', 0, 1),
    ]
    assert_rows_equal(
        read_result(spark, f"{tmp_path}/changes").drop("test_id"), expected_changes
    )


def test_errors_report_failing_query_or_schema_mismatch(spark, compare):
    current_sql, proposed_sql = (
        f"SELECT 6 DIV (n - {offset}) AS n FROM IDENTIFIER(:input)" for offset in (1, 2)
    )
    inputs = {str(n): partial(frame, spark, [[n]], "n int") for n in (1, 2, 9)}
    results_df = compare(current_sql, proposed_sql, inputs)[
        "isFailed", "statement_text"
    ]
    assert_rows_equal(
        results_df,
        [
            (True, f"-- input: 1\n{current_sql}"),
            (True, f"-- input: 2\n{proposed_sql}"),
            (False, None),
        ],
    )
    [type_mismatch] = records(
        compare(
            SELECT_ALL_SQL,
            "SELECT bigint(n) AS n FROM IDENTIFIER(:input)",
            {"9": inputs["9"]},
        )
    )
    assert (
        type_mismatch["is_error"]
        and "gained [('n', 'bigint')]" in type_mismatch["message"]
    )


def test_compares_aggregate_query_with_stored_results(spark, compare):
    frame(spark, [[1], [2]], "n int").createOrReplaceTempView("two_amounts")
    frame(spark, [[30]], "total bigint").createOrReplaceTempView("two_amounts_result")
    stored_sql = "SELECT * FROM IDENTIFIER(:input || '_result')"
    aggregate_sql = "SELECT sum(n) * :rate AS total FROM IDENTIFIER(:input)"
    results_df = compare(
        stored_sql, aggregate_sql, ["two_amounts"], parameters={"rate": 10}
    )
    assert_rows_equal(
        results_df["isFailed", "row_count", "message"], [(False, 1, None)]
    )
