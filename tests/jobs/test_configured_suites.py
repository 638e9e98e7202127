"""Test the jobs with free-form error messages against brute-force reference results."""

import pytest

from assayer.jobs.checks.jobs import CHECKABLE_TABLES, rule_driven_checks
from assayer.jobs.suites.jobs import isolated_suite_outcomes, suite_call_errors
from assayer.operators.suites import ERROR_FIELDS
from assayer.sources.results import read_result
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    read_rows,
    records,
    write_tables,
)

VIOLATIONS_SQL = {
    "parity": "SELECT abs(count(DISTINCT {a}) - count(DISTINCT {b})) FROM {table}",
    "dependency": "SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {a} HAVING count(DISTINCT {b}) <> 1)",
    "unique": "SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {a} HAVING count(*) > 1)",
    "order": """SELECT count(*) FROM (
                    SELECT 1 FROM {table}
                    QUALIFY rank() OVER (ORDER BY {a} NULLS FIRST, {b} NULLS FIRST)
                         <> rank() OVER (ORDER BY {b} NULLS FIRST, {a} NULLS FIRST))""",
    "min_rows": "SELECT greatest({min_rows} - count(*), 0) FROM {table}",
}

EDGE_CASE_RULES = [
    ("order", "payment_transaction", "pay_status", "currency_code", None),
    ("order", "load_log", "marked_faulty", "marked_faulty", None),
    ("dependency", "load_log", "declared_rows", "declared_rows", None),
    ("parity", "subscription_products", "product_name", "product_name", None),
    ("unique", "purchase_summary", "user_id", "not needed", None),
    ("unique", "purchase_summary", "user_id", "not needed", None),
    ("unique", "purchase_summary", "USER_ID", None, None),
    ("Unique", "purchase_summary", "user_id", None, None),
    ("min_rows", "test_suites", None, None, 1),
    ("min_rows", "load_log", "not needed", None, 0),
    (None, None, None, None, None),
]


def count_violations_with_sql(connection, rule) -> int | None:
    sql = VIOLATIONS_SQL.get(rule["check_kind"])
    table = rule["target_table"]
    if sql is None or table not in CHECKABLE_TABLES:
        return None
    columns = {
        suffix: rule[f"column_{suffix}"] for suffix in "ab" if f"{{{suffix}}}" in sql
    }
    if not set(columns.values()) <= set(connection.table(table).columns):
        return None
    min_rows = 1 if rule["min_rows"] is None else rule["min_rows"]
    return connection.sql(
        sql.format(table=table, min_rows=min_rows, **columns)
    ).fetchall()[0][0]


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_every_rule_returns_result_or_error(
    spark, data_root, empty_dir, tmp_path, tables
):
    rules = [
        (rule_id, "same label ", *rule) for rule_id, rule in enumerate(EDGE_CASE_RULES)
    ]
    edge_case_dir = write_tables(
        tmp_path, **generate_edge_case_tables() | {"check_rules": rules}
    )
    data_dir = {
        "sample": str(data_root / "sf0.01"),
        "odd": edge_case_dir,
        "empty": empty_dir,
    }[tables]
    with connect_duckdb(data_dir) as connection:
        counts = [
            (rule, count_violations_with_sql(connection, rule))
            for rule in read_rows(data_dir, "check_rules")
        ]

    results_df = rule_driven_checks(spark, data_dir)

    assert_rows_equal(
        results_df.drop("message"),
        [(r["rule_id"], r["test_id"], n != 0, n, n is None) for r, n in counts],
    )
    assert all(
        row["message"] if row["is_error"] else row["message"] is None
        for row in records(results_df)
    )


@pytest.mark.parametrize("tables", ["sample", "odd_dir", "empty_dir"])
def test_reports_invalid_suite_entries(spark, request, data_root, tmp_path, tables):
    data_dir = (
        str(data_root / "sf0.01")
        if tables == "sample"
        else request.getfixturevalue(tables)
    )
    cases = {
        (row["suite_id"], row["case_name"])
        for row in read_rows(data_dir, "test_case_rows")
    }
    invalid_by_suite = [
        [
            (suite_id, position, name)
            for position, name in enumerate(tests or [], 1)
            if (suite_id, name) not in cases
        ]
        for suite_id, _, tests in map(dict.values, read_rows(data_dir, "test_suites"))
    ]

    first_errors_df = suite_call_errors(spark, data_dir)
    isolated_suite_outcomes(spark, data_dir, tmp_path)
    all_errors_df = read_result(spark, tmp_path / "entry_errors")

    assert_rows_equal(
        first_errors_df.drop(*ERROR_FIELDS),
        [entries[0] for entries in invalid_by_suite if entries],
    )
    assert_rows_equal(
        all_errors_df.drop(*ERROR_FIELDS),
        [entry for entries in invalid_by_suite for entry in entries],
    )
    for row in records(first_errors_df.union(all_errors_df)):
        assert (
            all(row[field] for field in ERROR_FIELDS)
            and (row["test_id"] or "") in row["message"]
        )
