"""End-to-end example: run two named cases of one subscriber's four purchases through a suite to the JSON report."""

import json
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from assayer.functions.times import timestamp_from_ms
from assayer.operators.cases import check_transform, run_cases
from assayer.operators.checks import (
    ORDER_LABEL,
    PARITY_LABEL,
    check_distinct_parity,
    check_rank_agreement,
)
from assayer.operators.reports import parse_reports, report_json, verdict_lines
from assayer.operators.stacking import Stacking, stack_expiry
from assayer.operators.suites import run_suite
from assayer.sources.results import read_result
from assayer.sources.schemas import EXPIRY_COL, PURCHASE_ORDER, SUBSCRIPTION_KEY
from assayer.sql.table_functions import register_ordered_rule
from assayer.sql.templates import run_sql_tests
from tests.support import assert_rows_equal, frame, records

# Each purchase is (transaction_id, created_at, expected expiry).
CASES = {
    "test1": [
        (70000000, "2020-11-23T09:01:00Z", "2020-12-23T09:01:00Z"),
        (70000001, "2020-11-23T09:15:00.042308Z", "2021-01-22T09:01:00Z"),
        (70000002, "2020-11-23T09:30:00.042308Z", "2021-02-21T09:01:00Z"),
        (70000003, "2020-11-23T09:45:00.042308Z", "2021-03-23T09:01:00Z"),
    ],
    "test2": [
        (70000000, "2020-11-23T09:01:00Z", "2020-12-23T09:01:00Z"),
        (70000001, "2020-11-23T09:15:00.042308Z", "2021-01-22T09:01:00Z"),
        (70000002, "2021-01-23T09:30:00.042308Z", "2021-02-22T09:30:00.042Z"),
        (70000003, "2021-01-23T09:45:00.042308Z", "2021-03-25T09:30:00.042Z"),
    ],
}
# The last expected expiry is off by one day: 22 February plus 30 days is 24 March. The suite must catch it.
CORRECTED_EXPIRIES = {("test2", 70000003): "2021-03-24T09:30:00.042Z"}


@pytest.fixture(scope="module")
def cases(spark):
    schema = "user_id bigint, product_id bigint, transaction_id bigint, created_at timestamp, expected timestamp"
    return {
        name: frame(
            spark,
            [
                (1, 1, txn_id, *map(datetime.fromisoformat, times))
                for txn_id, *times in rows
            ],
            schema,
        )
        for name, rows in CASES.items()
    }


def stack(purchases, rule=Stacking()):
    stacked_df = stack_expiry(purchases, SUBSCRIPTION_KEY, PURCHASE_ORDER, rule=rule)
    return stacked_df.withColumn(EXPIRY_COL, timestamp_from_ms(F.col("expire_ms")))


@pytest.fixture(scope="module")
def results(spark, cases):
    tests = {
        f"UDF {name}": partial(check_transform, df, stack, PURCHASE_ORDER)
        for name, df in cases.items()
    }
    tests[PARITY_LABEL] = partial(
        check_distinct_parity, cases["test1"], "transaction_id", "created_at"
    )
    tests[ORDER_LABEL] = partial(
        check_rank_agreement, cases["test1"], "transaction_id", "created_at"
    )
    return run_suite(spark, tests).select("test_id", "isFailed", "info")


def test_only_row_with_wrong_expected_expiry_fails(cases):
    assert_rows_equal(
        run_cases(cases, stack).filter("isFailed").select("test_id", "transaction_id"),
        CORRECTED_EXPIRIES,
    )


def test_verdict_lines_show_check_status(results):
    assert_rows_equal(
        verdict_lines(results.filter("info IS NULL")),
        [
            [
                "For every (transaction_id) there is one and only one (created_at): passed"
            ],
            ["Transaction_ids are consecutive: passed"],
        ],
    )


def test_json_report_includes_every_row(results):
    def build_expected_info(case_name):
        return [
            {
                "transaction_id": txn_id,
                "created_at": created_at,
                EXPIRY_COL: CORRECTED_EXPIRIES.get((case_name, txn_id), expected),
                "expected": expected,
                "isFailed": (case_name, txn_id) in CORRECTED_EXPIRIES,
            }
            for txn_id, created_at, expected in CASES[case_name]
        ]

    assert json.loads(report_json(results).first()["data"]) == [
        {"test_id": PARITY_LABEL, "isFailed": False, "info": []},
        {"test_id": ORDER_LABEL, "isFailed": False, "info": []},
        {
            "test_id": "UDF test1",
            "isFailed": False,
            "info": build_expected_info("test1"),
        },
        {
            "test_id": "UDF test2",
            "isFailed": True,
            "info": build_expected_info("test2"),
        },
    ]


def test_json_report_round_trips(results):
    [report] = records(parse_reports(report_json(results), "data"))
    assert report["tests"] == [
        row | {"info": row["info"] or []} for row in records(results.orderBy("test_id"))
    ]


def test_sql_template_with_registered_udtf_flags_same_row(spark, cases, tmp_path):
    def next_expiry(expiry, start):
        expiry = max(start, expiry or start) + 30 * 86_400_000
        return expiry, (expiry,)

    register_ordered_rule(
        spark, "stacked", next_expiry, ["start_ms"], "expire_ms bigint"
    )
    for name, df in cases.items():
        df.createOrReplaceTempView(name)
    template = """
        WITH purchases AS (SELECT *, unix_millis(created_at) AS start_ms FROM IDENTIFIER(:input))
        SELECT transaction_id, timestamp_millis(expire_ms) AS actual, expected
        FROM stacked(TABLE(purchases) PARTITION BY (user_id, product_id) ORDER BY (created_at, transaction_id))"""
    verdicts_df = run_sql_tests(
        spark, template, list(cases), f"{tmp_path}/verdicts", f"{tmp_path}/failures"
    )
    counts_df = verdicts_df.select("test_id", "isFailed", "row_count", "violations")
    assert_rows_equal(counts_df, [("test1", False, 4, 0), ("test2", True, 4, 1)])
    [failure] = records(read_result(spark, f"{tmp_path}/failures"))
    row = json.loads(failure["row_json"])
    assert {
        (failure["test_id"], row["transaction_id"]): row["actual"]
    } == CORRECTED_EXPIRIES
