"""Test the jobs that read or write JSON against Python's standard library parser."""

import json
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from assayer.jobs.catalog import get_reference_sql
from assayer.jobs.checks import jobs as checks
from assayer.jobs.histories.jobs import history_sorted_check
from assayer.jobs.loading.jobs import ingest_purchase_feed
from assayer.jobs.suites.jobs import (
    chained_test_suite,
    compare_expected_null_safe,
    parse_archived_reports,
    suite_json_report,
)
from assayer.sources.results import ResultTable, read_result
from assayer.sources.schemas import EXPIRY_COL, PURCHASE_COLUMNS
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    read_rows,
    records,
    stop_at_commit,
    collect_tuples,
    write_tables,
)

TIME_PATTERN = r"(\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?"
ISO_TIMESTAMP_PATTERN = rf"(\d{{4}})-(\d\d)-(\d\d)T{TIME_PATTERN}Z"
SQL_TIMESTAMP_PATTERN = rf"(\d{{4}})-(\d\d)-(\d\d) {TIME_PATTERN}(?: UTC)?"

# Synthetic JSON values that are deliberately malformed or cover edge cases.
EDGE_CASE_VALUES = [
    *"null true 7 -0 7.0 7e0 07 +7 NaN [] [7] {} 9223372036854775807 9223372036854775808 -9223372036854775808".split(),
    *[
        '"7"',
        '""',
        "'x'",
        '"\\u0041\\n"',
        '"\t"',
        '"\\q"',
        '{"a":1,"a":2}',
        "[null]",
        "[{}]",
        '"[]"',
        '"true"',
    ],
    *(
        f'"{timestamp}"'
        for timestamp in [
            "2024-02-29 23:59:59.999999 UTC",
            "2023-02-29 00:00:00",
            "2024-03-10T02:30:00.5Z",
            "2024-03-10 02:30:00",
            "2024-03-10T02:30:00",
            "2024-03-10 02:30:00Z",
            "2024-03-10T24:00:00Z",
            "2024-03-10T23:59:60Z",
            "2024-03-10T02:30:00.1234567Z",
            "2024-03-10T02:30:00.Z",
            "2024-03-10T02:30:00Z\\n",
            "2024-03-10T02:30:00\\u005a",
            "2024-3-10T02:30:00Z",
            "1582-10-10T00:00:00Z",
            "0000-01-01T00:00:00Z",
            "9999-12-31T23:59:59Z",
            "٢٠٢٤-03-10T02:30:00Z",
        ]
    ),
]
VALID_LINE_FIELDS = {
    "user_id": "1",
    "product_id": "2",
    EXPIRY_COL: "null",
    "transaction_id": "3",
    "created_at": '"2024-05-06 07:08:09"',
}
VALID_DETAIL_FIELDS = {
    "transaction_id": "1",
    "created_at": '"2024-05-06T07:08:09Z"',
    "expected": "null",
    "isFailed": "false",
}


def to_json_object(fields: dict) -> str:
    return "{" + ",".join(f'"{name}":{value}' for name, value in fields.items()) + "}"


def generate_edge_case_objects(fields: dict) -> list[str]:
    valid_json = to_json_object(fields)
    texts = [
        to_json_object(fields | {name: value})
        for name in [*fields, "memo"]
        for value in EDGE_CASE_VALUES
    ]
    texts += [valid_json.replace(name, name.upper()) for name in fields]
    return texts + [valid_json[:-1] + f',"{name}":null}}' for name in fields]


def generate_corrupted_variants(text: str) -> list[str | None]:
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        "[]",
        f" \n{text}\t\r",
        f"[{text}]",
        f"﻿{text}",
        f"/**/{text}",
    ]
    texts += [
        text + suffix
        for suffix in (text, "," + text, "x", "]", "}", ",", ",1]", ',"a":1')
    ]
    texts += [text[:length] for length in range(len(text))]
    positions = (rng.randrange(len(text)) for _ in range(300))
    return texts + [
        text[:pos] + rng.choice('{}[],:"\\ 0e-') + text[pos + rng.randint(0, 1) :]
        for pos in positions
    ]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text or "", parse_constant=reject_constant)


def require_type(value, expected_type):
    if value is not None and (
        type(value) is not expected_type
        or expected_type is int
        and not -(2**63) <= value < 2**63
    ):
        raise ValueError(value)
    return value


def parse_timestamp(value, *patterns):
    if require_type(value, str) is None:
        return None
    for pattern in patterns:
        if match := re.fullmatch(pattern, value, re.ASCII):
            return datetime(
                *map(int, match.groups()[:6]),
                int((match[7] or "").ljust(6, "0")),
                tzinfo=UTC,
            )
    raise ValueError(value)


def expected_line_outcome(text) -> tuple:
    null_fields = (None,) * 5
    try:
        fields = require_type(parse_strict_json(text), dict)
    except ValueError:
        fields = None
    if fields is None:
        return "malformed", *null_fields
    if any(fields.get(name) is None for name in PURCHASE_COLUMNS):
        return "missing", *null_fields
    try:
        user_id, product_id, transaction_id = (
            require_type(fields[name], int) for name in PURCHASE_COLUMNS[:3]
        )
        expiry, created_at = (
            parse_timestamp(
                fields.get(name), ISO_TIMESTAMP_PATTERN, SQL_TIMESTAMP_PATTERN
            )
            for name in (EXPIRY_COL, "created_at")
        )
    except ValueError:
        return "bad_type", *null_fields
    return "ok", user_id, product_id, expiry, transaction_id, created_at


def parse_report_rows(text) -> list[tuple]:
    def enumerate_objects(items):
        if type(items) is not list or any(type(item) is not dict for item in items):
            raise ValueError(items)
        return list(enumerate(items, 1))

    rows = []
    try:
        for test_no, test in enumerate_objects(parse_strict_json(text)):
            test_fields = (
                True,
                require_type(test.get("test_id"), str),
                require_type(test.get("isFailed"), bool),
            )
            for detail_no, detail in enumerate_objects(
                require_type(test.get("info"), list) or []
            ) or [(0, {})]:
                timestamps = (
                    parse_timestamp(detail.get(name), ISO_TIMESTAMP_PATTERN)
                    for name in ("created_at", EXPIRY_COL, "expected")
                )
                detail_fields = (
                    require_type(detail.get("transaction_id"), int),
                    *timestamps,
                    require_type(detail.get("isFailed"), bool),
                )
                rows.append((test_no, detail_no, *test_fields, *detail_fields))
    except ValueError:
        return [(0, 0, False, *[None] * 7)]
    return rows


def test_feed_validation_matches_python_parser(spark, data_root, tmp_path):
    duplicate_key_lines = [
        to_json_object(VALID_LINE_FIELDS).replace("{", f'{{"user_id":{value},')
        for value in ("9", '"x"', "null")
    ]
    texts = [
        row["raw_text"] for row in read_rows(data_root / "sf0.01", "purchase_feed")
    ]
    texts += (
        generate_edge_case_objects(VALID_LINE_FIELDS)
        + generate_corrupted_variants(to_json_object(VALID_LINE_FIELDS))
        + duplicate_key_lines
    )
    data_dir = write_tables(
        tmp_path / "in",
        purchase_feed=[(n, "a.json", text) for n, text in enumerate(texts)],
    )

    result_df = ingest_purchase_feed(spark, data_dir, tmp_path / "out")

    assert_rows_equal(
        result_df,
        [(n, "a.json", *expected_line_outcome(text)) for n, text in enumerate(texts)],
    )
    quarantine_df = (
        ResultTable(spark, tmp_path / "out/feed_quarantine")
        .read()
        .select("line_id", "raw_text")
    )
    assert_rows_equal(
        quarantine_df,
        [
            (n, text)
            for n, text in enumerate(texts)
            if expected_line_outcome(text)[0] != "ok"
        ],
    )


def test_feed_ingestion_is_idempotent_after_interruption(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        purchase_feed=[(1, "a", to_json_object(VALID_LINE_FIELDS)), (2, "a", "{")],
    )
    with stop_at_commit("feed_quarantine"), pytest.raises(InterruptedError):
        ingest_purchase_feed(spark, data_dir, tmp_path / "out")
    write_tables(
        tmp_path / "in",
        "later",
        purchase_feed=[(3, "b", to_json_object(VALID_LINE_FIELDS))],
    )
    for _ in range(2):
        result_df = ingest_purchase_feed(spark, data_dir, tmp_path / "out")
        assert_rows_equal(
            result_df.select("line_id", "outcome"),
            [(1, "ok"), (2, "malformed"), (3, "ok")],
        )


def test_archived_report_parsing_matches_python_parser(spark, data_root, tmp_path):
    test_fields = {
        "test_id": '" a\\"b "',
        "isFailed": "true",
        "info": f"[{to_json_object(VALID_DETAIL_FIELDS)}]",
    }
    texts = [
        row["report_text"] for row in read_rows(data_root / "sf0.01", "report_archive")
    ]
    texts += generate_corrupted_variants(f"[{to_json_object(test_fields)}]") + [
        f"[{value}]" for value in EDGE_CASE_VALUES
    ]
    texts += [f"[{{}},{test}]" for test in generate_edge_case_objects(test_fields)]
    texts += [
        f'[{{"info":[{{}},{detail}]}}]'
        for detail in generate_edge_case_objects(VALID_DETAIL_FIELDS)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        report_archive=[(n, 1, None, text) for n, text in enumerate(texts)],
    )

    result_df = parse_archived_reports(spark, data_dir, tmp_path / "out")

    expected = [
        (n, *row) for n, text in enumerate(texts) for row in parse_report_rows(text)
    ]
    assert_rows_equal(result_df, expected)
    quarantine_df = (
        ResultTable(spark, tmp_path / "out/unreadable_reports")
        .read()
        .select("report_id", "report_text")
    )
    assert_rows_equal(
        quarantine_df,
        [(n, texts[n]) for n, _, _, readable, *_ in expected if not readable],
    )


def test_json_report_contains_suite_result_rows(spark, odd_dir):
    def format_iso_timestamp(timestamp):
        precision = (
            "microseconds"
            if timestamp.microsecond % 1000
            else "milliseconds" if timestamp.microsecond else "seconds"
        )
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None).isoformat(timespec=precision)
            + "Z"
        )

    expected = Counter(
        (
            row.pop("suite_id"),
            json.dumps(row | {"info": row["info"] or []}, default=format_iso_timestamp),
        )
        for row in records(chained_test_suite(spark, odd_dir))
    )
    reports = records(suite_json_report(spark, odd_dir))
    assert len(reports) == len({suite_id for suite_id, _ in expected}) > 1
    assert (
        Counter(
            (r["suite_id"], json.dumps(test))
            for r in reports
            for test in json.loads(r["data"])
        )
        == expected
    )


def test_health_report_matches_individual_checks(spark, odd_dir, tmp_path):
    purchase_filter = "table_name = 'purchase_summary' AND test_id = 'purchase'"
    check_specs = {
        "no purchase twice": (
            checks.duplicate_key_check,
            "sum(violations)",
            purchase_filter,
        ),
        "one time per id": (checks.one_time_per_transaction, "count(*)", "true"),
        "lists are sorted": (history_sorted_check, "count(*)", "isFailed"),
        "stacking is as expected": (compare_expected_null_safe, "count(*)", "isFailed"),
    }
    with connect_duckdb(odd_dir) as connection:
        counts = {
            name: connection.sql(
                f"SELECT {agg_expr} FROM ({get_reference_sql(job)}) WHERE {condition}"
            ).fetchall()[0][0]
            for name, (job, agg_expr, condition) in check_specs.items()
        }
    [[report_json]] = checks.production_health_report(
        spark, odd_dir, tmp_path
    ).collect()
    report = {test["test_id"]: test for test in json.loads(report_json)}

    expected = counts | {"purchases exist": 0, "payments exist": 0}
    assert {name: test["violations"] for name, test in report.items()} == expected
    failed_df = read_result(
        spark, tmp_path / report["stacking is as expected"]["rows_in"]
    )
    assert failed_df.count() > 100
    columns = ["suite_id", "case_name", "row_id", EXPIRY_COL, "expected"]
    comparison_df = compare_expected_null_safe(spark, odd_dir)
    assert_rows_equal(
        failed_df.select(columns),
        collect_tuples(comparison_df.filter("isFailed").select(columns)),
    )


def test_missing_fields_are_checked_before_types_and_long_numbers_are_valid_json(
    spark, tmp_path
):
    fields_without_id = {
        name: value
        for name, value in VALID_LINE_FIELDS.items()
        if name != "transaction_id"
    }
    outcomes = {
        to_json_object(fields_without_id | {"user_id": '{"a":1,"a":2}'}): "missing",
        to_json_object(VALID_LINE_FIELDS | {"user_id": '{"a":1,"a":2}'}): "bad_type",
        to_json_object(VALID_LINE_FIELDS | {"user_id": "7" * 1_200}): "bad_type",
        to_json_object(VALID_LINE_FIELDS | {"memo": "7" * 1_200}): "ok",
        to_json_object(VALID_LINE_FIELDS | {"memo": "0" * 1_200}): "malformed",
    }
    data_dir = write_tables(
        tmp_path, purchase_feed=[(n, "file", text) for n, text in enumerate(outcomes)]
    )
    assert_rows_equal(
        ingest_purchase_feed(spark, data_dir).select("line_id", "outcome"),
        enumerate(outcomes.values()),
    )


@pytest.mark.parametrize(
    "job", [ingest_purchase_feed, parse_archived_reports, suite_json_report]
)
def test_empty_tables_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
