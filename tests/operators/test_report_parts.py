import json
from collections import defaultdict

import pytest

from assayer.jobs.suites.jobs import suite_json_report, suite_report_parts
from assayer.operators.report_parts import report_parts, write_report_text
from tests.support import frame, read_rows, session_settings, collect_tuples


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_concatenated_parts_match_full_reports_in_run_order(
    spark, request, tiny_slices, tables
):
    data_dir = request.getfixturevalue(tables)
    documents = defaultdict(str)
    for suite_id, _, text in sorted(
        collect_tuples(suite_report_parts(spark, data_dir))
    ):
        documents[suite_id] += text
    full_reports = dict(collect_tuples(suite_json_report(spark, data_dir)))
    tests_by_suite = {
        row["suite_id"]: row["tests"] for row in read_rows(data_dir, "test_suites")
    }
    assert documents.keys() == full_reports.keys()
    for suite_id, tests in zip(documents, map(json.loads, documents.values())):
        assert sorted(map(json.dumps, tests)) == sorted(
            map(json.dumps, json.loads(full_reports[suite_id]))
        )
        assert [test["test_id"] for test in tests[:-2]] == [
            f"UDF {name}" for name in tests_by_suite[suite_id]
        ]


@pytest.mark.parametrize("sizes", [[0, 900, 1, 0, 0, 30], []])
def test_large_result_splits_into_files_that_concatenate_to_valid_json(
    spark, tmp_path, tiny_slices, sizes
):
    name = 'say "]},\n'
    results = frame(
        spark,
        [(position, name) for position in range(len(sizes))],
        "turn int, test_id string",
    )
    rows = [
        (position, n // 2, n // 2 or None)
        for position, size in enumerate(sizes)
        for n in range(size)
    ]
    details = frame(spark, rows[::-1], "turn int, n int, value int")
    parts = report_parts(results, details, ["turn"], ["n"], fragments_per_part=7)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_report_text(parts, f"{tmp_path}/report")
    texts = [file.read_text() for file in sorted((tmp_path / "report").glob("part-*"))]
    expected = [
        {"test_id": name, "info": [{"value": n // 2 or None} for n in range(size)]}
        for size in sizes
    ]
    assert json.loads("".join(texts)) == expected
    assert max(len(line) for text in texts for line in text.splitlines()) < 200 and (
        len(texts) > 4 or not sizes
    )
