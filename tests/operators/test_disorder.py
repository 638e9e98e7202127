import random
from collections import defaultdict

import pytest

from assayer.jobs.checks.jobs import fewest_rows_out_of_order
from assayer.operators.disorder import count_out_of_order_rows
from tests.support import assert_rows_equal, frame, read_rows


def reference_min_removals(pairs) -> int:
    values = [b for _, b in sorted(pairs)]
    lis_lengths = []
    for value in values:
        lis_lengths.append(
            1
            + max(
                (length for length, prev in zip(lis_lengths, values) if prev <= value),
                default=0,
            )
        )
    return len(values) - max(lis_lengths)


def test_out_of_order_counts_match_reference(spark, any_layout):
    rng = random.Random(2)
    groups = {
        "sorted": [(n, n // 2) for n in range(300)],
        "reversed": [(n, -n) for n in range(250)],
        "random": [(rng.randrange(60), rng.randrange(60)) for _ in range(380)],
        "jittered": [(n, n + rng.randint(-2, 2)) for n in range(600)],
        "one stray among swaps": [(-1, 999), *((n, n ^ 1) for n in range(280))],
        "copies outweigh a chain": [(0, 500)] * 120
        + [(n, n ^ 1) for n in range(1, 200)],
        None: [(1, 1)],
    }
    df = frame(
        spark,
        [(name, *pair) for name, pairs in groups.items() for pair in pairs],
        "name string, a int, b int",
    )
    expected = [
        (name, len(pairs), reference_min_removals(pairs))
        for name, pairs in groups.items()
    ]
    assert_rows_equal(count_out_of_order_rows(df, "a", "b", ["name"]), expected)


@pytest.mark.parametrize("tables", ["sample", "odd_dir", "empty_dir"])
def test_daily_job_matches_reference(spark, request, data_root, tables):
    data_dir = (
        str(data_root / "sf0.01")
        if tables == "sample"
        else request.getfixturevalue(tables)
    )
    pairs_by_date = defaultdict(list)
    for row in read_rows(data_dir, "purchase_summary"):
        if None not in (pair := (row["transaction_id"], row["created_at"])):
            pairs_by_date[row["received_at"].date()].append(pair)
    expected = [
        (date, len(pairs), reference_min_removals(pairs))
        for date, pairs in pairs_by_date.items()
    ]
    assert_rows_equal(fewest_rows_out_of_order(spark, data_dir), expected)
