import pytest

from assayer.operators import checks
from tests.support import assert_rows_equal, frame

ID, TIME = "transaction_id", "created_at"

# Each scenario holds (id, time) pairs, then the expected violation counts for parity, dependency, uniqueness and order.
SCENARIOS = {
    "empty": ([], 0, 0, 0, 0),
    "gaps in the ids": ([(1, "a"), (5, "b"), (9, "c")], 0, 0, 0, 0),
    "a conflict that parity cannot see": ([(1, "a"), (1, "b"), (2, "a")], 0, 1, 0, 2),
    "a shared time": ([(1, "a"), (2, "a")], 1, 0, 0, 0),
    "a repeated row": ([(1, "a"), (1, "a")], 0, 0, 1, 0),
    "a swap": ([(1, "a"), (3, "b"), (2, "c")], 0, 0, 0, 2),
    "a late null time": ([(1, "a"), (2, None)], 1, 1, 0, 2),
    "nulls at the start": ([(None, None), (None, None), (1, "a")], 0, 1, 1, 0),
    "text by code point": ([(1, "Z"), (2, "a"), (3, "～"), (4, "😀")], 0, 0, 0, 0),
}


@pytest.mark.parametrize("situation", SCENARIOS)
def test_checks_report_expected_violation_counts(spark, situation):
    pairs, *violations = SCENARIOS[situation]
    df = frame(spark, pairs, f"{ID} bigint, {TIME} string")
    results = (
        checks.check_distinct_parity(df, ID, TIME)
        .union(checks.check_dependency(df, [ID], TIME))
        .union(checks.check_unique(df))
        .union(checks.check_rank_agreement(df, ID, TIME))
    )
    names = ("parity", "dependency", "unique", "order")
    assert_rows_equal(
        results, [(name, count > 0, count) for name, count in zip(names, violations)]
    )


def test_grouped_screening_matches_full_checks(spark):
    rows = [(name, *pair) for name, (pairs, *_) in SCENARIOS.items() for pair in pairs]
    df = frame(spark, rows, f"situation string, {ID} bigint, {TIME} string")
    expected = [
        (name, len(s[0]), s[1] > 0, s[4] > 0) for name, s in SCENARIOS.items() if s[0]
    ]
    assert_rows_equal(checks.screen_ids_against_times(df, ["situation"]), expected)
    assert_rows_equal(
        checks.check_rank_agreement(df, ID, TIME, by=["situation"]),
        [("order", True, 6)],
    )


def test_rank_mismatches_preserves_duplicate_rows(spark, any_layout):
    df = frame(spark, [(1, "b")] * 300 + [(2, "a"), (3, "c")], "a bigint, b string")
    assert_rows_equal(
        checks.rank_mismatches(df, "a", "b"),
        [(1, "b", 1, 2)] * 300 + [(2, "a", 301, 1)],
    )


def test_array_sorted_check_flags_only_decreasing_values(spark):
    arrays = [None, [], [(1,), None, (None,), (1,)], [(2,), None, (1,)]]
    df = frame(spark, [(items,) for items in arrays], "items array<struct<at: bigint>>")
    assert_rows_equal(
        checks.check_array_sorted(df, "items", "at"), [("sorted", True, 1)]
    )
    assert_rows_equal(
        checks.check_array_sorted(df.filter("size(items) <> 3"), "items", "at"),
        [("sorted", False, 0)],
    )


@pytest.mark.parametrize(("min_rows", "shortfall"), [(3, 0), (5, 2), (-(2**63), 0)])
def test_min_rows_check_reports_shortfall(spark, min_rows, shortfall):
    assert_rows_equal(
        checks.check_min_rows(spark.range(3), min_rows, "enough"),
        [("enough", shortfall > 0, shortfall)],
    )
