import random
from itertools import groupby

import pytest

from assayer.operators.capped_stacking import CappedStacking
from assayer.operators.ceiling_stacking import CeilingStacking
from assayer.operators.ordered_rules import Transitions, apply_ordered
from tests.support import (
    DAY_MS,
    assert_rows_equal,
    frame,
    nulls_first,
    session_settings,
)


def reference_rule_outputs(rows, rule):
    """Apply `rule` sequentially per key and yield each (key, order, input) row with its outputs appended."""
    for _, group in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0]):
        state = None
        for row in group:
            state, outputs = rule(state, row[-1])
            yield (*row, *outputs)


@pytest.mark.parametrize("by", [["key"], []])
def test_history_dependent_state_carries_across_slices_and_batches(
    spark, tiny_slices, by
):
    def rolling_hash(state, value):
        digest = (31 * (state or {"digest": 1})["digest"] + (value or 5)) % 1_000_003
        return {"digest": digest}, (digest, None if value is None else str(value))

    keys = [None] * 900 + (["warm"] * 500 + ["a", "b", "b"] if by else [])
    rows = [(key, n, None if n % 7 == 0 else 2**62 + n) for n, key in enumerate(keys)]
    df = frame(spark, rows[::-1], "key string, n bigint, value bigint")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result = apply_ordered(
            df, by, ["n"], rolling_hash, ["value"], "digest bigint, text string"
        )
        assert_rows_equal(result, reference_rule_outputs(rows, rolling_hash))


@pytest.mark.parametrize(("cap_days", "period_days"), [(90, 30), (10, 7), (1, 30)])
def test_capped_stacking_prefilter_keeps_all_accepted_rows(
    spark, tiny_slices, cap_days, period_days
):
    rng, rows = random.Random(cap_days), []
    for key, steps in (
        ("dense", [0, 0.5, 1]),
        ("bursty", [0] * 8 + [1, 30, 31, 200]),
        (None, [0, 7, 10, 30]),
    ):
        days = -200
        for n in range(500):
            days += rng.choice(steps)
            rows.append((key, n, round(days * DAY_MS)))
    df = frame(spark, rows, "key string, n bigint, start bigint")
    capped = CappedStacking("start", cap_days, period_days)

    result = apply_ordered(
        df, ["key"], ["n"], capped.rule, ["start"], capped.schema, capped.decisive_rows
    )

    assert_rows_equal(result, reference_rule_outputs(rows, capped.rule))


@pytest.mark.parametrize("by", [["key"], []])
def test_prefix_scan_matches_reference_on_skewed_key(spark, tiny_slices, by):
    rng, days, rows = random.Random(1), -500, []
    for n in range(1500):
        days += rng.choice([0, 0, 1, 2, 5, 5, 60])
        rows.append(
            (None if n % 3 == 0 or not by else f"user {n % 100}", n, days * DAY_MS)
        )
    df = frame(spark, rows[::-1], "key string, n bigint, start bigint")
    ceiling = CeilingStacking()
    result = apply_ordered(
        df,
        by,
        ["n"],
        ceiling.rule,
        ["start"],
        ceiling.schema,
        transitions=ceiling.transitions,
    )
    assert_rows_equal(result, reference_rule_outputs(rows, ceiling.rule))


def test_state_machine_job_count_does_not_grow_with_group_size(spark, tiny_slices):
    def remainder_rule(state, digit):
        next_state = (10 * (state or 0) + digit) % 7
        return next_state, (next_state,)

    def count_spark_jobs(size: int) -> int:
        rows = [("hot", n, n * n % 10) for n in range(size)]
        df = frame(spark, rows, "key string, n bigint, digit int")
        transitions = Transitions.between(range(7), remainder_rule)
        spark.sparkContext.setJobGroup(f"scan of {size}", "")
        result = apply_ordered(
            df,
            ["key"],
            ["n"],
            remainder_rule,
            ["digit"],
            "remainder int",
            transitions=transitions,
        )
        assert_rows_equal(result, reference_rule_outputs(rows, remainder_rule))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"scan of {size}")
        )

    assert 0 < count_spark_jobs(3000) <= count_spark_jobs(300)


def test_capped_stacking_prefilter_prunes_dense_input(spark):
    one_year_df = spark.range(100_000).selectExpr("id * 315360 AS start")
    assert (
        CappedStacking("start").decisive_rows(one_year_df, [], ["start"]).count()
        <= 4 * 13
    )


def test_rejects_zero_cap():
    with pytest.raises(ValueError, match="positive"):
        CappedStacking("start", cap_days=0)


def test_cap_boundary_is_inclusive():
    rule = CappedStacking("start").rule
    assert rule(90 * DAY_MS, 0) == (120 * DAY_MS, (True, 120 * DAY_MS))
    assert rule(90 * DAY_MS, -1) == (90 * DAY_MS, (False, 90 * DAY_MS))
