import random
from collections import defaultdict
from datetime import UTC

import pytest
from pyspark.sql import functions as F

from assayer.functions.times import timestamp_from_us
from assayer.operators.spells import (
    count_active_subscriptions,
    current_expiries,
    find_subscription_periods,
)
from assayer.operators.stacking import (
    Stacking,
    fill_expiry,
    stack_expiry,
    apply_stacking_rules,
)
from tests.support import (
    DAY_MS,
    assert_rows_equal,
    day,
    frame,
    ms,
    read_rows,
    reference_stacked_expiries,
    collect_tuples,
)


def chain(spark, *starts):
    rows = [("k", n, start) for n, start in enumerate(starts)]
    return frame(spark, rows, "key string, n bigint, created_at timestamp")


@pytest.mark.parametrize(
    ("starts", "expiries"),
    [
        pytest.param(
            [day(0), day(30), day(61)],
            [day(30), day(60), day(91)],
            id="at expiry, then a lapse",
        ),
        pytest.param(
            [day(0), None, day(10)],
            [day(30), None, day(60)],
            id="a null start uses no period",
        ),
        pytest.param([day(0, microseconds=999)], [day(30)], id="starts are floored"),
        pytest.param(
            [day(-30_000, microseconds=-1)],
            [day(-29_970, milliseconds=-1)],
            id="also before 1970",
        ),
        pytest.param(
            [day(60), day(290)],
            [day(90), day(320)],
            id="720 hours across clock changes",
        ),
        pytest.param(
            [day(100), day(0)], [day(130), day(160)], id="the given order counts"
        ),
    ],
)
def test_stack_expiry_computes_expected_expiries(spark, starts, expiries):
    stacked_df = stack_expiry(chain(spark, *starts), ["key"], ["n"])
    assert_rows_equal(
        stacked_df,
        [
            ("k", n, start, ms(expiry))
            for n, (start, expiry) in enumerate(zip(starts, expiries))
        ],
    )


def test_fill_expiry_continues_from_stored_expiries(spark):
    rows = [
        (day(0), day(100)),
        (day(10), None),
        (day(20), day(5)),
        (day(21), None),
        (None, day(7)),
        (None, None),
    ]
    df = frame(spark, rows, "created_at timestamp, stored timestamp")
    filled_df = fill_expiry(df, [], ["created_at"], stored="stored")
    assert_rows_equal(
        filled_df,
        [
            (*row, ms(end and day(end)))
            for row, end in zip(rows, [100, 130, 5, 51, 7, None])
        ],
    )


def test_timestamp_ntz_is_treated_as_utc(spark, data_root, any_layout):
    orders_by_status = defaultdict(list)
    for order in read_rows(data_root / "sf0.001", "orders"):
        orders_by_status[order["o_orderstatus"]].append(
            (order["o_orderdate"].replace(tzinfo=UTC), order["o_orderkey"])
        )
    expected = []
    for orders in orders_by_status.values():
        starts, keys = zip(*sorted(orders))
        expected += zip(keys, reference_stacked_expiries(starts, period_days=2))

    df = spark.read.parquet(str(data_root / "sf0.001/orders.parquet"))
    stacked_df = stack_expiry(
        df,
        ["o_orderstatus"],
        ["o_orderdate", "o_orderkey"],
        "o_orderdate",
        rule=Stacking(2),
    )

    assert stacked_df.dtypes == [*df.dtypes, ("expire_ms", "bigint")]
    assert_rows_equal(stacked_df.select("o_orderkey", "expire_ms"), expected)


def test_out_of_range_expiries_are_exact_in_ms_and_null_as_timestamps(spark):
    purchases_df = spark.range(4_000).select(
        "id", F.timestamp_seconds("id").alias("created_at")
    )
    rules = {"in_ms": Stacking(40_000), "in_us": Stacking(40_000, "us")}
    stacked_df = apply_stacking_rules(purchases_df, [], ["created_at"], rules)
    assert (
        stacked_df.filter(
            ~F.col("in_ms").eqNullSafe((F.col("id") + 1) * 40_000 * DAY_MS)
        ).count()
        == 0
    )
    assert (
        stacked_df.filter(timestamp_from_us(F.col("in_us")).isNotNull()).count() == 73
    )


@pytest.mark.parametrize("settings", [{"period_days": 0}, {"precision": "s"}])
def test_rejects_invalid_stacking_settings(settings):
    with pytest.raises(ValueError):
        Stacking(**settings)


def test_subscription_periods_and_daily_active_counts(spark):
    periods_df = find_subscription_periods(
        chain(spark, day(0), day(30, microseconds=999), day(61.5), None), ["key"]
    )
    assert collect_tuples(periods_df.orderBy("spell_no")) == [
        ("k", 1, day(0), 2, ms(day(60)), None),
        ("k", 2, day(61.5), 1, ms(day(91.5)), 1.5 * DAY_MS),
    ]
    active_df = count_active_subscriptions(periods_df, ["key"], until=F.lit(day(63.9)))
    assert_rows_equal(
        active_df, [("k", day(n).date(), 1) for n in [*range(61), 62, 63]]
    )


def test_current_expiry_is_null_on_int64_overflow(spark):
    schema = "key string, slot bigint, first_at timestamp, last_at timestamp, purchase_count bigint"
    totals_df = frame(
        spark, [("k", n, day(30 * n), day(30 * n), 10**9) for n in range(5)], schema
    )
    in_range_df = current_expiries(totals_df.filter("slot < 3"), ["key"])
    assert_rows_equal(
        in_range_df.select("expire_ms"), [[ms(day(0)) + 90 * 10**9 * DAY_MS]]
    )
    assert_rows_equal(
        current_expiries(totals_df, ["key"]).select("purchase_count", "expire_ms"),
        [(5 * 10**9, None)],
    )


def test_expiries_within_int64_range_are_exact(spark):
    period_ms = 30 * DAY_MS
    starts = (ms(day(0)), -9 * 10**15, (2**63 - 1) % period_ms)
    rows = [
        (start, (2**63 - 1 - start) // period_ms + excess)
        for start in starts
        for excess in (0, 1, 10**12)
    ]
    shifted_df = frame(spark, rows, "start bigint, n bigint").select(
        "*", Stacking().shifted(F.col("start"), F.col("n"))
    )
    assert_rows_equal(
        shifted_df,
        [
            (start, n, start + n * period_ms if start + n * period_ms < 2**63 else None)
            for start, n in rows
        ],
    )
