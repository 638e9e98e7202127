from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from assayer.operators.health import (
    guard_row_count,
    compute_hourly_guard_runs,
    monitor_volume,
)
from tests.support import assert_rows_equal, day, frame


def test_lazy_guard_raises_even_if_its_column_is_not_read(spark):
    with pytest.raises(PySparkException, match="must be > 4 but is 3"):
        guard_row_count(spark.range(3), min_rows=5).count()


def test_bounds_include_leading_and_trailing_empty_windows(spark):
    df = frame(spark, [(day(0, hours=1.5),)], "at timestamp")
    hourly_df = monitor_volume(df, "at", bounds=(day(0), day(0, hours=2)))
    assert_rows_equal(
        hourly_df, [(day(0, hours=n), int(n == 1), n != 1) for n in range(3)]
    )


def test_supports_daily_windows_on_date_column(spark):
    df = frame(spark, [(day(n).date(),) for n in (0, 0, 2)], "at date")
    daily_df = monitor_volume(df, "at", min_rows=2, window=timedelta(days=1))
    assert_rows_equal(
        daily_df, [(day(0), 2, False), (day(1), 0, True), (day(2), 1, True)]
    )


def test_supports_sub_hour_windows(spark):
    df = frame(spark, [(day(0, minutes=n),) for n in (14.9, 15, 45)], "at timestamp")
    quarter_hourly_df = monitor_volume(df, "at", window=timedelta(minutes=15))
    assert_rows_equal(
        quarter_hourly_df,
        [(day(0, minutes=15 * n), int(n != 2), n == 2) for n in range(4)],
    )


def test_guard_runs_count_strictly_earlier_rows_across_year_boundary(spark):
    df = frame(
        spark, [(day(0, hours=-1),), (day(0),), (day(0, hours=4),)], "at timestamp"
    )
    runs = compute_hourly_guard_runs(df, "at").select("checked_at", "row_count")
    assert_rows_equal(
        runs,
        [
            (day(0, hours=n), count)
            for n, count in enumerate([0, 1, 2, 2, 2, 2, 3], start=-1)
        ],
    )
