"""Backtest candidate lateness and timeout settings for the monitors against historical data.

A short wait gives earlier results, but rejects more rows as late and raises false alarms. All settings share the same
scans, and rows are pre-aggregated before any shuffle, so a skewed window or load adds no cost even if it holds a third
of the table.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.names import quoted
from assayer.functions.predicates import all_not_null, is_true
from assayer.functions.times import floor_div, as_utc_timestamp, microseconds
from assayer.operators.time_windows import WINDOW, TimeWindows
from assayer.plans.joins import broadcast_or_salted_join
from assayer.plans.lineage import materialize
from assayer.plans.windows import OrderedGroups, running_max, running_min

# Capped because each setting adds a column to a per-window table that may be broadcast.
MAX_LATENESS_SETTINGS = 12


def compare_latenesses(
    df: DataFrame,
    latenesses: Iterable[timedelta],
    windows: TimeWindows = TimeWindows(),
    min_rows: int = 1,
) -> DataFrame:
    """Simulate ``monitor_windows`` on ``df`` and return one row per ``lateness_us``, using two scans in total.

    - ``row_count`` and ``late_rows``: the number of on-time and late rows.
    - ``closed_windows`` and ``failed_windows``: the windows evaluated, and those with too few on-time rows.
    - ``false_alarms``: the failed windows that would have passed had their late rows been counted.
    - ``mean_wait_seconds``: the mean time from window end to close, over windows with on-time rows; null if none.

    Rows that lack either timestamp or exceed ``windows.max_skew`` are ignored. If no rows remain, the result is empty.
    """
    if min_rows < 1:
        raise ValueError("min_rows must be positive")
    latenesses_us = _get_distinct_lateness_settings(
        replace(windows, lateness=lateness).lateness_us for lateness in latenesses
    )
    time_cols = windows.time_us(df).alias("time_us"), F.unix_micros(
        as_utc_timestamp(df, windows.arrival)
    ).alias("arrived_us")
    valid_df = df.filter(
        all_not_null(windows.time, windows.arrival) & ~windows.is_ahead(df)
    )
    events = valid_df.select(windows.number(df), *time_cols)
    closing_arrivals = _find_closing_arrivals(events, latenesses_us, windows.length_us)
    counts = _count_late_rows(
        events, _compute_close_times(closing_arrivals, latenesses_us), latenesses_us
    )

    window = F.col(WINDOW)
    on_time_rows = F.col("row_count")
    late_rows = F.col("late_rows")
    first_windows = (
        counts.filter(on_time_rows > 0)
        .groupBy("lateness_us")
        .agg(F.min(WINDOW).alias("first"))
    )
    window_ranges = first_windows.join(
        closing_arrivals.groupBy("lateness_us").agg(F.max("closes").alias("last")),
        "lateness_us",
    )
    is_evaluated = window.between(F.col("first"), F.col("last"))
    closed_count = F.greatest(F.col("last") - F.col("first") + 1, F.lit(0))
    wait_us = F.col("closed_us") - (window + 1) * windows.length_us
    return (
        counts.join(F.broadcast(window_ranges), "lateness_us")
        .groupBy("lateness_us", "first", "last")
        .agg(
            F.sum(on_time_rows).alias("row_count"),
            F.sum(late_rows).alias("late_rows"),
            closed_count.alias("closed_windows"),
            (
                closed_count - F.count_if(is_evaluated & (on_time_rows >= min_rows))
            ).alias("failed_windows"),
            F.count_if(
                is_evaluated
                & (on_time_rows < min_rows)
                & (on_time_rows + late_rows >= min_rows)
            ).alias("false_alarms"),
            _mean_seconds(F.when(is_evaluated & (on_time_rows > 0), wait_us)).alias(
                "mean_wait_seconds"
            ),
        )
        .drop("first", "last")
    )


def compare_timeouts(
    df: DataFrame,
    timeouts: Iterable[timedelta],
    load: str = "load_id",
    arrival: str = "received_at",
) -> DataFrame:
    """Simulate ``monitor_loads`` without a load log and return one row per ``timeout_us``, using a single scan.

    - ``loads`` and ``cut_loads``: the total number of loads, and those that would have closed before their last row.
    - ``row_count`` and ``late_rows``: the number of rows that would have been checked, and rejected as late.
    - ``mean_wait_seconds``: the mean time from a load's first row until it timed out.

    Rows with a null load ID or arrival time are ignored. If no rows remain, the result is empty.
    """
    timeouts_us = _get_distinct_lateness_settings(map(microseconds, timeouts))
    if timeouts_us[0] <= 0:
        raise ValueError("a timeout must be positive")
    arrival_us = F.unix_micros(as_utc_timestamp(df, arrival))
    timeout = F.col("timeout_us")
    # Pre-aggregate into periods as long as the shortest timeout, since no load can time out within one period.
    periods = materialize(
        df.filter(all_not_null(load, arrival))
        .groupBy(
            F.col(quoted(load)).alias("load"),
            floor_div(arrival_us, timeouts_us[0]).alias("period"),
        )
        .agg(
            F.min(arrival_us).alias("first_us"),
            F.max(arrival_us).alias("last_us"),
            F.count("*").alias("rows"),
        )
    )
    with_gaps = (
        OrderedGroups.of(periods, ["load"], ["period"])
        .running(previous_us=running_max("last_us").before())
        .running(longest_pause_us=running_max(F.col("first_us") - F.col("previous_us")))
    )
    is_late = is_true(F.col("longest_pause_us") > timeout)
    return (
        with_gaps.rows.withColumn(
            "timeout_us", F.explode(F.array(*map(_bigint_literal, timeouts_us)))
        )
        .groupBy("timeout_us", "load")
        .agg(
            F.sum(F.when(~is_late, F.col("rows"))).alias("row_count"),
            F.sum(F.when(is_late, F.col("rows")).otherwise(0)).alias("late_rows"),
            (
                F.max(F.when(~is_late, F.col("last_us"))) + timeout - F.min("first_us")
            ).alias("wait_us"),
        )
        .groupBy("timeout_us")
        .agg(
            F.count("*").alias("loads"),
            F.count_if(F.col("late_rows") > 0).alias("cut_loads"),
            F.sum("row_count").alias("row_count"),
            F.sum("late_rows").alias("late_rows"),
            _mean_seconds(F.col("wait_us")).alias("mean_wait_seconds"),
        )
    )


def _get_distinct_lateness_settings(durations_us: Iterable[int]) -> list[int]:
    settings = sorted(set(durations_us))
    if not 1 <= len(settings) <= MAX_LATENESS_SETTINGS:
        raise ValueError(f"give from 1 to {MAX_LATENESS_SETTINGS} settings")
    return settings


def _find_closing_arrivals(
    events: DataFrame, latenesses_us: list[int], length_us: int
) -> DataFrame:
    """For each lateness and window, find the earliest arrivals that close all windows up to the index ``closes``."""

    def build_closing_struct(lateness_us: int) -> Column:
        last_closed = floor_div(F.col("time_us") - lateness_us, length_us) - 1
        return F.struct(
            _bigint_literal(lateness_us).alias("lateness_us"),
            last_closed.alias("closes"),
        )

    # Lateness deadlines split every window at the same few offsets, and all rows in a segment close the same windows.
    segment = sum(
        (F.pmod("time_us", F.lit(length_us)) >= lateness % length_us).cast("int")
        for lateness in latenesses_us
    )
    earliest = events.groupBy(WINDOW, segment).agg(
        *(F.min(name).alias(name) for name in ("time_us", "arrived_us"))
    )
    return materialize(
        earliest.select(
            WINDOW,
            "arrived_us",
            F.inline(F.array(*map(build_closing_struct, latenesses_us))),
        )
    )


def _compute_close_times(
    closing_arrivals: DataFrame, latenesses_us: list[int]
) -> DataFrame:
    """Return each non-empty window with a ``closed_<lateness>`` column per setting, which is null if it stays open."""
    # In descending window order, each window sorts directly after all the arrivals that close it.
    closing_entry = F.struct(
        (-2 * F.col("closes")).alias("back"),
        "arrived_us",
        _bigint_literal(None).alias(WINDOW),
    )
    window_entry = F.struct(
        (1 - 2 * F.col(WINDOW)).alias("back"),
        _bigint_literal(None).alias("arrived_us"),
        WINDOW,
    )
    timeline = closing_arrivals.select(
        "lateness_us", F.inline(F.array(closing_entry, window_entry))
    )
    close_times = (
        OrderedGroups.of(timeline, ["lateness_us"], ["back"])
        .running(closed_us=running_min("arrived_us"))
        .rows
    )
    pivot_cols = (
        F.min(F.when(F.col("lateness_us") == n, F.col("closed_us"))).alias(
            f"closed_{n}"
        )
        for n in latenesses_us
    )
    return materialize(
        close_times.dropna(subset=WINDOW).groupBy(WINDOW).agg(*pivot_cols)
    )


def _count_late_rows(
    events: DataFrame, close_times: DataFrame, latenesses_us: list[int]
) -> DataFrame:
    """Return ``closed_us``, the on-time ``row_count`` and ``late_rows`` for each lateness and non-empty window."""

    def build_counts_struct(lateness_us: int) -> Column:
        closed_us = F.col(f"closed_{lateness_us}")
        late_count = F.count_if(F.col("arrived_us") > closed_us)
        counts = (F.count("*") - late_count).alias("row_count"), late_count.alias(
            "late_rows"
        )
        return F.struct(
            _bigint_literal(lateness_us).alias("lateness_us"),
            F.min(closed_us).alias("closed_us"),
            *counts,
        )

    by_window = broadcast_or_salted_join(events, close_times, [WINDOW]).groupBy(WINDOW)
    window_counts = by_window.agg(
        F.array(*map(build_counts_struct, latenesses_us)).alias("outcomes")
    )
    return materialize(window_counts.select(WINDOW, F.inline("outcomes")))


def _mean_seconds(duration_us: Column) -> Column:
    """Return the exact mean of the non-null durations, truncated to whole seconds."""
    return F.call_function(
        "div",
        F.sum(duration_us.cast("decimal(28, 0)")),
        F.nullifzero(F.count(duration_us)) * 10**6,
    )


def _bigint_literal(number: int | None) -> Column:
    return F.lit(number).cast("bigint")
