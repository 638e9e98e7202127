"""Tests that the allowed-lateness and timeout comparisons predict the monitors' behavior for each setting."""

from datetime import timedelta

import pytest

from assayer.operators.time_windows import TimeWindows
from assayer.operators.waiting import compare_latenesses, compare_timeouts
from assayer.sources.tables import read_table, stream_table
from assayer.streaming.load_monitor import LoadTables, monitor_loads
from tests.support import EPOCH, assert_rows_equal, day, frame, records, write_tables

MINUTE = timedelta(minutes=1)
MINUTE_US = 60_000_000


def reference_lateness(
    rows: list[tuple[int, int]], window_size: int, lateness: int, min_rows: int
) -> tuple:
    """Compute the expected result for (event time, arrival time) rows. All input times are in minutes."""
    window_stats, late_rows = [], 0
    for window in range(min(rows)[0] // window_size, max(rows)[0] // window_size + 1):
        window_end = (window + 1) * window_size
        closed_at = min(
            (
                arrival
                for event_time, arrival in rows
                if event_time >= window_end + lateness
            ),
            default=None,
        )
        arrivals = [
            arrival
            for event_time, arrival in rows
            if event_time // window_size == window
        ]
        if closed_at is not None:
            on_time_rows = sum(arrival <= closed_at for arrival in arrivals)
            late_rows += len(arrivals) - on_time_rows
            if on_time_rows or window_stats:
                window_stats.append(
                    (on_time_rows, len(arrivals), closed_at - window_end)
                )
    failed_totals = [
        total for on_time_rows, total, _ in window_stats if on_time_rows < min_rows
    ]
    delays_seconds = [
        60 * delay for on_time_rows, _, delay in window_stats if on_time_rows
    ]
    window_counts = (
        len(window_stats),
        len(failed_totals),
        sum(total >= min_rows for total in failed_totals),
    )
    mean_delay = (
        int(sum(delays_seconds) / len(delays_seconds)) if delays_seconds else None
    )
    return (
        lateness * MINUTE_US,
        len(rows) - late_rows,
        late_rows,
        *window_counts,
        mean_delay,
    )


@pytest.mark.parametrize(("min_rows", "broadcast_rows"), [(1, 1_000), (3, -1)])
def test_compare_latenesses_matches_reference(
    spark, monkeypatch, tiny_slices, min_rows, broadcast_rows
):
    monkeypatch.setattr("assayer.plans.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    regular_events = [
        (minute, minute + minute**3 % 47 - 2)
        for minute in range(-200, 400, 7)
        if not 90 < minute < 160
    ]
    events = [*regular_events, *[(20, 21)] * 45, (-900, 300), (120, 390)]
    rows = [
        (EPOCH + event_time * MINUTE, EPOCH + arrival * MINUTE, "mine")
        for event_time, arrival in events
    ]
    df = frame(
        spark,
        [*rows, (None, EPOCH), (EPOCH, None)],
        "made timestamp, came timestamp, time_us string",
    )
    windows = TimeWindows(15 * MINUTE, time="made", arrival="came")
    latenesses = [0, 4, 15, 22, 10_000]
    comparison_df = compare_latenesses(
        df, (lateness * MINUTE for lateness in [*latenesses, 4]), windows, min_rows
    )
    assert_rows_equal(
        comparison_df,
        [reference_lateness(events, 15, lateness, min_rows) for lateness in latenesses],
    )


def test_compare_timeouts_matches_streaming_monitor(spark, tmp_path, tiny_slices):
    arrivals = [(1, 0, 0), (1, 10, 0), (2, 0, 0), (2, 10, 1), (2, 11, 0), (4, 999, 0)]
    arrivals += [(3, minute + 30 * (minute > 120), 0) for minute in range(0, 200, 2)]
    rows = [
        {"load_id": load, "received_at": day(0, minutes=n, microseconds=offset_us)}
        for load, n, offset_us in arrivals
    ]
    data_dir = write_tables(tmp_path / "in", purchase_summary=rows, load_log=[])
    comparison_df = compare_timeouts(
        read_table(spark, data_dir, "purchase_summary"),
        [MINUTE, 10 * MINUTE, 32 * MINUTE],
    )
    assert_rows_equal(
        comparison_df,
        [
            (MINUTE_US, 4, 3, 4, 102, 60),
            (10 * MINUTE_US, 4, 2, 65, 41, 2_550),
            (32 * MINUTE_US, 4, 0, 106, 0, 5_655),
        ],
    )
    purchase_stream, log_stream = (
        stream_table(spark, data_dir, name) for name in ("purchase_summary", "load_log")
    )
    tables = LoadTables.under(spark, str(tmp_path / "out"), purchase_stream.schema)
    monitor_loads(
        purchase_stream, log_stream, tables, timeout=10 * MINUTE
    ).awaitTermination()
    assert {
        load["load_id"]: load["late_rows"] for load in records(tables.overview())
    } == {1: 0, 2: 2, 3: 39, 4: 0}


@pytest.mark.parametrize("compare", [compare_latenesses, compare_timeouts])
@pytest.mark.parametrize("minutes", [[], [-1], range(1, 14)])
def test_rejects_invalid_durations(spark, compare, minutes):
    df = frame(spark, [], "load_id bigint, created_at timestamp, received_at timestamp")
    with pytest.raises(ValueError):
        compare(df, [n * MINUTE for n in minutes])
