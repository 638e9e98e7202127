"""Tests that each window gets one final verdict, late rows are retained, and closed windows are evicted from state."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from assayer.jobs.streams.jobs import stream_closed_windows, stream_heartbeat_windows
from assayer.operators.time_windows import TimeWindows, closed_window_volume
from assayer.operators.waiting import compare_latenesses
from assayer.sources.results import ResultTable
from assayer.sources.tables import read_table, stream_table
from assayer.streaming.volume import WINDOW_VERDICTS_SCHEMA, monitor_windows
from tests.odd_tables import split_into_arrival_batches, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    frame,
    stop_at_commit,
    collect_tuples,
    write_tables,
)

QUARTER_HOUR_WINDOWS = TimeWindows(timedelta(minutes=15), lateness=timedelta(minutes=5))


def at(minutes: float, microseconds: int = 0):
    return day(0, minutes=minutes, microseconds=microseconds)


def test_running_monitor_closes_each_window_once_and_evicts_its_state(spark, tmp_path):
    def write_batch(file_name: str, *timestamps: tuple) -> str:
        rows = [
            {"created_at": created_at, "received_at": received_at}
            for created_at, received_at in timestamps
        ]
        return write_tables(tmp_path / "in", file_name, purchase_summary=rows)

    data_dir = write_batch(
        "first", (at(1), at(2)), (at(20, -1), at(20)), (None, at(20))
    )
    purchase_stream = stream_table(spark, data_dir, "purchase_summary")
    verdicts = ResultTable(spark, tmp_path / "verdicts", WINDOW_VERDICTS_SCHEMA)
    late_rows = ResultTable(spark, tmp_path / "late")
    monitor = monitor_windows(
        purchase_stream,
        verdicts,
        late_rows,
        QUARTER_HOUR_WINDOWS,
        every="100 milliseconds",
    )
    try:
        monitor.catch_up()
        assert_rows_equal(verdicts.read(), [])
        write_batch("closing", (at(20), at(21)), (at(2), at(21)), (at(3), at(21, 1)))
        monitor.catch_up()
        assert_rows_equal(verdicts.read(), [(at(0), at(21), 2, False)])
        write_batch("after_an_outage", (at(4), at(60)), (at(70), at(71)))
        monitor.catch_up()
        state_metrics = [
            state
            for progress in monitor.counting.recentProgress
            for state in progress.stateOperators
        ]
    finally:
        monitor.stop()
    later_verdicts = [
        (at(15), at(71), 2, False),
        (at(30), at(71), 0, True),
        (at(45), at(71), 0, True),
    ]
    assert_rows_equal(verdicts.read(), [(at(0), at(21), 2, False), *later_verdicts])
    assert_rows_equal(late_rows.read().select("created_at"), [[at(3)], [at(4)]])
    assert (
        state_metrics[-1].numRowsTotal,
        sum(state.numRowsDroppedByWatermark for state in state_metrics),
    ) == (1, 0)


@pytest.mark.parametrize(
    ("table", "skip"), [("late_rows_15", 0), ("closed_windows_15", 1)]
)
def test_restart_matches_batch_result_without_duplicates(spark, tmp_path, table, skip):
    first_batch, second_batch = split_into_arrival_batches(
        generate_edge_case_tables(seed=2)["purchase_summary"], parts=2
    )
    data_dir = write_tables(tmp_path / "in", purchase_summary=first_batch)
    with stop_at_commit(table, skip, after=True), pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        stream_closed_windows(spark, data_dir, tmp_path / "out")
    write_tables(tmp_path / "in", "rest", purchase_summary=second_batch)
    result_df = stream_closed_windows(spark, data_dir, tmp_path / "out")
    assert_matches_sql(result_df, stream_closed_windows, data_dir)
    expected_df = closed_window_volume(read_table(spark, data_dir, "purchase_summary"))
    assert_rows_equal(
        result_df.filter("window_minutes = 60").drop("window_minutes"),
        collect_tuples(expected_df),
    )


def test_heartbeats_close_empty_windows_as_failed_during_outage(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        purchase_summary=[],
        scheduler_heartbeat=[(1, at(1)), (2, None)],
    )
    purchase_stream, heartbeat_stream = (
        stream_table(spark, data_dir, name)
        for name in ("purchase_summary", "scheduler_heartbeat")
    )
    verdicts = ResultTable(spark, tmp_path / "verdicts", WINDOW_VERDICTS_SCHEMA)
    late_rows = ResultTable(spark, tmp_path / "late")
    monitor = monitor_windows(
        purchase_stream,
        verdicts,
        late_rows,
        QUARTER_HOUR_WINDOWS,
        every="100 milliseconds",
        beats=heartbeat_stream,
    )
    try:
        monitor.catch_up()
        write_tables(
            tmp_path / "in",
            "later",
            scheduler_heartbeat=[(4, at(35)), (3, at(35, -1)), (4, at(35))],
        )
        monitor.catch_up()
        assert_rows_equal(
            verdicts.read(), [(at(0), at(35, -1), 0, True), (at(15), at(35), 0, True)]
        )
        write_tables(tmp_path / "in", "repeated", scheduler_heartbeat=[(1, at(1))])
        monitor.catch_up()
    finally:
        monitor.stop()
    assert (
        verdicts.read().count(),
        late_rows.read().count(),
        late_rows.read().columns,
    ) == (2, 0, purchase_stream.columns)


def test_restart_with_heartbeats_matches_batch_result(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    first_batch, second_batch = split_into_arrival_batches(
        tables["purchase_summary"], parts=2
    )
    initial_heartbeats = [
        hb
        for hb in tables["scheduler_heartbeat"]
        if hb[1] and hb[1] <= max(row[5] for row in first_batch)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        purchase_summary=first_batch,
        scheduler_heartbeat=initial_heartbeats,
    )
    with stop_at_commit("untimely_rows", after=True), pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        stream_heartbeat_windows(spark, data_dir, tmp_path / "out")
    write_tables(
        tmp_path / "in",
        "rest",
        purchase_summary=second_batch,
        scheduler_heartbeat=tables["scheduler_heartbeat"],
    )
    result_df = stream_heartbeat_windows(spark, data_dir, tmp_path / "out")
    assert_matches_sql(result_df, stream_heartbeat_windows, data_dir)
    purchases_df, heartbeats_df = (
        read_table(spark, data_dir, name)
        for name in ("purchase_summary", "scheduler_heartbeat")
    )
    assert_rows_equal(
        result_df,
        collect_tuples(
            closed_window_volume(
                purchases_df,
                TimeWindows(max_skew=timedelta(minutes=5)),
                beats=heartbeats_df,
            )
        ),
    )


def test_max_skew_prevents_future_dated_row_from_closing_windows(spark):
    timestamps = [
        (at(1), at(1)),
        (day(1), at(2)),
        (at(3), at(3)),
        (at(6, 1), at(4)),
        (at(20), at(18)),
    ]
    df = frame(spark, timestamps, "created_at timestamp, received_at timestamp")
    assert (
        closed_window_volume(df, QUARTER_HOUR_WINDOWS).filter("isFailed").count() == 94
    )
    skew_limited_windows = replace(QUARTER_HOUR_WINDOWS, max_skew=timedelta(minutes=2))
    assert_rows_equal(
        closed_window_volume(df, skew_limited_windows), [(at(0), at(18), 2, 1, False)]
    )
    comparison_df = compare_latenesses(
        df, [skew_limited_windows.lateness], skew_limited_windows
    )
    assert_rows_equal(
        comparison_df.select("row_count", "closed_windows", "failed_windows"),
        [(3, 1, 0)],
    )


def test_long_time_range_is_sliced_and_hot_window_is_salted(
    spark, monkeypatch, tiny_slices
):
    monkeypatch.setattr("assayer.operators.time_windows._WINDOWS_PER_SLICE", 2)
    monkeypatch.setattr("assayer.plans.joins.MAX_BROADCAST_ROWS", -1)
    timestamps = [(at(1), at(1))] * 90 + [
        (day(-9000), at(2)),
        (at(80), at(81)),
        (at(16), at(82)),
    ]
    rows = [(*pair, "mine") for pair in timestamps]
    df = frame(
        spark, rows, "created_at timestamp, received_at timestamp, closed_at string"
    )
    expected = [
        (at(15 * n), at(81), 90 * (n == 0), int(n == 1), n > 0) for n in range(5)
    ]
    assert_rows_equal(closed_window_volume(df, QUARTER_HOUR_WINDOWS), expected)
    assert_rows_equal(closed_window_volume(df.limit(0), QUARTER_HOUR_WINDOWS), [])


@pytest.mark.parametrize("length", [timedelta(0), timedelta(microseconds=1_500)])
def test_rejects_invalid_window_length(length):
    with pytest.raises(ValueError, match="length"):
        TimeWindows(length)
