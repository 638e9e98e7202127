"""Tests that heartbeats close idle loads and that late rows are released only if their load still passes its checks."""

import pytest
from pyspark.errors import StreamingQueryException

from assayer.jobs.streams.jobs import stream_late_row_recovery
from assayer.sources.schemas import TABLE_SCHEMAS
from assayer.streaming.late_rows import LateRows
from assayer.streaming.load_monitor import LoadTables
from tests.support import assert_rows_equal, day, stop_at_commit, write_tables


def hour(offset: float):
    return day(0, hours=offset)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run the job on new (load ID, transaction ID, creation second) rows that arrive an hour before a heartbeat."""

    def run_job(arrival_hour: int, *rows: tuple, loads: tuple = ()):
        purchases = [
            (1, 1, None, txn_id, day(-9, seconds=second), hour(arrival_hour), load_id)
            for load_id, txn_id, second in rows
        ]
        load_log = [
            {"load_id": load_id, "finished_at": hour(arrival_hour)} for load_id in loads
        ]
        heartbeats = [(arrival_hour, hour(arrival_hour + 1)), (arrival_hour, None)]
        tables = {
            "purchase_summary": purchases,
            "load_log": load_log,
            "scheduler_heartbeat": heartbeats,
        }
        return stream_late_row_recovery(
            spark,
            write_tables(tmp_path, f"at{arrival_hour}", **tables),
            tmp_path / "out",
        )

    return run_job


@pytest.fixture
def late(spark, tmp_path) -> LateRows:
    output_dir = str(tmp_path / "out")
    return LateRows.under(
        LoadTables.under(spark, output_dir, TABLE_SCHEMAS["purchase_summary"]),
        output_dir,
    )


def test_late_rows_are_validated_with_all_released_rows_across_restarts(deliver, late):
    closed_loads_df = deliver(
        0, (1, 10, 10), (2, 20, 20), (3, 30, 31), (3, 31, 30), loads=(1, 2, 3, 4)
    )
    assert_rows_equal(
        closed_loads_df["load_id", "outcome"],
        [(1, "published"), (2, "published"), (3, "order_failed"), (4, "empty")],
    )
    with stop_at_commit("recovered_rows"), pytest.raises(InterruptedError):
        deliver(2, (1, 12, 12), (2, 20, 21), (3, 32, 32), (4, 40, 40))
    result_df = deliver(4, (1, 11, 13), (2, 22, 22))
    first_rechecks = [
        (1, "recovered"),
        (2, "parity_failed"),
        (3, "load_refused"),
        (4, "recovered"),
    ]
    assert_rows_equal(
        late.rechecks.read()["load_id", "outcome"],
        [*first_rechecks, (1, "order_failed"), (2, "recovered")],
    )
    assert_rows_equal(
        late.released().select("transaction_id"), [[10], [12], [20], [22], [40]]
    )
    expected = [
        (1, 2, "order_failed", 1),
        (2, 2, "recovered", 1),
        (3, 1, "load_refused", 0),
        (4, 1, "recovered", 1),
    ]
    assert_rows_equal(
        result_df["load_id", "late_rows", "late_outcome", "recovered_rows"], expected
    )
    late.recover()
    assert late.released().count() == 5


def test_late_row_recovery_is_deferred_until_load_is_published(spark, tmp_path, late):
    rows = [(1, 1, None, 10, day(-9, seconds=n), hour(n), 1) for n in (0, 5)]
    data_dir = write_tables(
        tmp_path, purchase_summary=rows, load_log=[], scheduler_heartbeat=[]
    )
    with stop_at_commit("published_loads"), pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        stream_late_row_recovery(spark, data_dir, tmp_path / "out")
    late.recover()
    assert (late.monitor.late.read().count(), late.released().count()) == (1, 0)
    result_df = stream_late_row_recovery(spark, data_dir, tmp_path / "out")
    assert_rows_equal(
        result_df["published_rows", "late_outcome", "recovered_rows"],
        [(1, "parity_failed", 0)],
    )
