"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from assayer.jobs.streams import jobs
from assayer.sources.results import ResultTable, read_result
from assayer.sources.tables import FILES_PER_BATCH_CONFIG_KEY, stream_table
from assayer.streaming.purchases import (
    DISTINCT_PURCHASES_SCHEMA,
    forward_distinct_purchases,
)
from assayer.streaming.runner import catch_up
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    session_settings,
    stop_at_commit,
    write_tables,
)

# (job, table whose second commit triggers the failure, whether that commit completes before the failure)
RESTART_CASES = [
    (jobs.stream_load_monitor, "arrivals", False),
    (jobs.stream_rule_driven_checks, "arrivals", True),
    (jobs.stream_hourly_volume, "hourly_volume", True),
    (jobs.stream_current_expiry, "current_expiries", False),
    (jobs.stream_distinct_purchases, "distinct_purchases", False),
    (jobs.stream_distinct_purchases, "distinct_purchases", True),
    (jobs.stream_time_conflicts, "time_conflicts", True),
    (jobs.stream_undelivered_payments, "undelivered_payments", False),
    (jobs.stream_suite_status, "suite_status", True),
]


@pytest.mark.parametrize(("job", "table", "after"), RESTART_CASES)
def test_restart_with_shuffled_input_and_new_file_matches_reference_sql(
    spark, tmp_path, job, table, after
):
    tables = generate_edge_case_tables(seed=2)
    for rows in tables.values():
        random.Random(3).shuffle(rows)

    def write_batch(part: int) -> str:
        return write_tables(
            tmp_path / "in",
            f"part{part}",
            **{name: rows[part::3] for name, rows in tables.items()},
        )

    data_dir = write_batch(0)
    out_dir = tmp_path / "out"
    write_batch(1)
    with session_settings(spark, {FILES_PER_BATCH_CONFIG_KEY: "1"}):
        with stop_at_commit(table, skip=1, after=after), pytest.raises(
            StreamingQueryException, match="stopped by"
        ):
            job(spark, data_dir, out_dir)
        write_batch(2)
        assert_matches_sql(job(spark, data_dir, out_dir), job, data_dir)


@pytest.mark.parametrize(
    ("table", "skip"), [("arrivals", 1), ("load_verdicts", 0), ("healthy_loads", 0)]
)
def test_invalid_load_rows_are_never_written_downstream(spark, tmp_path, table, skip):
    for file_name, rows in {
        "first": [(1, 10, 1), (2, 20, 1)],
        "rest": [(1, 11, 0), (2, 21, 2)],
    }.items():
        purchases = [
            (1, 1, None, txn_id, day(days), day(9), load_id)
            for load_id, txn_id, days in rows
        ]
        data_dir = write_tables(
            tmp_path / "in", file_name, purchase_summary=purchases, load_log=[]
        )
    with session_settings(spark, {FILES_PER_BATCH_CONFIG_KEY: "1"}):
        expect_failure = pytest.raises(
            (StreamingQueryException, InterruptedError), match="stopped by"
        )
        with stop_at_commit(table, skip), expect_failure:
            jobs.stream_load_monitor(spark, data_dir, tmp_path / "out")
        jobs.stream_load_monitor(spark, data_dir, tmp_path / "out")
    all_files_df = spark.read.parquet(
        *map(str, (tmp_path / "out/healthy_loads").rglob("*.parquet"))
    )
    assert_rows_equal(all_files_df.select("transaction_id").distinct(), [[20], [21]])
    assert read_result(spark, tmp_path / "out/healthy_loads").count() == 2


def test_load_reopened_by_later_run_is_published_or_retracted_in_full(spark, tmp_path):
    def ingest_batch(file_name: str, *rows: tuple) -> None:
        purchases = [
            (1, 1, None, txn_id, day(days), day(9), load_id)
            for load_id, txn_id, days in rows
        ]
        data_dir = write_tables(
            tmp_path / "in", file_name, purchase_summary=purchases, load_log=[]
        )
        jobs.stream_load_monitor(spark, data_dir, tmp_path / "out")

    def read_healthy_loads():
        return read_result(spark, tmp_path / "out/healthy_loads").select(
            "load_id", "transaction_id"
        )

    ingest_batch("first", (1, 10, 1), (2, 20, 1), (2, 20, 2))
    assert_rows_equal(read_healthy_loads(), [(1, 10)])
    ingest_batch("rest", (1, 11, 0), (2, 21, 2))
    assert_rows_equal(read_healthy_loads(), [(2, 20), (2, 20), (2, 21)])


def test_only_on_time_purchase_retracts_alert(spark, tmp_path):
    charges = [
        (txn_id, 1, 1, day(0), 499, "USD", "captured", None) for txn_id in (1, 2, 3, 4)
    ]
    data_dir = write_tables(
        tmp_path / "in", payment_transaction=charges, purchase_summary=[]
    )
    assert (
        jobs.stream_undelivered_payments(spark, data_dir, tmp_path / "out").count() == 4
    )
    received_at_by_id = {
        1: day(0, hours=1),
        2: day(0, hours=-1),
        3: day(0, hours=1, microseconds=1),
    }
    purchases = [
        (1, 1, None, txn_id, None, received_at, 1)
        for txn_id, received_at in received_at_by_id.items()
    ]
    write_tables(tmp_path / "in", "later", purchase_summary=purchases)
    alerts_df = jobs.stream_undelivered_payments(spark, data_dir, tmp_path / "out")
    assert_rows_equal(
        alerts_df, [(txn_id, day(0), day(0, hours=1)) for txn_id in (3, 4)]
    )


def test_running_stream_deduplicates_across_micro_batches(spark, tmp_path):
    def write_batch(file_name: str, *txn_ids: int) -> str:
        return write_tables(
            tmp_path / "in",
            file_name,
            purchase_summary=[{"transaction_id": n} for n in txn_ids],
        )

    table = ResultTable(spark, tmp_path / "table", DISTINCT_PURCHASES_SCHEMA)
    purchase_stream = stream_table(
        spark, write_batch("first", 1, 1), "purchase_summary"
    )
    query = forward_distinct_purchases(
        purchase_stream, table, str(tmp_path / "state"), every="100 milliseconds"
    )
    try:
        catch_up(query)
        write_batch("second", 1, 2)
        catch_up(query)
    finally:
        query.stop()
    assert_rows_equal(table.read().select("transaction_id"), [[1], [2]])


def test_heartbeat_only_input_raises_alerts_without_duplicates_after_restart(
    spark, tmp_path
):
    heartbeats = [(1, day(0)), (2, day(0, minutes=61))]
    data_dir = write_tables(
        tmp_path / "in", purchase_summary=[], scheduler_heartbeat=heartbeats
    )
    out_dir = tmp_path / "out"
    with stop_at_commit("silence_alerts"), pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        jobs.stream_guard_on_silence(spark, data_dir, out_dir)
    write_tables(tmp_path / "in", "later", scheduler_heartbeat=[(3, day(0, hours=2))])
    jobs.stream_guard_on_silence(spark, data_dir, out_dir)
    alerts_df = read_result(spark, out_dir / "silence_alerts").select(
        "checked_at", "silent_runs"
    )
    assert_rows_equal(alerts_df, [(day(0, hours=hour), hour + 1) for hour in range(3)])
