"""Test the state of output tables after reruns, failed checks and interruptions."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from assayer.jobs.health import jobs as health
from assayer.jobs.loading import jobs as loading
from assayer.operators import merging
from assayer.operators.cleaning import classify_purchases
from assayer.sources.files import get_shared_folder
from assayer.sources.results import ResultTable, read_result
from assayer.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    read_rows,
    rows_written,
    stop_at_commit,
    collect_tuples,
    write_tables,
)


def payments(data_dir: Path, *ids_in_time_order: int) -> str:
    rows = [
        (txn_id, 1, 1, day(n), 499, "USD", "Captured", None)
        for n, txn_id in enumerate(ids_in_time_order)
    ]
    return write_tables(data_dir, payment_transaction=rows)


def test_release_is_published_only_if_checks_pass_and_write_commits(spark, tmp_path):
    out_dir = tmp_path / "out"
    assert loading.tested_table_release(
        spark, payments(tmp_path / "good", 1, 5), out_dir
    ).first()["published"]
    assert not loading.tested_table_release(
        spark, payments(tmp_path / "swapped", 8, 7), out_dir
    ).first()["published"]
    assert_rows_equal(
        read_result(spark, out_dir / "release_verdicts").select("isFailed"),
        [[False], [False], [True]],
    )
    with stop_at_commit("released_purchases"), pytest.raises(InterruptedError):
        loading.tested_table_release(spark, payments(tmp_path / "stopped", 9), out_dir)
    assert_rows_equal(
        read_result(spark, out_dir / "released_purchases").select("transaction_id"),
        [[1], [5]],
    )


def test_failed_row_count_guard_preserves_previous_report(
    spark, odd_dir, empty_dir, tmp_path
):
    row_count = len(read_rows(odd_dir, "purchase_summary"))
    for _ in range(2):
        assert_rows_equal(
            health.row_count_guard(spark, odd_dir, tmp_path), [(row_count, row_count)]
        )
    with pytest.raises(PySparkException, match="ERROR: row count must be > 0 but is 0"):
        health.row_count_guard(spark, empty_dir, tmp_path)
    assert read_result(spark, tmp_path / "purchase_report").count() == row_count


def test_missing_table_does_not_fail_other_row_counts(spark, tmp_path):
    counts_df = health.table_row_counts(spark, payments(tmp_path, 1))
    assert_rows_equal(
        counts_df, [("purchase_summary", None, True), ("payment_transaction", 1, False)]
    )


def test_hourly_guard_catches_up_after_interruption(spark, odd_dir, tmp_path):
    rows = sorted(
        read_rows(odd_dir, "purchase_summary"), key=lambda row: row["received_at"]
    )
    data_dir = write_tables(tmp_path / "in", purchase_summary=rows[:50])
    out_dir = tmp_path / "out"
    with stop_at_commit("guard_alerts"), pytest.raises(InterruptedError):
        health.hourly_guard_schedule(spark, data_dir, out_dir)
    write_tables(tmp_path / "in", "later", purchase_summary=rows[50:])
    for _ in range(2):
        assert_matches_sql(
            health.hourly_guard_schedule(spark, data_dir, out_dir),
            health.hourly_guard_schedule,
            data_dir,
        )
    alerts_df = read_result(spark, out_dir / "guard_alerts")
    assert_rows_equal(
        alerts_df.select("error_message"), [["ERROR: row count must be > 0 but is 0"]]
    )


def test_cleaning_overwrites_both_tables_and_is_idempotent(spark, odd_dir, tmp_path):
    loading.quarantine_bad_purchases(spark, odd_dir, tmp_path)
    rerun_df = loading.quarantine_bad_purchases(spark, odd_dir, tmp_path)
    assert_matches_sql(rerun_df, loading.quarantine_bad_purchases, odd_dir)
    clean_df = read_result(spark, tmp_path / "clean_purchases")
    products_df = read_table(spark, odd_dir, "subscription_products")
    assert_rows_equal(
        classify_purchases(clean_df, products_df).select("outcome").distinct(),
        [["kept"]],
    )


def test_incremental_merge_resumes_and_skips_already_merged_rows(
    spark, odd_dir, tmp_path
):
    job = loading.incremental_expiry_merge
    with stop_at_commit("current_purchases", skip=1), pytest.raises(InterruptedError):
        job(spark, odd_dir, tmp_path)
    table = ResultTable(spark, tmp_path / "current_purchases")
    assert len(table.batch_ids()) == 1
    assert_matches_sql(job(spark, odd_dir, tmp_path), job, odd_dir)

    merging.merge_batch(
        read_table(spark, odd_dir, "purchase_summary"), table, batch_id=1_000
    )
    assert table.read_batches({1_000}).count() == 0


def test_incremental_merge_handles_out_of_order_loads_and_late_rows(spark, tmp_path):
    def write_purchases(name: str, *rows: tuple) -> str:
        purchases = [
            (1, 1, None, txn_id, day(txn_id), day(9), load_id)
            for load_id, txn_id in rows
        ]
        return write_tables(tmp_path / "in", name, purchase_summary=purchases)

    job = loading.incremental_expiry_merge
    out_dir = tmp_path / "out"
    job(spark, write_purchases("first", (1, 1), (3, 3)), out_dir)
    data_dir = write_purchases("late", (2, 2), (3, 4))
    expiries_df = job(spark, data_dir, out_dir).selectExpr(
        "timestamp_millis(expire_ms)"
    )
    assert_rows_equal(expiries_df, [[day(n)] for n in (31, 61, 91, 121)])
    assert_matches_sql(job(spark, data_dir, out_dir), job, data_dir)
    assert max(ResultTable(spark, out_dir / "current_purchases").batch_ids()) + 1 == 4


@pytest.mark.parametrize("job", [loading.quarantine_bad_purchases])
def test_job_that_writes_its_result_leaves_no_scratch_files(
    spark, odd_dir, tiny_slices, job
):
    scratch_dir = Path(get_shared_folder(spark), "assayer/scratch")
    paths_before = set(scratch_dir.glob("*"))
    assert job(spark, odd_dir).count() > 0
    assert set(scratch_dir.glob("*")) == paths_before


def test_reassigning_purchase_to_another_user_recomputes_both_chains(spark, tmp_path):
    rows = [
        (1, 1, None, 1, day(0), day(0), 1),
        (1, 1, None, 2, day(1), day(1), 1),
        (2, 1, None, 3, day(2), day(2), 1),
    ]
    data_dir = write_tables(
        tmp_path, purchase_summary=[*rows, (2, 1, None, 1, day(0), day(9), 2)]
    )
    merged_df = loading.incremental_expiry_merge(spark, data_dir)
    expiries_df = merged_df.selectExpr(
        "transaction_id", "user_id", "timestamp_millis(expire_ms)"
    )
    assert_rows_equal(expiries_df, [(1, 2, day(30)), (2, 1, day(31)), (3, 2, day(60))])


@pytest.mark.parametrize("most_broadcast", [-1, 10_000])
def test_batch_with_few_corrections_has_bounded_write_amplification(
    spark, tmp_path, monkeypatch, most_broadcast
):
    def write_and_merge_load(load_id: int, *rows: tuple) -> str:
        purchases = [
            (user_id, 1, None, txn_id, day(created_day), day(9), load_id)
            for user_id, txn_id, created_day in rows
        ]
        data_dir = write_tables(
            tmp_path / "in", f"load{load_id}", purchase_summary=purchases
        )
        merging.merge_batch(
            read_table(spark, data_dir, "purchase_summary").filter(
                f"load_id = {load_id}"
            ),
            table,
        )
        return data_dir

    monkeypatch.setattr("assayer.plans.joins.MAX_BROADCAST_ROWS", most_broadcast)
    table = ResultTable(spark, tmp_path / "out", merging.STACKED_PURCHASES_SCHEMA)
    write_and_merge_load(
        1,
        *((user_id, 10 * user_id + n, n) for user_id in range(1, 6) for n in (1, 3, 5)),
    )
    late_row = (1, 12, 2)
    tied_timestamp_row = (2, 24, 5)
    reassigned_row = (4, 33, 8)
    new_rows = [(4 + n % 3, 100 + n, 9 + n) for n in range(1_000)]
    with rows_written() as write_counts:
        data_dir = write_and_merge_load(
            2, late_row, tied_timestamp_row, reassigned_row, *new_rows
        )
    assert_matches_sql(
        table.read().drop("received_at"), loading.incremental_expiry_merge, data_dir
    )
    assert len(new_rows) < sum(write_counts) < 4 * len(new_rows)


def test_history_merge_is_idempotent(spark, odd_dir, tmp_path):
    merged_rows = collect_tuples(
        loading.merge_history_purchases(spark, odd_dir, tmp_path)
    )
    table = ResultTable(spark, tmp_path / "restored_purchases")
    merging.backfill_from_source(
        merging.get_latest_history_purchases(
            read_table(spark, odd_dir, "purchase_history")
        ),
        table,
    )
    assert_rows_equal(table.read(), merged_rows)
