"""Streaming queries that keep alert and status tables up to date.

Rows may arrive weeks late and must not be dropped, so no watermark is used. The state is a streaming aggregate with a
few fixed-size values per key, and partial aggregation before the shuffle handles skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayer.functions.predicates import all_not_null, has_pay_status
from assayer.operators.alerts import (
    get_first_deliveries,
    find_nearest_receipts,
    time_conflicts,
    undelivered_payments,
)
from assayer.operators.run_history import RUN_ORDER, get_latest_run_status
from assayer.plans.joins import salted_join
from assayer.plans.lineage import materialize
from assayer.sources.results import ResultTable
from assayer.streaming.runner import start_stream, start_stream_with_aggregate

TIME_CONFLICTS_SCHEMA = """transaction_id bigint, created_at timestamp, load_id bigint, original_created_at timestamp,
                    original_load_id bigint"""
UNDELIVERED_PAYMENTS_SCHEMA = (
    "transaction_id bigint, paid_at timestamp, due_at timestamp"
)
SUITE_STATUS_SCHEMA = """suite_id bigint, run_id bigint, run_at timestamp, test_count bigint, failed_tests bigint,
                  aborted_tests bigint, isFailed boolean"""


def watch_time_conflicts(
    df: DataFrame,
    alerts_table: ResultTable,
    state_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each conflicting ``created_at`` of a transaction, however far apart the rows arrive.

    The state holds the first delivery read for each transaction. The few deliveries that conflict with it, through a
    different timestamp or an earlier load, are logged to a side table, and alerts are derived from that table alone.
    """
    valid_df = df.filter(all_not_null("transaction_id", "created_at"))
    deliveries = valid_df.select("transaction_id", "load_id", "created_at")
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    by_transaction = deliveries.withColumn("read_at", F.current_timestamp()).groupBy(
        "transaction_id"
    )
    first_seen_df = by_transaction.agg(
        F.min(F.struct("read_at", "load_id", "created_at")).alias("first")
    )
    conflicts_table = ResultTable(df.sparkSession, f"{state_dir}/disputed_deliveries")

    def process_batch(batch_df: DataFrame, state_df: DataFrame, batch_id: int) -> None:
        is_conflict = (F.col("created_at") != F.col("first.created_at")) | (
            F.col("load_id") < F.col("first.load_id")
        )
        stacked_cols = F.stack(
            F.lit(2), "load_id", "created_at", "first.load_id", "first.created_at"
        )
        conflicts_df = salted_join(batch_df, state_df, ["transaction_id"]).filter(
            is_conflict
        )
        unpivoted_df = conflicts_df.select(
            "transaction_id", stacked_cols.alias("load_id", "created_at")
        )
        conflicts_table.append(get_first_deliveries(unpivoted_df), batch_id)
        alerts_table.replace(time_conflicts(conflicts_table.read()), batch_id)

    return start_stream_with_aggregate(
        deliveries, first_seen_df, state_dir, process_batch, trigger_interval
    )


def watch_undelivered_payments(
    payments: DataFrame,
    purchases: DataFrame,
    alerts_table: ResultTable,
    state_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each captured payment whose purchase was not received within an hour of it.

    An alert is raised as soon as the payment is read. It is cleared only by a purchase that was received on time, even
    if that purchase is read later, so an alert is final once all purchases up to ``due_at`` have been read.
    """
    captured_df = payments.filter(has_pay_status("captured"))
    paid_df = captured_df.select(
        "transaction_id", F.col("created_at").alias("paid_at")
    ).dropna()
    receipts = find_nearest_receipts(
        paid_df, purchases.select("transaction_id", "received_at").dropna()
    )

    def process_batch(
        new_payments: DataFrame, updated_receipts: DataFrame, batch_id: int
    ) -> None:
        pending_df = alerts_table.read().drop("due_at").unionByName(new_payments)
        alerts_table.replace(
            undelivered_payments(pending_df, updated_receipts), batch_id
        )

    return start_stream_with_aggregate(
        paid_df, receipts, state_dir, process_batch, trigger_interval
    )


def track_suite_status(
    verdicts: DataFrame,
    status_table: ResultTable,
    state_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each suite's latest run into ``status_table``. A late-arriving older run never replaces a newer one.

    The state holds one verdict per test, regardless of the number of runs: the worst verdict from its latest run.
    """
    latest = F.max(F.struct(*RUN_ORDER, "is_failed")).alias("latest")
    latest_verdicts = (
        verdicts.groupBy("suite_id", "test_id")
        .agg(latest)
        .select("suite_id", "test_id", "latest.*")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = (
            get_latest_run_status(materialize(batch_df))
            .select(status_table.schema.names)
            .subtract(status_table.read())
        )
        status_table.upsert(changed_df, ["suite_id"], batch_id)

    return start_stream(
        latest_verdicts, state_dir, process_batch, "complete", trigger_interval
    )
