"""Tables maintained incrementally from a purchase stream that may contain late and duplicate records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayer.functions.times import US_PER_HOUR, floor_div, to_epoch_hour
from assayer.operators.cleaning import filter_complete_purchases
from assayer.operators.health import fill_missing_hours, compute_inactivity_guard_runs
from assayer.operators.spells import aggregate_slots, stack_slots
from assayer.plans.lineage import materialize
from assayer.sources.results import ResultTable
from assayer.sources.schemas import PURCHASE_COLUMNS, SUBSCRIPTION_KEY
from assayer.streaming.runner import append_unseen, start_stream

DISTINCT_PURCHASES_SCHEMA = (
    "user_id bigint, product_id bigint, transaction_id bigint, created_at timestamp"
)
CURRENT_EXPIRIES_SCHEMA = """user_id bigint, product_id bigint, purchase_count bigint, last_created_at timestamp,
                      expire_ms bigint, slots array<struct<
                          slot: bigint, first_at: timestamp, last_at: timestamp, purchase_count: bigint>>"""
HOURLY_VOLUME_SCHEMA = (
    "hour_start timestamp, on_time_rows bigint, late_rows bigint, isFailed boolean"
)
GUARD_RUNS_SCHEMA = """checked_at timestamp, row_count bigint, isFailed boolean, error_message string, silent_runs bigint,
                last_received_at timestamp"""


def forward_distinct_purchases(
    purchases: DataFrame,
    downstream: ResultTable,
    state_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each purchase to ``downstream`` exactly once, regardless of late or duplicate delivery."""
    append_new_rows = partial(append_unseen, downstream, rising="transaction_id")
    return start_stream(
        purchases.select(*PURCHASE_COLUMNS), state_dir, append_new_rows, every=every
    )


def track_current_expiry(
    purchases: DataFrame, table: ResultTable, state_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each subscription's current expiry into ``table``, with its purchases per 30-day slot as ``slots``.

    Deduplication and slot aggregation use Spark's streaming state, and the expiry is recomputed from the slot totals
    alone. A late purchase therefore costs no more for the subscription with the most purchases than for any other.
    """
    slot_totals = aggregate_slots(
        filter_complete_purchases(purchases).dropDuplicates(), SUBSCRIPTION_KEY
    )
    slot_struct = F.struct("slot", "first_at", "last_at", "purchase_count")

    def upsert_expiries(updated_slots: DataFrame, batch_id: int) -> None:
        slots = materialize(updated_slots)
        if table.exists():
            stored_slots = (
                table.read()
                .join(slots, list(SUBSCRIPTION_KEY), "semi")
                .select(*SUBSCRIPTION_KEY, F.inline("slots"))
            )
            slots = slots.unionByName(
                stored_slots.join(slots, [*SUBSCRIPTION_KEY, "slot"], "anti")
            )
        expiries = (
            stack_slots(slots, SUBSCRIPTION_KEY)
            .groupBy(*SUBSCRIPTION_KEY)
            .agg(
                F.sum("purchase_count").alias("purchase_count"),
                F.max("last_at").alias("last_created_at"),
                F.max_by("expire_ms", "slot").alias("expire_ms"),
                F.sort_array(F.collect_list(slot_struct)).alias("slots"),
            )
        )
        table.upsert(expiries, SUBSCRIPTION_KEY, batch_id)

    return start_stream(slot_totals, state_dir, upsert_expiries, "update", every)


def watch_hourly_volume(
    purchases: DataFrame,
    health_table: ResultTable,
    state_dir: str,
    grace_hours: int = 1,
    min_rows: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain row counts per creation hour in ``health_table``, failing hours with too few on-time rows.

    A row is on time if it is received less than ``grace_hours`` after the end of its hour. The counts are a
    streaming aggregate with one state row per hour.
    """
    created_hour = to_epoch_hour("created_at")
    is_late = to_epoch_hour("received_at") > created_hour + grace_hours
    counts = (
        purchases.filter(F.col("created_at").isNotNull())
        .groupBy(created_hour.alias("hour"))
        .agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(is_late).alias("late_rows"),
        )
    )

    def write_hourly_volume(all_counts: DataFrame, batch_id: int) -> None:
        # Consume the whole batch even on replay; otherwise the counts are not committed to the state store.
        hourly_counts = fill_missing_hours(materialize(all_counts))
        health_table.replace(
            hourly_counts.withColumn("isFailed", F.col("on_time_rows") < min_rows),
            batch_id,
        )

    return start_stream(counts, state_dir, write_hourly_volume, "complete", every)


def watch_inactivity(
    purchases: DataFrame,
    beats: DataFrame,
    runs: ResultTable,
    alerts: ResultTable,
    state_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run the row-count guard at every full hour spanned by the heartbeats, and write failed runs to ``alerts``.

    Only heartbeats advance time, so an alert can fire without any purchase arriving. A purchase that is read late
    retracts the alert for its hour. The state holds one row per hour.
    """
    arrivals = purchases.select(
        (to_epoch_hour("received_at") + 1).alias("hour"), "received_at"
    )
    heartbeat_hours = beats.filter(F.col("beat_at").isNotNull()).select(
        to_epoch_hour("beat_at").alias("hour"), "beat_at"
    )
    hourly_stats = (
        arrivals.unionByName(heartbeat_hours, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            F.count("received_at").alias("row_count"),
            F.max("received_at").alias("last_received_at"),
            F.min("beat_at").alias("beat_at"),
        )
    )

    def write_runs_and_alerts(all_stats: DataFrame, batch_id: int) -> None:
        stats = materialize(all_stats)
        next_full_hour = -floor_div(-F.unix_micros(F.min("beat_at")), US_PER_HOUR)
        first_run, last_run = stats.agg(
            next_full_hour, to_epoch_hour(F.max("beat_at"))
        ).first()
        if first_run is not None:
            runs.replace(
                compute_inactivity_guard_runs(
                    stats.drop("beat_at"), first_run, last_run
                ),
                batch_id,
            )
            alerts.replace(runs.read().filter("isFailed"), batch_id)

    return start_stream(
        hourly_stats, state_dir, write_runs_and_alerts, "complete", every
    )
