"""Jobs that read tables as streams.

Each job processes the files that have arrived since its last run with the same ``out_dir``, then stops and
returns the table it maintains. Processing is exactly-once: a restart neither loses nor double-counts rows.
"""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators.rules import GROUP_VERDICT_SCHEMA, run_rules_by_group
from assayer.operators.time_windows import TimeWindows
from assayer.plans.concurrency import run_concurrently
from assayer.sources.files import stores_its_result
from assayer.sources.results import ResultTable, resolve_output_folder
from assayer.sources.tables import read_table, stream_table
from assayer.streaming import alerts, loads, purchases
from assayer.streaming.late_rows import LateRows
from assayer.streaming.load_monitor import LoadTables, monitor_loads
from assayer.streaming.runner import LOOKUP_PAGE_ROWS
from assayer.streaming.volume import (
    WINDOW_VERDICTS_SCHEMA,
    monitor_windows,
    with_late_row_counts,
)

WINDOW_MINUTES = (60, 15)


@stores_its_result
def stream_load_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each new load, writing verdicts to ``load_verdicts`` and passing loads to ``healthy_loads``."""
    output_dir = resolve_output_folder(spark, out_dir)
    purchase_stream = _read_purchase_stream(spark, data_dir)
    load_log = stream_table(spark, data_dir, "load_log")
    verdicts = ResultTable(
        spark, f"{output_dir}/load_verdicts", loads.LOAD_VERDICTS_SCHEMA
    )
    downstream = ResultTable(
        spark, f"{output_dir}/healthy_loads", purchase_stream.schema
    )
    loads.forward_healthy_loads(
        purchase_stream, load_log, verdicts, downstream, _get_state_dir(verdicts)
    )
    forwarded_counts = (
        downstream.read().groupBy("load_id").agg(F.count("*").alias("forwarded_rows"))
    )
    return (
        verdicts.read()
        .drop("forwarded")
        .join(forwarded_counts, "load_id", "left")
        .fillna({"forwarded_rows": 0})
    )


@stores_its_result
def stream_rule_driven_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the checks configured in ``check_rules`` on each new load and forward the loads with no violations.

    Writes verdicts to ``load_rule_verdicts``, with a message for each broken rule, and forwarded rows to
    ``checked_loads``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    purchase_stream = _read_purchase_stream(spark, data_dir)
    load_log = stream_table(spark, data_dir, "load_log")
    verdicts = ResultTable(
        spark,
        f"{output_dir}/load_rule_verdicts",
        f"load_id bigint, {GROUP_VERDICT_SCHEMA}, forwarded boolean",
    )
    downstream = ResultTable(
        spark, f"{output_dir}/checked_loads", purchase_stream.schema
    )

    def evaluate_rules(load_rows: DataFrame, load_ids: DataFrame) -> DataFrame:
        results = run_rules_by_group(
            read_table(spark, data_dir, "check_rules"),
            "purchase_summary",
            load_rows,
            load_ids,
        )
        return results.withColumnRenamed("group_passed", "forwarded")

    loads.forward_healthy_loads(
        purchase_stream,
        load_log,
        verdicts,
        downstream,
        _get_state_dir(verdicts),
        evaluate_rules,
    )
    return verdicts.read().drop("message")


@stores_its_result
def stream_load_closing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Close each load at its logged finish or after an hour of inactivity, and publish it immediately if healthy.

    Appends to ``closed_loads`` and ``published_loads``. Rows arriving after their load closed go to ``late_load_rows``.
    """
    purchase_stream, load_log = (
        stream_table(spark, data_dir, name, all_at_once=True)
        for name in ("purchase_summary", "load_log")
    )
    tables = LoadTables.under(
        spark, resolve_output_folder(spark, out_dir), purchase_stream.schema
    )
    monitor_loads(
        purchase_stream, load_log, tables, timeout=timedelta(hours=1)
    ).awaitTermination()
    return tables.overview()


@stores_its_result
def stream_late_row_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Close loads using the scheduler heartbeat as well, then release late rows if their load remains healthy.

    Writes the same tables as ``stream_load_closing``, so it needs a separate output directory. Also writes verdicts
    for late rows to ``late_row_rechecks`` and the passing rows to ``recovered_rows``.
    """
    table_names = ("purchase_summary", "load_log", "scheduler_heartbeat")
    purchase_stream, load_log, heartbeats = (
        stream_table(spark, data_dir, name, all_at_once=True) for name in table_names
    )
    output_dir = resolve_output_folder(spark, out_dir)
    late_rows = LateRows.under(
        LoadTables.under(spark, output_dir, purchase_stream.schema), output_dir
    )
    monitor_loads(
        purchase_stream,
        load_log,
        late_rows.monitor,
        timeout=timedelta(hours=1),
        beats=heartbeats,
    ).awaitTermination()
    late_rows.recover()
    return late_rows.overview()


@stores_its_result
def stream_closed_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one final row-count verdict per 60-minute and 15-minute window, allowing one hour of lateness.

    Appends to ``closed_windows_<minutes>``. Rows arriving after their window closed go to ``late_rows_<minutes>``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    purchase_stream = stream_table(
        spark, data_dir, "purchase_summary", all_at_once=True
    )

    def run_window_monitor(minutes: int) -> DataFrame:
        windows = TimeWindows(timedelta(minutes=minutes), lateness=timedelta(hours=1))
        verdicts = ResultTable(
            spark, f"{output_dir}/closed_windows_{minutes}", WINDOW_VERDICTS_SCHEMA
        )
        late_table = ResultTable(
            spark, f"{output_dir}/late_rows_{minutes}", purchase_stream.schema
        )
        monitor_windows(purchase_stream, verdicts, late_table, windows).wait()
        with_counts = with_late_row_counts(verdicts.read(), late_table.read(), windows)
        return with_counts.select(
            F.lit(minutes).cast("bigint").alias("window_minutes"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(run_window_monitor, minutes) for minutes in WINDOW_MINUTES)
        ),
    )


@stores_its_result
def stream_heartbeat_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each hourly window's final row-count verdict on time, even with an idle stream or clock skew.

    A window closes at the first heartbeat or purchase an hour past its end. Appends to ``heartbeat_windows``. Rows
    that arrive later, or are timestamped more than five minutes after their arrival time, go to ``untimely_rows``.
    """
    table_names = ("purchase_summary", "scheduler_heartbeat")
    purchase_stream, heartbeats = (
        stream_table(spark, data_dir, name, all_at_once=True) for name in table_names
    )
    output_dir = resolve_output_folder(spark, out_dir)
    windows = TimeWindows(max_skew=timedelta(minutes=5))
    verdicts = ResultTable(
        spark, f"{output_dir}/heartbeat_windows", WINDOW_VERDICTS_SCHEMA
    )
    untimely_table = ResultTable(
        spark, f"{output_dir}/untimely_rows", purchase_stream.schema
    )
    monitor_windows(
        purchase_stream, verdicts, untimely_table, windows, beats=heartbeats
    ).wait()
    return with_late_row_counts(verdicts.read(), untimely_table.read(), windows)


@stores_its_result
def stream_hourly_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly purchase counts in ``hourly_volume``, marking hours with no on-time rows as failed."""
    table = ResultTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/hourly_volume",
        purchases.HOURLY_VOLUME_SCHEMA,
    )
    purchases.watch_hourly_volume(
        _read_purchase_stream(spark, data_dir), table, _get_state_dir(table)
    ).awaitTermination()
    return table.read()


@stores_its_result
def stream_guard_on_silence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trigger the hourly row-count check from the scheduler heartbeat, so it fails even when no purchases arrive.

    Records every run in ``silence_runs`` and failed runs in ``silence_alerts``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    runs_table, alerts_table = (
        ResultTable(spark, f"{output_dir}/silence_{name}", purchases.GUARD_RUNS_SCHEMA)
        for name in ("runs", "alerts")
    )
    purchase_stream = _read_purchase_stream(spark, data_dir)
    heartbeats = stream_table(spark, data_dir, "scheduler_heartbeat")
    purchases.watch_inactivity(
        purchase_stream,
        heartbeats,
        runs_table,
        alerts_table,
        _get_state_dir(runs_table),
    ).awaitTermination()
    return runs_table.read()


@stores_its_result
def stream_current_expiry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each subscription's current expiry in ``current_expiries``, handling late and duplicate purchases."""
    path = f"{resolve_output_folder(spark, out_dir)}/current_expiries"
    table = ResultTable(spark, path, purchases.CURRENT_EXPIRIES_SCHEMA)
    purchases.track_current_expiry(
        _read_purchase_stream(spark, data_dir), table, _get_state_dir(table)
    ).awaitTermination()
    return table.read().drop("slots")


@stores_its_result
def stream_distinct_purchases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the purchase stream, writing each purchase to ``distinct_purchases`` exactly once."""
    path = f"{resolve_output_folder(spark, out_dir)}/distinct_purchases"
    table = ResultTable(
        spark, path, purchases.DISTINCT_PURCHASES_SCHEMA, LOOKUP_PAGE_ROWS
    )
    purchases.forward_distinct_purchases(
        _read_purchase_stream(spark, data_dir), table, _get_state_dir(table)
    ).awaitTermination()
    return table.read()


@stores_its_result
def stream_time_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an alert to ``time_conflicts`` whenever a transaction arrives with a conflicting creation time."""
    path = f"{resolve_output_folder(spark, out_dir)}/time_conflicts"
    table = ResultTable(spark, path, alerts.TIME_CONFLICTS_SCHEMA)
    alerts.watch_time_conflicts(
        _read_purchase_stream(spark, data_dir), table, _get_state_dir(table)
    ).awaitTermination()
    return table.read()


@stores_its_result
def stream_undelivered_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an alert to ``undelivered_payments`` for each captured payment with no matching purchase within an hour."""
    path = f"{resolve_output_folder(spark, out_dir)}/undelivered_payments"
    table = ResultTable(spark, path, alerts.UNDELIVERED_PAYMENTS_SCHEMA)
    payment_stream = stream_table(spark, data_dir, "payment_transaction")
    purchase_stream = _read_purchase_stream(spark, data_dir)
    alerts.watch_undelivered_payments(
        payment_stream, purchase_stream, table, _get_state_dir(table)
    ).awaitTermination()
    return table.read()


@stores_its_result
def stream_suite_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each suite's latest run in ``suite_status`` from a stream of test verdicts."""
    table = ResultTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/suite_status",
        alerts.SUITE_STATUS_SCHEMA,
    )
    verdicts = stream_table(spark, data_dir, "test_run_history")
    alerts.track_suite_status(verdicts, table, _get_state_dir(table)).awaitTermination()
    return table.read()


def _read_purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "purchase_summary")


def _get_state_dir(table: ResultTable) -> str:
    """Return the stream's state directory, nested under its table because neither is valid without the other."""
    return f"{table.path}/_state"
