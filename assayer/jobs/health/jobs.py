"""Jobs that monitor data arrival and block downstream work when data is missing."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.times import floor_div, microseconds
from assayer.operators import health
from assayer.operators.gaps import find_outages
from assayer.operators.graphs import find_nearest_marked_ancestor
from assayer.operators.reconciliation import reconcile_load_counts
from assayer.operators.waiting import compare_latenesses, compare_timeouts
from assayer.sources.files import stores_its_result
from assayer.sources.results import ResultTable, resolve_output_folder
from assayer.sources.schemas import PRODUCTION_TABLES
from assayer.sources.tables import read_table, make_table_readers

LATENESS_MINUTES = (0, 5, 15, 60, 6 * 60, 24 * 60, 7 * 24 * 60)
TIMEOUT_MINUTES = (1, 5, 15, 60, 6 * 60, 24 * 60)

_MINUTE = timedelta(minutes=1)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each production table independently, marking empty tables as failed without raising."""
    return health.row_counts(
        spark, make_table_readers(spark, data_dir, PRODUCTION_TABLES)
    )


@stores_its_result
def row_count_guard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise if the purchase table is empty; otherwise copy it to the ``purchase_report`` table."""
    purchases = read_table(spark, data_dir, "purchase_summary")
    row_count = health.require_rows(purchases)
    report_table = ResultTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/purchase_report"
    ).replace(purchases)
    return report_table.read().agg(
        F.lit(row_count).cast("bigint").alias("row_count"),
        F.count("*").alias("reported_rows"),
    )


@stores_its_result
def hourly_guard_schedule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record the row-count guard's result for every full hour, backfilling missed runs.

    Maintains the ``guard_runs`` and ``guard_alerts`` tables.
    """
    folder = resolve_output_folder(spark, out_dir)
    runs = health.compute_hourly_guard_runs(
        read_table(spark, data_dir, "purchase_summary"), "received_at"
    )
    return health.record_guard_runs(
        runs, f"{folder}/guard_runs", f"{folder}/guard_alerts"
    )


def hourly_volume_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per UTC hour and mark empty hours as failed to detect silent outages."""
    hourly_counts = health.monitor_volume(
        read_table(spark, data_dir, "purchase_summary"), "created_at"
    )
    return hourly_counts.withColumnRenamed("window_start", "hour_start")


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive hours without purchases into outages, distinguishing lost loads from upstream inactivity."""
    purchases, payments = (
        read_table(spark, data_dir, name) for name in PRODUCTION_TABLES
    )
    outages = find_outages(purchases, payments, "created_at").withColumnRenamed(
        "upstream_count", "payment_rows"
    )
    return outages.withColumn("upstream_silent", F.col("payment_rows") == 0)


def load_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's actual row count with the count declared by its sender."""
    purchases = read_table(spark, data_dir, "purchase_summary")
    return reconcile_load_counts(purchases, read_table(spark, data_dir, "load_log"))


def blocked_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loads that are blocked because they are empty or depend, directly or transitively, on an empty load."""
    purchases = read_table(spark, data_dir, "purchase_summary")
    non_empty_loads = (
        purchases.select("load_id").distinct().withColumn("empty", F.lit(False))
    )
    loads = (
        read_table(spark, data_dir, "load_log")
        .join(non_empty_loads, "load_id", "left")
        .fillna({"empty": True})
    )
    blocked = find_nearest_marked_ancestor(
        loads, "load_id", parent="after_load_id", marked="empty"
    )
    return blocked.withColumnRenamed("ancestor", "failed_load_id")


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly check's data loss and latency for allowed lateness values from zero to one week."""
    purchases = read_table(spark, data_dir, "purchase_summary")
    return _convert_setting_to_minutes(
        compare_latenesses(purchases, (n * _MINUTE for n in LATENESS_MINUTES)),
        "lateness",
    )


def load_timeout_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loads that would close prematurely without a log entry, for timeouts from one minute to one day."""
    purchases = read_table(spark, data_dir, "purchase_summary")
    return _convert_setting_to_minutes(
        compare_timeouts(purchases, (n * _MINUTE for n in TIMEOUT_MINUTES)), "timeout"
    )


def _convert_setting_to_minutes(df: DataFrame, setting: str) -> DataFrame:
    minutes = floor_div(F.col(f"{setting}_us"), microseconds(_MINUTE))
    return df.select(minutes.alias(f"{setting}_minutes"), "*").drop(f"{setting}_us")
