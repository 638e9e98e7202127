"""Row-count health checks for whole tables and hourly windows."""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.times import (
    HOUR,
    to_epoch_hour,
    hour_start,
    as_utc_timestamp,
    to_window_index,
    window_start,
)
from assayer.operators.suites import run_suite
from assayer.plans.joins import repeat_rows
from assayer.plans.lineage import materialize
from assayer.plans.windows import OrderedGroups, running_max, running_sum
from assayer.sources.results import ResultTable


def row_counts(
    spark: SparkSession,
    tables: Mapping[str, Callable[[], DataFrame]],
    min_rows: int = 1,
) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``isFailed`` for each table, given a function that loads it.

    Errors are captured rather than raised: an unreadable table is reported as failed with a null count.
    """

    def check_row_count(load_table: Callable[[], DataFrame]) -> DataFrame:
        return load_table().agg(
            F.count("*").alias("row_count"), (F.count("*") < min_rows).alias("isFailed")
        )

    results = run_suite(
        spark,
        {name: partial(check_row_count, loader) for name, loader in tables.items()},
        on_error="capture",
    )
    row_count = (
        F.col("row_count")
        if "row_count" in results.columns
        else F.lit(None).cast("bigint")
    )
    return results.select(
        F.col("test_id").alias("table_name"), row_count.alias("row_count"), "isFailed"
    )


def format_guard_message(row_count: Column, min_rows: int = 1) -> Column:
    """Build the error message for a failed row-count guard."""
    return F.format_string(
        f"ERROR: row count must be > {min_rows - 1} but is %d", row_count
    )


def guard_row_count(df: DataFrame, min_rows: int = 1) -> DataFrame:
    """Return a single-row DataFrame with ``row_count`` that raises on evaluation if the table has too few rows."""
    row_count = F.col("row_count")
    # Raise from a filter, because the optimizer could prune the error if it were in an unused column.
    has_min_rows = F.when(row_count >= min_rows, True).otherwise(
        F.raise_error(format_guard_message(row_count, min_rows))
    )
    return df.agg(F.count("*").alias("row_count")).filter(has_min_rows)


def require_rows(df: DataFrame, min_rows: int = 1) -> int:
    """Evaluate the guard eagerly and return the row count, so downstream steps run only if it passes."""
    return guard_row_count(df, min_rows).first()["row_count"]


def fill_missing_hours(
    counts: DataFrame,
    bounds: tuple[datetime, datetime] | None = None,
    hours_after: int = 0,
    length: timedelta = HOUR,
) -> DataFrame:
    """Zero-fill missing hours in counts keyed by epoch ``hour``, and replace that key with ``hour_start``.

    The result spans from the first hour in ``counts`` to ``hours_after`` hours past the last, extended to cover
    ``bounds``. Pass ``length`` to use a window size other than one hour.
    """
    counts = materialize(counts)
    first_hour = F.min("hour")
    last_hour = F.max("hour") + hours_after
    if bounds:
        lower_bound, upper_bound = (
            to_window_index(F.lit(bound), length) for bound in bounds
        )
        first_hour = F.least(first_hour, lower_bound)
        last_hour = F.greatest(last_hour, upper_bound)
    hour_range = counts.agg(
        first_hour.alias("_first"), (last_hour - first_hour + 1).alias("_hours")
    )
    hours = repeat_rows(hour_range, "_hours", index="_index").select(
        (F.col("_first") + F.col("_index")).alias("hour")
    )
    aggregates = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts.columns
        if name != "hour"
    ]
    padded_counts = counts.unionByName(hours, allowMissingColumns=True)
    return padded_counts.groupBy(
        window_start(F.col("hour"), length).alias("hour_start")
    ).agg(*aggregates)


def count_rows_by_hour(df: DataFrame, time: str, length: timedelta = HOUR) -> DataFrame:
    """Return ``row_count`` per non-empty UTC epoch ``hour``, or window of ``length``. Null timestamps are excluded."""
    timestamped_df = df.filter(F.col(time).isNotNull())
    return timestamped_df.groupBy(
        to_window_index(as_utc_timestamp(df, time), length).alias("hour")
    ).agg(F.count("*").alias("row_count"))


def monitor_volume(
    df: DataFrame,
    time: str,
    min_rows: int = 1,
    bounds: tuple[datetime, datetime] | None = None,
    window: timedelta = HOUR,
) -> DataFrame:
    """Return ``window_start``, ``row_count`` and ``isFailed`` for each tumbling window of length ``window``.

    Empty windows between rows are detected automatically; leading and trailing ones require ``bounds``. Late-arriving
    rows are always counted; use ``closed_window_volume`` or ``monitor_windows`` to set an allowed lateness.
    """
    counts = fill_missing_hours(
        count_rows_by_hour(df, time, window), bounds, length=window
    )
    return counts.withColumnRenamed("hour_start", "window_start").withColumn(
        "isFailed", F.col("row_count") < min_rows
    )


def compute_hourly_guard_runs(
    df: DataFrame, arrival_col: str, min_rows: int = 1
) -> DataFrame:
    """Compute the whole-table guard result at each hour boundary, from before the first arrival to after the last."""
    hourly_counts = fill_missing_hours(
        count_rows_by_hour(df, arrival_col), hours_after=1
    )
    cumulative = OrderedGroups.by_year(hourly_counts, "hour_start").running(
        _arrived=running_sum("row_count").before()
    )
    row_count = F.col("_arrived")
    return cumulative.rows.select(
        F.col("hour_start").alias("checked_at"),
        row_count.alias("row_count"),
        (row_count < min_rows).alias("isFailed"),
        F.when(row_count < min_rows, format_guard_message(row_count, min_rows)).alias(
            "error_message"
        ),
    )


def compute_inactivity_guard_runs(
    arrivals: DataFrame, first_run_hour: int, last_run_hour: int
) -> DataFrame:
    """Check at each epoch hour from ``first_run_hour`` to ``last_run_hour`` that rows arrived in the preceding hour.

    ``arrivals`` holds the ``row_count`` and ``last_received_at`` of each non-empty ``hour``, indexed by its end.
    ``silent_runs`` is the number of consecutive failed runs up to and including the current one.
    """
    runs = arrivals.sparkSession.range(first_run_hour, last_run_hour + 1).toDF("hour")
    hourly_counts = (
        arrivals.filter(F.col("hour") <= last_run_hour)
        .unionByName(runs, allowMissingColumns=True)
        .groupBy("hour", hour_start(F.col("hour")).alias("checked_at"))
        .agg(
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
            F.max("last_received_at").alias("_latest"),
        )
    )
    with_last_arrival = (
        OrderedGroups.by_year(hourly_counts, "checked_at")
        .running(last_received_at=running_max("_latest"))
        .rows
    )
    row_count = F.col("row_count")
    last_passed_hour = to_epoch_hour("last_received_at") + 1
    return with_last_arrival.filter(F.col("hour") >= first_run_hour).select(
        "checked_at",
        row_count,
        (row_count == 0).alias("isFailed"),
        F.when(row_count == 0, format_guard_message(row_count)).alias("error_message"),
        (F.col("hour") - F.greatest(last_passed_hour, F.lit(first_run_hour - 1))).alias(
            "silent_runs"
        ),
        "last_received_at",
    )


def record_guard_runs(runs: DataFrame, health_path: str, alerts_path: str) -> DataFrame:
    """Upsert ``runs`` into the health table, write an alert for each failed run, and return the health table.

    Only new or changed rows are written, so rerunning after an interruption backfills without creating duplicates.
    """

    def upsert_changes(path: str, df: DataFrame) -> DataFrame:
        table = ResultTable(df.sparkSession, path, df.schema)
        return table.upsert(
            df.subtract(table.read()) if table.exists() else df, ["checked_at"]
        ).read()

    health_df = upsert_changes(health_path, runs)
    upsert_changes(
        alerts_path, health_df.filter("isFailed").select("checked_at", "error_message")
    )
    return health_df
