"""Emit one final row-count verdict per time window, from a watermarked stream that evicts each window as it closes.

Spark's watermark only advances between micro-batches and drops late rows silently, so two queries are chained.
The first classifies each row, stores the late ones, and forwards counts of the on-time ones. The second sums those
counts in event-time windows under a watermark, which then has nothing to drop, and appends each verdict exactly once.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayer.functions.times import END_OF_CALENDAR_MS
from assayer.operators.time_windows import (
    BEAT,
    IS_LATE,
    WINDOW,
    TimeWindows,
    with_heartbeats,
)
from assayer.plans.lineage import materialize
from assayer.sources.results import ResultTable
from assayer.sources.tables import stream_files
from assayer.streaming.runner import catch_up, start_stream, store_batch

WINDOW_VERDICTS_SCHEMA = (
    "window_start timestamp, closed_at timestamp, row_count bigint, isFailed boolean"
)

_COUNTS_SCHEMA = f"""{WINDOW} bigint, latest_us bigint, row_count bigint, closed_at timestamp, first_window bigint,
              closed_through bigint"""


@dataclass(frozen=True)
class WindowMonitor:
    """Handle to the two streaming queries started by ``monitor_windows``."""

    admitting: StreamingQuery
    counting: StreamingQuery

    def catch_up(self) -> None:
        """Block until all available data is reflected in the output tables."""
        catch_up(self.admitting)
        catch_up(self.counting)

    def wait(self) -> None:
        """Block until both queries terminate, raising as soon as either fails."""
        while not self.counting.awaitTermination(1):
            if error := self.admitting.exception():
                self.counting.stop()
                raise error
        self.admitting.awaitTermination()

    def stop(self) -> None:
        """Stop both queries. Calling ``monitor_windows`` with the same tables resumes from the checkpoints."""
        self.admitting.stop()
        self.counting.stop()


def monitor_windows(
    rows: DataFrame,
    verdicts: ResultTable,
    late: ResultTable,
    windows: TimeWindows = TimeWindows(),
    min_rows: int = 1,
    every: str | None = None,
    beats: DataFrame | None = None,
) -> WindowMonitor:
    """Append a verdict for each window as it closes, including empty windows, and append late rows to ``late``.

    Micro-batches should be in arrival order; order within a batch does not matter. The verdicts then match those of
    ``closed_window_volume``. A row whose window was closed by an earlier micro-batch is always late.

    ``beats`` is a stream of ``beat_at`` heartbeats. A heartbeat closes windows like a row with that timestamp but is not
    counted, so windows fail during an outage rather than only after it. It must not be read before earlier rows.
    """
    spark = rows.sparkSession
    state_dir = f"{verdicts.path}/_state"
    counts = ResultTable(spark, f"{state_dir}/admitted_counts", _COUNTS_SCHEMA)
    route_batch = partial(_route_micro_batch, windows, counts, late)
    routing_query = start_stream(
        with_heartbeats(rows, beats), f"{state_dir}/admitting", route_batch, every=every
    )
    if every is None:
        routing_query.awaitTermination()

    # The watermark starts at 1970 and would drop earlier rows, so shift event time forward by a whole number of windows.
    offset_us = END_OF_CALENDAR_MS * 1_000 // windows.length_us * windows.length_us
    closed_windows = (
        stream_files(spark, counts.path, "version=*/batch_id=*", _COUNTS_SCHEMA)
        .withColumn("event_time", F.timestamp_micros(F.col("latest_us") + offset_us))
        .withWatermark("event_time", f"{windows.lateness_us} microseconds")
        .groupBy(F.window("event_time", f"{windows.length_us} microseconds"), WINDOW)
        .agg(
            F.min("closed_at").alias("closed_at"), F.sum("row_count").alias("row_count")
        )
        .select(windows.start(F.col(WINDOW)), "closed_at", "row_count")
        .withColumn("isFailed", F.col("row_count") < min_rows)
    )
    counting_query = start_stream(
        closed_windows,
        f"{state_dir}/counting",
        partial(store_batch, verdicts),
        every=every,
    )
    return WindowMonitor(routing_query, counting_query)


def with_late_row_counts(
    verdicts: DataFrame, late: DataFrame, windows: TimeWindows
) -> DataFrame:
    """Add ``late_rows`` to each verdict: the number of rows that arrived after its window closed."""
    counts = late.groupBy(windows.start(windows.number(late))).agg(
        F.count("*").alias("late_rows")
    )
    joined = verdicts.join(counts, "window_start", "left").fillna({"late_rows": 0})
    return joined.select(
        "window_start", "closed_at", "row_count", "late_rows", "isFailed"
    )


def _route_micro_batch(
    windows: TimeWindows,
    counts: ResultTable,
    late: ResultTable,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Append a micro-batch's late rows to ``late``, and its on-time counts plus a zero per closed window to ``counts``."""
    if counts.has_batch(batch_id):
        return
    first_window = closed_through = None
    if counts.exists():
        previous_batch_id = next(filter(counts.has_batch, reversed(range(batch_id))))
        first_window, closed_through = counts.read_batches({previous_batch_id})[
            "first_window", "closed_through"
        ].first()
    rows, closed_windows, closed_through = windows.admit(batch, closed_through)
    is_data_row = F.col(BEAT).isNull()
    late.append(
        rows.filter(is_data_row & F.col(IS_LATE)).drop(WINDOW, IS_LATE, BEAT), batch_id
    )

    aggs = F.max(windows.time_us(rows)).alias("latest_us"), F.count_if(
        is_data_row
    ).alias("row_count")
    on_time_counts = materialize(
        rows.filter(~F.col(IS_LATE)).groupBy(WINDOW).agg(*aggs)
    )
    window_count, first_window = on_time_counts.agg(
        F.count("*"), F.least(F.min(WINDOW), F.lit(first_window))
    ).first()
    if window_count:
        zero_counts = closed_windows.filter(F.col(WINDOW) >= first_window).withColumns(
            {"latest_us": F.col(WINDOW) * windows.length_us, "row_count": F.lit(0)}
        )
        progress_columns = {
            "first_window": F.lit(first_window),
            "closed_through": F.lit(closed_through),
        }
        counts.append(
            on_time_counts.unionByName(
                zero_counts, allowMissingColumns=True
            ).withColumns(progress_columns),
            batch_id,
        )
