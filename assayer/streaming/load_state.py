"""Determine when each load closes, using Spark's keyed state with event-time timeouts.

Individual rows are never stored in state. Each task pre-aggregates its rows into a few arrival-time spans per load, so
even a load holding a third of the table needs no more state than any other. Spark spends milliseconds on each key it
passes to Python, far more than the work per load, so loads are hashed into a fixed number of state keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from assayer.functions.times import floor_div, as_utc_timestamp
from assayer.plans.shipping import runs_on_executors

OPEN = "open"
CLOSING = "closing"
CLOSED = "closed"

_NEVER_US = 2**63 - 1
# Watermarks are in milliseconds since 1970, but loads close with microsecond precision. Event time is therefore rescaled
# so that its milliseconds represent microseconds since 1900. This covers 1900 to 2192; times outside are clamped.
_CLOCK_ORIGIN_US = -2_208_988_800_000_000
_MAX_TICK = _NEVER_US // 1_000

# Changing the number of state keys invalidates existing checkpoints.
_NUM_STATE_KEYS = 1024

_SPANS_SCHEMA = "load_id bigint, first_us bigint, last_us bigint, row_count bigint"
_STATE_SCHEMA = """load_id array<bigint>, closes_us array<bigint>, is_logged array<boolean>, is_closed array<boolean>,
            row_count array<bigint>, first_batch array<bigint>"""
_STATUS_SCHEMA = "load_id bigint, status string, closes_us bigint, row_count bigint, first_batch bigint, batch bigint"


def track_loads(
    rows: DataFrame,
    load_log: DataFrame,
    timeout_us: int,
    beats: DataFrame | None = None,
) -> DataFrame:
    """Return a stream with one status row for each load that a micro-batch updates or closes.

    ``status`` is open, closing (emitted exactly once), or closed. ``closes_at`` is null until known. ``row_count`` is
    cumulative, ``first_batch`` is the batch that held the load's first rows, and ``batch`` is the current batch id.
    Each ``beat_at`` heartbeat in ``beats`` advances the watermark without being attributed to any load.
    """
    arrived_us = F.unix_micros("received_at")
    arrivals = rows.select(
        "load_id",
        arrived_us.alias("arrived_us"),
        floor_div(arrived_us, timeout_us).alias("period"),
    )
    spans = arrivals.mapInArrow(_aggregate_arrival_spans, _SPANS_SCHEMA)

    # Duplicate each span: one copy advances the watermark, the other has a null event time so it is never dropped as late.
    events = spans.withColumn(
        "clock", F.explode(F.array(_to_watermark_time(F.col("last_us")), F.lit(None)))
    )
    if beats is not None:
        heartbeat_times = beats.dropna(subset="beat_at").select(
            _to_watermark_time(F.unix_micros(as_utc_timestamp(beats, "beat_at"))).alias(
                "clock"
            )
        )
        events = events.unionByName(heartbeat_times, allowMissingColumns=True)
    events = events.withWatermark("clock", "0 seconds")
    finished_us = F.coalesce(F.unix_micros("finished_at"), F.lit(_NEVER_US))
    log_entries = load_log.select(
        "load_id",
        finished_us,
        finished_us,
        F.lit(0).cast("bigint"),
        F.lit(None).cast("timestamp"),
    )

    def update_state(
        key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        yield _update_load_states(state, pdf_iter, timeout_us)

    updates = events.where(F.col("clock").isNull()).union(log_entries)
    grouped = updates.withColumn(
        "key", F.pmod(F.xxhash64("load_id"), F.lit(_NUM_STATE_KEYS))
    ).groupBy("key")
    statuses = grouped.applyInPandasWithState(
        update_state,
        _STATUS_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return statuses.withColumn(
        "closes_at", F.timestamp_micros(F.nullif("closes_us", F.lit(_NEVER_US)))
    ).drop("closes_us")


def _to_watermark_time(time_us: Column) -> Column:
    return F.timestamp_millis(
        F.greatest(F.least(time_us - _CLOCK_ORIGIN_US, F.lit(_MAX_TICK)), F.lit(0))
    )


@runs_on_executors
@dataclass
class _LoadState:
    closes_us: int = _NEVER_US
    is_logged: bool = False
    is_closed: bool = False
    row_count: int = 0
    first_batch: int = _NEVER_US

    def take(
        self,
        first_us: int,
        last_us: int,
        row_count: int,
        batch_id: int,
        timeout_us: int,
    ) -> None:
        """Update the state with an arrival span, or with a log entry if ``row_count`` is zero."""
        if row_count:
            self.row_count += row_count
            self.first_batch = min(self.first_batch, batch_id)
        if self.is_closed or self.is_logged or first_us == _NEVER_US:
            return
        if not row_count:
            self.closes_us, self.is_logged = first_us, True
        elif (
            self.closes_us == _NEVER_US
            or first_us <= self.closes_us < last_us + timeout_us
        ):
            self.closes_us = last_us + timeout_us


def _update_load_states(
    state: GroupState, pdf_iter: Iterable[pd.DataFrame], timeout_us: int
) -> pd.DataFrame:
    """Update the loads of one state key and return the status of each updated or closing load.

    The key times out at the earliest deadline of its open loads. Closed loads stay in state to detect late rows.
    """
    loads = (
        {load_id: _LoadState(*fields) for load_id, *fields in zip(*state.get)}
        if state.exists
        else {}
    )
    batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
    column_chunks = (
        [pdf[name].tolist() for name in ("load_id", "first_us", "last_us", "row_count")]
        for pdf in pdf_iter
    )
    updated_ids = set()
    for load_id, *span in sorted(
        span for chunk in column_chunks for span in zip(*chunk)
    ):
        loads.setdefault(load_id, _LoadState()).take(*span, batch_id, timeout_us)
        updated_ids.add(load_id)

    watermark = state.getCurrentWatermarkMs()
    next_deadline = _MAX_TICK
    statuses = []
    for load_id, load in loads.items():
        deadline = max(load.closes_us - _CLOCK_ORIGIN_US, 1)
        status = CLOSED if load.is_closed else CLOSING if deadline < watermark else OPEN
        load.is_closed = status != OPEN
        if status == OPEN:
            next_deadline = min(next_deadline, deadline)
        if status == CLOSING or load_id in updated_ids:
            statuses.append(
                (
                    load_id,
                    status,
                    load.closes_us,
                    load.row_count,
                    load.first_batch,
                    batch_id,
                )
            )
    state.update(
        tuple(
            map(
                list,
                zip(
                    *(
                        (load_id, *vars(load).values())
                        for load_id, load in loads.items()
                    )
                ),
            )
        )
    )
    if next_deadline < _MAX_TICK:
        state.setTimeoutTimestamp(next_deadline)
    return pd.DataFrame(
        statuses,
        columns=["load_id", "status", "closes_us", "row_count", "first_batch", "batch"],
    )


def _aggregate_arrival_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's rows into first arrival, last arrival and row count per load and period.

    A period is too short for a load to time out within it.
    """
    group_keys = ["load_id", "period"]
    aggs = [("arrived_us", func) for func in ("min", "max", "count")]
    if partial_results := [
        pa.table(batch).group_by(group_keys, use_threads=False).aggregate(aggs)
        for batch in batches
    ]:
        merge_aggs = [
            ("arrived_us_min", "min"),
            ("arrived_us_max", "max"),
            ("arrived_us_count", "sum"),
        ]
        merged = (
            pa.concat_tables(partial_results)
            .group_by(group_keys, use_threads=False)
            .aggregate(merge_aggs)
        )
        spans = merged.select(["load_id", *map("_".join, merge_aggs)])
        yield from spans.rename_columns(
            ["load_id", "first_us", "last_us", "row_count"]
        ).to_batches()
