"""Tumbling event-time windows with an allowed lateness, and detection of late rows.

A window closes permanently on arrival of the first row whose event time is at least the allowed lateness past the
window end. This depends only on the rows' own timestamps, so batch and streaming runs over the same rows give the same
results, regardless of micro-batch boundaries.

Deriving the watermark from rows alone has two drawbacks. No window closes while the source is idle, which scheduler
heartbeats solve, and one future-dated row closes every window up to its timestamp, which ``max_skew`` prevents.
"""

from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import is_true
from assayer.functions.times import (
    HOUR,
    floor_div,
    as_utc_timestamp,
    microseconds,
    to_window_index,
    window_start,
)
from assayer.plans.joins import broadcast_or_salted_join
from assayer.plans.lineage import materialize
from assayer.plans.windows import SLICE_COL, OrderedGroups, running_min

WINDOW = "_window"
IS_LATE = "_is_late"
BEAT = "_beat"

_MILLISECOND = timedelta(milliseconds=1)
_WINDOWS_PER_SLICE = 100_000


class WindowedArrivals(NamedTuple):
    """Input ``rows`` with ``_window`` and ``_is_late`` added, plus the ``closed_at`` time of each window they close.

    ``closed_through`` is the index of the last closed window, or None if no row has arrived yet.
    """

    rows: DataFrame
    closings: DataFrame
    closed_through: int | None


@dataclass(frozen=True)
class TimeWindows:
    """Epoch-aligned tumbling windows of ``length`` over the event-time column ``time``, with an allowed ``lateness``.

    ``arrival`` names the arrival-time column. Rows missing either timestamp are ignored. A row whose event time is more
    than ``max_skew`` after its arrival time is treated as clock skew: it closes no window and is flagged as late.
    """

    length: timedelta = HOUR
    lateness: timedelta = HOUR
    time: str = "created_at"
    arrival: str = "received_at"
    max_skew: timedelta | None = None

    def __post_init__(self) -> None:
        if self.length <= timedelta(0) or self.lateness < timedelta(0):
            raise ValueError("length must be positive, and lateness not negative")
        if self.length % _MILLISECOND or self.lateness % _MILLISECOND:
            raise ValueError("length and lateness must be whole milliseconds")
        if self.max_skew is not None and self.max_skew < timedelta(0):
            raise ValueError("max_skew must not be negative")

    @property
    def length_us(self) -> int:
        """The window length in microseconds."""
        return microseconds(self.length)

    @property
    def lateness_us(self) -> int:
        """The allowed lateness in microseconds."""
        return microseconds(self.lateness)

    def time_us(self, df: DataFrame) -> Column:
        """Return each row's event time in epoch microseconds."""
        return F.unix_micros(_get_row_timestamp(df, self.time))

    def number(self, df: DataFrame) -> Column:
        """Return each row's window index."""
        return to_window_index(_get_row_timestamp(df, self.time), self.length).alias(
            WINDOW
        )

    def start(self, window_index: Column) -> Column:
        """Return the start timestamp of the window with the given index."""
        return window_start(window_index, self.length).alias("window_start")

    def is_ahead(self, df: DataFrame) -> Column:
        """Return whether each row's event time is more than ``max_skew`` after its arrival time."""
        if self.max_skew is None:
            return F.lit(False)
        return self.time_us(df) - F.unix_micros(
            _get_row_timestamp(df, self.arrival)
        ) > microseconds(self.max_skew)

    def admit(
        self, df: DataFrame, closed_through: int | None = None
    ) -> WindowedArrivals:
        """Assign rows to windows and flag late ones, given that windows up to ``closed_through`` are already closed."""
        arrival_time = _get_row_timestamp(df, self.arrival)
        is_ahead = self.is_ahead(df)
        df = df.filter(
            _get_row_timestamp(df, self.time).isNotNull() & arrival_time.isNotNull()
        )
        last_closed = floor_div(self.time_us(df) - self.lateness_us, self.length_us) - 1
        by_last_closed = df.filter(~is_ahead).groupBy(last_closed.alias(WINDOW))
        closing_arrivals = materialize(
            by_last_closed.agg(F.min(arrival_time).alias("closed_at"))
        )
        # Windows closed by the very first row cannot have on-time rows, so they need no close time.
        initial_closed, max_closed = closing_arrivals.agg(
            F.min(F.struct("closed_at", WINDOW))[WINDOW], F.max(WINDOW)
        ).first()
        prev_closed = initial_closed if closed_through is None else closed_through
        if max_closed is None or max_closed <= prev_closed:
            close_times = closing_arrivals.limit(0)
            closed_count = 0
        else:
            close_times = materialize(
                _compute_window_close_times(
                    closing_arrivals, prev_closed + 1, max_closed
                )
            )
            closed_count = max_closed - prev_closed
        joined = broadcast_or_salted_join(
            df.select("*", self.number(df)),
            close_times,
            [WINDOW],
            "left",
            lookup_rows=closed_count,
        )
        is_late = is_true(
            is_ahead
            | (F.col(WINDOW) <= F.lit(prev_closed))
            | (arrival_time > close_times["closed_at"])
        )
        flagged = joined.withColumn(IS_LATE, is_late).drop(close_times["closed_at"])
        return WindowedArrivals(
            flagged, close_times, max_closed if closed_count else prev_closed
        )


def with_heartbeats(df: DataFrame, beats: DataFrame | None) -> DataFrame:
    """Append one row per ``beat_at`` with only ``_beat`` set, which serves as both its event and arrival time."""
    if beats is None:
        return df.withColumn(BEAT, F.lit(None).cast("timestamp"))
    return df.unionByName(
        beats.select(as_utc_timestamp(beats, "beat_at").alias(BEAT)),
        allowMissingColumns=True,
    )


def closed_window_volume(
    df: DataFrame,
    windows: TimeWindows = TimeWindows(),
    min_rows: int = 1,
    beats: DataFrame | None = None,
) -> DataFrame:
    """Compute the row counts that a streaming run over ``df`` would report for each closed window.

    Output starts at the first window with an on-time row or heartbeat. It has ``window_start``, ``closed_at``, the
    on-time ``row_count``, ``late_rows``, and ``isFailed``, which is true if fewer than ``min_rows`` arrived on time.
    Run it on historical data to see how many rows a given lateness would drop.
    """
    windowed, close_times, _ = windows.admit(with_heartbeats(df, beats))
    is_data_row = F.col(BEAT).isNull()
    is_late = F.col(IS_LATE)
    counts = windowed.groupBy(WINDOW).agg(
        F.count_if(is_data_row & ~is_late).alias("row_count"),
        F.count_if(is_data_row & is_late).alias("late_rows"),
        F.bool_or(~is_late).alias("is_watched"),
    )
    counts = materialize(counts)
    return (
        close_times.filter(
            F.col(WINDOW) >= counts.filter("is_watched").agg(F.min(WINDOW)).scalar()
        )
        .join(counts, WINDOW, "left")
        .fillna(0, ["row_count", "late_rows"])
        .select(windows.start(F.col(WINDOW)), "closed_at", "row_count", "late_rows")
        .withColumn("isFailed", F.col("row_count") < min_rows)
    )


def _get_row_timestamp(df: DataFrame, column: str) -> Column:
    return (
        F.coalesce(BEAT, as_utc_timestamp(df, column))
        if BEAT in df.columns
        else as_utc_timestamp(df, column)
    )


def _compute_window_close_times(
    closing_arrivals: DataFrame, first: int, last: int
) -> DataFrame:
    """For each window from ``first`` to ``last``, return the earliest arrival time that closes it or a later window."""
    all_windows = (
        closing_arrivals.sparkSession.range(first, last + 1)
        .toDF(WINDOW)
        .join(closing_arrivals, WINDOW, "left")
    )
    reverse_index = last - F.col(WINDOW)
    sliced = all_windows.withColumns(
        {
            "_back": reverse_index,
            SLICE_COL: floor_div(reverse_index, _WINDOWS_PER_SLICE),
        }
    )
    descending = OrderedGroups(
        (), ("_back",), sliced, sliced if last - first >= _WINDOWS_PER_SLICE else None
    )
    return descending.running(closed_at=running_min("closed_at")).rows.drop("_back")
