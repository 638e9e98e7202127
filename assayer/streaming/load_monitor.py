"""Long-running monitor that closes each load, validates it, and publishes it immediately if it passes."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from assayer.functions.predicates import all_not_null
from assayer.functions.times import HOUR, microseconds
from assayer.operators.checks import screen_ids_against_times
from assayer.plans.joins import broadcast_or_salted_join
from assayer.plans.lineage import materialize
from assayer.sources.results import ResultTable
from assayer.streaming.load_state import CLOSED, CLOSING, OPEN, track_loads
from assayer.streaming.loads import (
    LOAD_KEY,
    ScreeningFunction,
    first_failed_check,
    screen_loads,
)
from assayer.streaming.runner import start_stream, store_batch

PUBLISHED = "published"
CLOSED_LOADS_SCHEMA = (
    "load_id bigint, closes_at timestamp, row_count bigint, outcome string"
)


@dataclass(frozen=True)
class LoadTables:
    """The append-only tables written by a load monitor."""

    verdicts: ResultTable
    published: ResultTable
    late: ResultTable
    arrivals: ResultTable

    @classmethod
    def under(
        cls, spark: SparkSession, base_dir: str, row_schema: StructType | str
    ) -> Self:
        """Open ``closed_loads``, ``published_loads``, ``late_load_rows`` and ``load_arrivals`` in ``base_dir``."""
        return cls(
            ResultTable(spark, f"{base_dir}/closed_loads", CLOSED_LOADS_SCHEMA),
            ResultTable(spark, f"{base_dir}/published_loads", row_schema),
            ResultTable(spark, f"{base_dir}/late_load_rows", row_schema),
            ResultTable(spark, f"{base_dir}/load_arrivals"),
        )

    def overview(self) -> DataFrame:
        """Return every load seen so far, including open ones, with its ``late_rows`` and ``published_rows`` counts."""
        loads = self.verdicts.read()
        if self.arrivals.exists():
            open_loads = (
                _extract_load_statuses(self.arrivals.read())
                .join(loads, list(LOAD_KEY), "anti")
                .groupBy(*LOAD_KEY)
            )
            latest_values = (
                F.max_by(name, "batch").alias(name)
                for name in ("closes_at", "row_count")
            )
            loads = loads.unionByName(
                open_loads.agg(*latest_values, F.lit(OPEN).alias("outcome"))
            )
        for name, table in {
            "late_rows": self.late,
            "published_rows": self.published,
        }.items():
            counts = table.read().groupBy(*LOAD_KEY).agg(F.count("*").alias(name))
            loads = loads.join(counts, list(LOAD_KEY), "left").fillna({name: 0})
        return loads.select(
            *LOAD_KEY,
            "closes_at",
            "row_count",
            "late_rows",
            "outcome",
            "published_rows",
        )

    def settled_late_batches(self) -> set[int]:
        """Return the ids of the ``late`` batches whose loads already have their verdicts and published rows written.

        Safe to call while the monitor is running.
        """
        batch_ids = self.late.batch_ids()
        if not batch_ids or self.published.has_batch(latest_id := max(batch_ids)):
            return batch_ids
        closing_loads = _extract_load_statuses(
            self.arrivals.read_batches({latest_id})
        ).filter(F.col("status") == CLOSING)
        return batch_ids if closing_loads.isEmpty() else batch_ids - {latest_id}


def monitor_loads(
    rows: DataFrame,
    load_log: DataFrame,
    tables: LoadTables,
    screen: ScreeningFunction = screen_ids_against_times,
    timeout: timedelta = HOUR,
    every: str | None = None,
    beats: DataFrame | None = None,
) -> StreamingQuery:
    """Monitor the streams ``rows`` (``load_id``, ``received_at``) and ``load_log`` (``load_id``, ``finished_at``).

    A load's deadline is its logged finish time or, without one, the end of its first inactivity gap of ``timeout``.
    It closes as soon as a row of any load is received after that deadline. ``screen`` then validates the on-time rows.
    The ``outcome`` is ``empty``, the name of the first failed check, or ``published``. It is final: later rows of the
    load go to ``tables.late``, and a later log entry is ignored.

    Micro-batches should be ordered by ``received_at``; order within a batch does not matter. A row with a null
    ``load_id`` or ``received_at`` fails the query, since it could be neither validated nor published.

    ``beats`` is a stream of ``beat_at`` heartbeats. A heartbeat closes loads just like a row received at that time, so
    the last load before an idle period need not wait for the next one. It must not be read before earlier rows.
    """
    if timeout <= timedelta(0):
        raise ValueError("timeout must be positive")
    has_required_fields = F.when(all_not_null(*LOAD_KEY, "received_at"), True)
    rows = rows.filter(
        has_required_fields.otherwise(
            F.raise_error("a row has no load_id or no received_at")
        )
    )
    statuses = track_loads(
        rows, load_log.dropna(subset=list(LOAD_KEY)), microseconds(timeout), beats
    )
    row_structs = rows.select(F.struct("*").alias("row"))
    status_structs = statuses.select(F.struct("*").alias("load"))
    events = row_structs.unionByName(status_structs, allowMissingColumns=True)
    return start_stream(
        events,
        f"{tables.arrivals.path}/_state",
        partial(_process_micro_batch, tables, screen),
        every=every,
    )


def _process_micro_batch(
    tables: LoadTables, screen: ScreeningFunction, batch: DataFrame, batch_id: int
) -> None:
    """Stage a micro-batch, quarantine its late rows, and validate and publish the loads it closes."""
    staged_batch = store_batch(tables.arrivals, batch, batch_id)
    loads = materialize(
        _extract_load_statuses(staged_batch).filter(F.col("status") != OPEN)
    )
    closing_loads = loads.filter(F.col("status") == CLOSING).select(
        *LOAD_KEY, "closes_at"
    )
    load_count, first_batch_id = loads.agg(
        F.count("*"), F.min(F.when(F.col("status") == CLOSING, F.col("first_batch")))
    ).first()
    if not load_count:
        return

    def get_load_rows(staged: DataFrame, target_loads: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(
            staged.filter(F.col("row").isNotNull()).select("row.load_id", "row"),
            target_loads,
            LOAD_KEY,
        )

    is_late = F.col("row.received_at") > F.col("closes_at")
    late_rows = get_load_rows(
        staged_batch, loads.filter(F.col("status") == CLOSED).select(*LOAD_KEY)
    ).select("row.*")
    if first_batch_id is None:
        tables.late.append(late_rows, batch_id)
        return

    pending = tables.arrivals.read_batches(
        range(min(first_batch_id, batch_id), batch_id + 1)
    )
    rows = get_load_rows(pending, closing_loads)
    tables.late.append(late_rows.union(rows.filter(is_late).select("row.*")), batch_id)
    tables.verdicts.append(
        _get_load_outcomes(
            screen_loads(rows.filter(~is_late).select("row.*"), closing_loads, screen)
        ),
        batch_id,
    )
    # Verdicts include the closing time, so a single join selects both the valid loads and their on-time rows.
    valid_loads = (
        tables.verdicts.read_batches({batch_id})
        .filter(F.col("outcome") == PUBLISHED)
        .select(*closing_loads.columns)
    )
    tables.published.append(
        get_load_rows(pending, valid_loads).filter(~is_late).select("row.*"), batch_id
    )


def _get_load_outcomes(check_results: DataFrame) -> DataFrame:
    outcome = F.coalesce(
        F.when(F.col("empty_failed"), "empty"),
        first_failed_check(check_results),
        F.lit(PUBLISHED),
    )
    return check_results.select(
        *LOAD_KEY, "closes_at", "row_count", outcome.alias("outcome")
    )


def _extract_load_statuses(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("load").isNotNull()).select("load.*")
