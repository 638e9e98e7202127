"""A stacking rule for ``apply_ordered`` that rejects purchases while the remaining time exceeds a cap."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.times import MS_PER_DAY, floor_div
from assayer.operators.ordered_rules import Rule
from assayer.operators.stacking import PERIOD_DAYS
from assayer.plans.lineage import materialize
from assayer.plans.skew import join_null_safe


@dataclass(frozen=True)
class CappedStacking:
    """Reject purchases made with more than ``cap_days`` remaining, leaving the expiry unchanged.

    ``start_ms`` is the name of the column holding the purchase time in epoch milliseconds.
    """

    start_ms: str
    cap_days: int = 90
    period_days: int = PERIOD_DAYS

    schema = "accepted boolean, expire_ms bigint"

    def __post_init__(self) -> None:
        if min(self.cap_days, self.period_days) < 1:
            raise ValueError("cap_days and period_days must be positive")

    @property
    def rule(self) -> Rule:
        """The per-row step function. Its state is the chain's current expiry."""
        cap_ms = self.cap_days * MS_PER_DAY
        period_ms = self.period_days * MS_PER_DAY

        def step(expiry: int | None, start: int) -> tuple[int, tuple[bool, int]]:
            remaining_ms = 0 if expiry is None else max(expiry - start, 0)
            accepted = remaining_ms <= cap_ms
            if accepted:
                expiry = start + remaining_ms + period_ms
            return expiry, (accepted, expiry)

        return step

    def decisive_rows(
        self, df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Prune the input to a few candidate rows per chain and period, retaining every accepted purchase.

        A capped chain accepts purchases again at its expiry minus the cap, and an expiry is always a whole number
        of periods after a chain start or restart. These candidate times split the timeline into buckets. Within a
        bucket, every row after a rejected one is also rejected, and only a few can be accepted before the cap is hit.
        """
        cap_ms = self.cap_days * MS_PER_DAY
        period_ms = self.period_days * MS_PER_DAY
        start = F.col(self.start_ms)
        slot = floor_div(start, period_ms)
        # At least this much time remains after any row, accepted or rejected, so only a longer gap can restart the chain.
        min_remaining_ms = min(cap_ms, period_ms)
        gap_ms = F.col("_first") - F.lag("_last").over(
            Window.partitionBy(*partition_by).orderBy("_first")
        )
        phases = materialize(
            df.groupBy(*partition_by, floor_div(start, min_remaining_ms))
            .agg(F.min(start).alias("_first"), F.max(start).alias("_last"))
            .withColumn(
                "_may_start", F.coalesce(gap_ms > min_remaining_ms, F.lit(True))
            )
            .filter("_may_start")
            .groupBy(*partition_by)
            .agg(
                F.collect_set(F.pmod(F.col("_first") - cap_ms, F.lit(period_ms))).alias(
                    "_phases"
                )
            )
        )
        with_phases = (
            join_null_safe(df, phases, partition_by)
            if partition_by
            else df.withColumn("_phases", phases.scalar())
        )
        phase_index = F.size(
            F.filter("_phases", lambda phase: phase <= F.pmod(start, F.lit(period_ms)))
        )
        bucket_window = Window.partitionBy(*partition_by, slot, phase_index).orderBy(
            *order_by
        )
        return (
            with_phases.select(
                *df.columns, F.row_number().over(bucket_window).alias("_turn")
            )
            .filter(F.col("_turn") <= math.ceil(self.cap_days / self.period_days) + 1)
            .drop("_turn")
        )
