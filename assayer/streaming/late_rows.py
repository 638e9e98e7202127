"""Recover late rows quarantined by the load monitor, provided their load still passes validation.

Late rows are never validated in isolation: a duplicate or out-of-order id is only detectable alongside the rows already
released. As a result, a load's published and recovered rows always pass the checks as a whole.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.operators.checks import screen_ids_against_times
from assayer.plans.joins import filter_by_keys, broadcast_or_salted_join
from assayer.plans.lineage import materialize
from assayer.sources.files import scratch_scope
from assayer.sources.results import ResultTable
from assayer.streaming.load_monitor import PUBLISHED, LoadTables
from assayer.streaming.loads import (
    LOAD_KEY,
    ScreeningFunction,
    first_failed_check,
    screen_loads,
)

RECOVERED = "recovered"
LOAD_REFUSED = "load_refused"
RECHECKS_SCHEMA = (
    "load_id bigint, late_rows bigint, outcome string, through_batch bigint"
)


@dataclass(frozen=True)
class LateRows:
    """Late-row recovery for a ``monitor``: revalidation results go to ``rechecks``, accepted rows to ``recovered``."""

    monitor: LoadTables
    rechecks: ResultTable
    recovered: ResultTable

    @classmethod
    def under(cls, monitor: LoadTables, base_dir: str) -> Self:
        """Create an instance backed by the ``late_row_rechecks`` and ``recovered_rows`` tables in ``base_dir``."""
        spark = monitor.late.spark
        return cls(
            monitor,
            ResultTable(spark, f"{base_dir}/late_row_rechecks", RECHECKS_SCHEMA),
            ResultTable(spark, f"{base_dir}/recovered_rows", monitor.late.schema),
        )

    def recover(self, screen: ScreeningFunction = screen_ids_against_times) -> None:
        """Validate the late rows received since the last call, accepting or rejecting them all-or-nothing per load.

        The ``outcome`` is ``recovered``, the name of the first check the load would fail with these rows, or
        ``load_refused`` if it already failed a check when it closed. For a load that closed empty, these become its
        first rows. Rejected rows stay in the monitor's table and do not affect later calls.

        Safe to call at any time, even while the monitor is running. An interrupted call is completed first.
        """
        settled_ids = self.monitor.settled_late_batches()
        last_processed_id = max(self.recovered.batch_ids(), default=-1)
        for end_id in (
            max(self.rechecks.batch_ids(), default=-1),
            max(settled_ids, default=-1),
        ):
            if end_id > last_processed_id:
                with scratch_scope(self.rechecks.spark):
                    self._judge(
                        self.monitor.late.read_batches(
                            {n for n in settled_ids if last_processed_id < n <= end_id}
                        ),
                        screen,
                        end_id,
                    )
                last_processed_id = end_id

    def released(self) -> DataFrame:
        """Return all rows available to consumers: those published on time and those recovered later."""
        return self.monitor.published.read().unionByName(self.recovered.read())

    def overview(self) -> DataFrame:
        """Return the monitor's overview with each load's latest ``late_outcome``, if any, and ``recovered_rows`` count."""
        latest_outcomes = (
            self.rechecks.read()
            .groupBy(*LOAD_KEY)
            .agg(F.max_by("outcome", "through_batch").alias("late_outcome"))
        )
        recovered_counts = (
            self.recovered.read()
            .groupBy(*LOAD_KEY)
            .agg(F.count("*").alias("recovered_rows"))
        )
        loads = self.monitor.overview().join(latest_outcomes, list(LOAD_KEY), "left")
        return loads.join(recovered_counts, list(LOAD_KEY), "left").fillna(
            {"recovered_rows": 0}
        )

    def _judge(
        self, late_rows: DataFrame, screen: ScreeningFunction, batch_id: int
    ) -> None:
        late_counts = late_rows.groupBy(*LOAD_KEY).agg(F.count("*").alias("late_rows"))
        is_eligible = F.col("outcome").isin(PUBLISHED, "empty").alias("may_grow")
        loads = materialize(
            late_counts.join(
                self.monitor.verdicts.read().select(*LOAD_KEY, is_eligible),
                list(LOAD_KEY),
            )
        )
        eligible_loads = loads.filter("may_grow").select(*LOAD_KEY)
        check_results = screen_loads(
            filter_by_keys(
                self.released().unionByName(late_rows), eligible_loads, LOAD_KEY
            ),
            loads,
            screen,
        )
        outcome = F.coalesce(
            F.when(~F.col("may_grow"), LOAD_REFUSED),
            first_failed_check(check_results),
            F.lit(RECOVERED),
        )
        outcomes = check_results.select(
            *LOAD_KEY,
            "late_rows",
            outcome.alias("outcome"),
            F.lit(batch_id).alias("through_batch"),
        )
        stored_outcomes = self.rechecks.append(outcomes, batch_id).read_batches(
            {batch_id}
        )
        valid_loads = stored_outcomes.filter(F.col("outcome") == RECOVERED).select(
            *LOAD_KEY
        )
        self.recovered.append(
            broadcast_or_salted_join(late_rows, valid_loads, LOAD_KEY, "semi"), batch_id
        )
