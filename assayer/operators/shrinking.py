"""Shrink a failing test case to a minimal reproduction of one of its failures, without searching.

A purchase that extends a subscription keeps its expiry only if the previous timestamped row is retained too. The
minimal reproduction of a row is therefore the run of consecutive timestamped rows going back to the last one whose
expiry depends only on its own start time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.times import END_OF_TIMESTAMPS_MS, timestamp_from_ms
from assayer.operators.cases import DETAIL_FIELDS, compare_expected
from assayer.operators.stacking import (
    PRIOR_ROW_COUNT_COL,
    RowNumbering,
    Stacking,
    apply_stacking_rules,
)
from assayer.plans.joins import salted_join
from assayer.plans.lineage import materialize
from assayer.plans.windows import RunningAggregate, running_max
from assayer.sources.schemas import CASE, EXPIRY_COL


class RunStartPosition(Stacking):
    """Rule that returns the ``RowNumbering`` position of the latest row so far whose expiry depends on no prior row."""

    def memory(self, start: Column) -> RunningAggregate:
        return running_max(F.struct(self.origin(start), PRIOR_ROW_COUNT_COL))

    def result(self, start: Column, state: Column) -> Column:
        return state[PRIOR_ROW_COUNT_COL] + 1


def shrink_failing_cases(cases_df: DataFrame) -> DataFrame:
    """Return the rows of each failing case's shortest reproduction, choosing the earliest on ties.

    The ``case_rows`` output column is the case's row count before shrinking.
    """
    rules = {
        "_expire_ms": Stacking(),
        "_position": RowNumbering(),
        "_run_start": RunStartPosition(),
    }
    input_df = cases_df.select(
        *CASE, "row_id", "transaction_id", "created_at", "expected"
    )
    stacked_df = apply_stacking_rules(input_df, CASE, ["row_id"], rules)
    expiry = timestamp_from_ms(F.col("_expire_ms"), END_OF_TIMESTAMPS_MS)
    compared_df = materialize(
        compare_expected(stacked_df.withColumn(EXPIRY_COL, expiry), null_safe=False)
    )

    run_span = F.struct(
        F.col("_position") - F.col("_run_start"), "_position", "_run_start"
    )
    shortest_runs_df = compared_df.groupBy(*CASE).agg(
        F.min(F.when(F.col("isFailed"), run_span)).alias("_run"),
        F.count("*").alias("case_rows"),
    )
    return (
        salted_join(
            compared_df, shortest_runs_df.filter(F.col("_run").isNotNull()), CASE
        )
        .filter(
            F.col("_position").between(
                F.col("_run._run_start"), F.col("_run._position")
            )
        )
        .select(*CASE, "row_id", *DETAIL_FIELDS, "case_rows")
    )
