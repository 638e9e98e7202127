"""Single-pass write-audit-publish: rows are counted and validated while they are written to staging."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assayer.sources.results import ResultTable

ROW_COUNT_TEST = "min_rows"


class GuardError(RuntimeError):
    """Raised when a load was not published, so downstream tasks must not run."""


@dataclass(frozen=True)
class GuardedWriteResult:
    """Metrics observed during a write. The first ``violations`` entry is ``min_rows``, the number of missing rows."""

    row_count: int
    violations: Mapping[str, int]

    @property
    def published(self) -> bool:
        """Whether the load was committed and is visible to readers of the table."""
        return not any(self.violations.values())

    def require(self) -> int:
        """Return the row count, or raise ``GuardError`` if the load was not published."""
        if missing_rows := self.violations[ROW_COUNT_TEST]:
            raise GuardError(
                f"ERROR: row count must be > {self.row_count + missing_rows - 1} but is {self.row_count}"
            )
        if not self.published:
            failure_messages = (
                f"{count} rows fail {name!r}"
                for name, count in self.violations.items()
                if count
            )
            raise GuardError(f"ERROR: {', '.join(failure_messages)}")
        return self.row_count

    def verdicts(self, spark: SparkSession) -> DataFrame:
        """Return one result row per test, including the load's ``row_count`` and ``published`` status."""
        rows = [
            (name, count > 0, count, self.row_count, self.published)
            for name, count in self.violations.items()
        ]
        schema = "test_id string, isFailed boolean, violations bigint, row_count bigint, published boolean"
        return spark.createDataFrame(rows, schema)


def write_guarded(
    df: DataFrame,
    table: ResultTable,
    min_rows: int = 1,
    conditions: Mapping[str, Column] | None = None,
) -> GuardedWriteResult:
    """Overwrite ``table`` with ``df`` if it has at least ``min_rows`` rows and every row meets all ``conditions``.

    A condition that evaluates to null counts as a violation. ``df`` is computed once, so the published rows are exactly
    the validated ones, even if the source changes or is non-deterministic. A failed load leaves the table unchanged.
    """
    conditions = conditions or {}
    if ROW_COUNT_TEST in conditions:
        raise ValueError(f"{ROW_COUNT_TEST!r} is the name of the row-count test")
    violation_counts = (
        F.count_if(~condition.eqNullSafe(True)).alias(name)
        for name, condition in conditions.items()
    )
    observation = Observation()
    staged = table.stage(
        df.observe(observation, F.count("*").alias(ROW_COUNT_TEST), *violation_counts)
    )
    metrics = observation.get
    row_count = metrics[ROW_COUNT_TEST]
    result = GuardedWriteResult(
        row_count, metrics | {ROW_COUNT_TEST: max(min_rows - row_count, 0)}
    )
    if result.published:
        table.commit(staged)
    return result
