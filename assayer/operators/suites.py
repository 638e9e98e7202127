"""Run a suite of named tests of any kind and union their results into one DataFrame."""

import traceback
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.plans.concurrency import run_concurrently

# A test returns a single-row DataFrame with ``isFailed`` and optional detail columns such as ``violations`` or ``info``.
Test = Callable[[], DataFrame]

ERROR_FIELDS = ("message", "stack_trace", "statement_text", "formatted_stack_trace")

_VERDICT_SCHEMA = "test_id string, isFailed boolean, violations bigint"
_OUTCOME_SCHEMA = f"{_VERDICT_SCHEMA}, is_error boolean, " + ", ".join(
    f"{field} string" for field in ERROR_FIELDS
)


class _TestOutcome(NamedTuple):
    row: DataFrame
    is_error: bool


def run_suite(
    spark: SparkSession, tests: Mapping[str, Test], on_error: str = "raise"
) -> DataFrame:
    """Return one row per test, with its name as ``test_id``. Columns that a test does not produce are null.

    ``on_error`` controls what happens when a test raises an exception:

    * ``"raise"``: propagate the exception to the caller. The verdicts remain a single lazy plan.
    * ``"capture"``: record a failed row with ``is_error`` and ``ERROR_FIELDS``. Other tests are unaffected.
    * ``"stop"``: run the tests sequentially, stop at the first error and return only its row.
    """
    if on_error == "raise":
        verdict_dfs = [
            test().withColumn("test_id", F.lit(name)) for name, test in tests.items()
        ]
        return _union_rows(spark, _VERDICT_SCHEMA, verdict_dfs)
    if on_error == "capture":
        return _union_rows(spark, _OUTCOME_SCHEMA, _run_all(spark, tests))
    if on_error == "stop":
        return _union_rows(spark, _OUTCOME_SCHEMA, _run_until_error(spark, tests))
    raise ValueError(f"on_error must be 'raise', 'capture' or 'stop', not {on_error!r}")


def _union_rows(spark: SparkSession, schema: str, dfs: list[DataFrame]) -> DataFrame:
    empty_df = spark.createDataFrame([], schema).limit(0)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        dfs,
        empty_df,
    )


def _run_all(spark: SparkSession, tests: Mapping[str, Test]) -> list[DataFrame]:
    outcomes = run_concurrently(
        spark,
        (
            partial(_run_isolated_test, spark, name, test)
            for name, test in tests.items()
        ),
    )
    return [outcome.row for outcome in outcomes]


def _run_until_error(spark: SparkSession, tests: Mapping[str, Test]) -> list[DataFrame]:
    result_dfs = []
    for name, test in tests.items():
        outcome = _run_isolated_test(spark, name, test)
        if outcome.is_error:
            return [outcome.row]
        result_dfs.append(outcome.row)
    return result_dfs


def _run_isolated_test(spark: SparkSession, name: str, test: Test) -> _TestOutcome:
    """Evaluate one test eagerly and capture any error, since a lazy plan would raise later and fail the whole suite."""
    try:
        verdict_df = test()
        arrow_table = verdict_df.limit(2).toArrow()
        if arrow_table.num_rows != 1:
            raise ValueError(f"test {name!r} must give exactly one verdict row")
        result_df, error_details = (
            spark.createDataFrame(arrow_table, verdict_df.schema),
            None,
        )
    except Exception as error:
        result_df, error_details = spark.range(1, numPartitions=1).select(
            F.lit(True).alias("isFailed")
        ), _describe_error(name, error)
    error_cols = {
        field: F.lit(error_details[field] if error_details else None).cast("string")
        for field in ERROR_FIELDS
    }
    is_error = error_details is not None
    return _TestOutcome(
        result_df.withColumns(
            {"test_id": F.lit(name), "is_error": F.lit(is_error), **error_cols}
        ),
        is_error,
    )


def _describe_error(name: str, error: Exception) -> dict[str, str]:
    query_contexts = (
        error.getQueryContext() if isinstance(error, PySparkException) else []
    )
    frames = traceback.extract_tb(error.__traceback__)
    return {
        "message": str(error).strip().split("\n")[0] or type(error).__name__,
        "stack_trace": " > ".join(f"{frame.name}:{frame.lineno}" for frame in frames),
        "statement_text": query_contexts[0].fragment() if query_contexts else name,
        "formatted_stack_trace": "".join(traceback.format_exception(error)),
    }
