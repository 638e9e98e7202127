"""Test a parameterized SQL query against multiple named inputs.

The query refers to its input as ``IDENTIFIER(:input)``. Spark binds the parameter itself, so the SQL is never modified
before it runs and input names cannot inject SQL. The name may refer to a table, a view or one of the query's own
CTEs.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache, partial, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.json_text import to_report_json
from assayer.operators.cases import values_differ
from assayer.operators.suites import ERROR_FIELDS, run_suite
from assayer.plans.lineage import materialize
from assayer.sources.files import scratch_scope
from assayer.sources.results import ResultTable

# A table or view name, or a function returning a DataFrame to register as a temporary view.
InputSource = str | Callable[[], DataFrame]
# Runs a SQL query with one input and all parameters bound.
BoundSql = Callable[[str], DataFrame]

FAILING_ROWS_SCHEMA = "test_id string, actual string, expected string, row_json string"

_METRICS_SCHEMA = "row_count bigint, violations bigint, greatest_actual string"


class ValidationResult(NamedTuple):
    """The ``verdict`` row and failure ``details`` for one input. Both read materialized data, not the input."""

    verdict: DataFrame
    details: DataFrame


def run_sql_tests(
    spark: SparkSession,
    template: str,
    inputs: Sequence[str] | Mapping[str, InputSource],
    results_path: str,
    details_path: str,
    actual: str = "actual",
    expected: str = "expected",
    null_safe: bool = True,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run the query on each full input and compare the ``actual`` and ``expected`` columns of its result.

    If ``inputs`` is a mapping, its keys are used as ``test_id``. Both tables are overwritten: ``details_path`` with the
    failing rows, as strings so that inputs may differ in type, and ``results_path`` with the returned verdicts.

    Each verdict has ``isFailed``, ``row_count``, ``violations`` and the ``greatest_actual`` value as a string. If the
    query or an input raises an error, that input fails with ``is_error``, Spark's ``message`` and the
    ``statement_text``, and the other inputs still run. If ``null_safe`` is false, a null on either side is a match.

    ``parameters`` binds the query's other named parameters, such as ``:days``, to the same values for all inputs.
    """

    def validate(run_query: BoundSql) -> ValidationResult:
        compared_df = materialize(
            _compare_to_expected(run_query(template), actual, expected, null_safe)
        )
        verdict = compared_df.agg(
            (F.count("failure") > 0).alias("isFailed"),
            F.count("*").alias("row_count"),
            F.count("failure").alias("violations"),
            F.max("actual").cast("string").alias("greatest_actual"),
        )
        return ValidationResult(
            verdict, compared_df.dropna(subset="failure").select("failure.*")
        )

    tables = ResultTable(spark, results_path), ResultTable(
        spark, details_path, FAILING_ROWS_SCHEMA
    )
    return validate_inputs(validate, inputs, *tables, _METRICS_SCHEMA, parameters)


def validate_inputs(
    validator: Callable[[BoundSql], ValidationResult],
    inputs: Sequence[str] | Mapping[str, InputSource],
    results_table: ResultTable,
    details_table: ResultTable,
    metrics_schema: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``validator`` on each input, overwrite both tables with its results, and return the verdicts.

    ``metrics_schema`` declares the verdict columns other than ``isFailed``. An error fails only the input that caused
    it, with the last executed query recorded as ``statement_text``.
    """
    if parameters and "input" in parameters:
        raise ValueError("the parameter 'input' is set by the inputs")
    spark = results_table.spark
    sources = inputs if isinstance(inputs, Mapping) else {name: name for name in inputs}
    failures_by_test: dict[str, DataFrame] = {}
    last_sql_by_test: dict[str, str] = {}

    def run_test(test_id: str, source: InputSource) -> DataFrame:
        with ExitStack() as stack:
            get_table_name = cache(
                lambda: stack.enter_context(_as_table_name(spark, source))
            )

            def run_query(sql: str) -> DataFrame:
                last_sql_by_test[test_id] = f"-- input: {test_id}\n{sql.strip()}"
                return spark.sql(
                    sql, args={**(parameters or {}), "input": get_table_name()}
                )

            result = validator(run_query)
        failures_by_test[test_id] = result.details.select(
            F.lit(test_id).alias("test_id"), "*"
        )
        return result.verdict

    with scratch_scope(spark):
        outcomes = run_suite(
            spark,
            {name: partial(run_test, name, sources[name]) for name in sources},
            on_error="capture",
        )
        details_table.replace(
            reduce(
                DataFrame.union,
                failures_by_test.values(),
                details_table.read_folders([]),
            )
        )
    empty_metrics_df = spark.createDataFrame([], metrics_schema).limit(0)
    statement = F.create_map(*map(F.lit, chain(*last_sql_by_test.items()))).cast(
        "map<string, string>"
    )[F.col("test_id")]
    verdicts = (
        outcomes.unionByName(empty_metrics_df, allowMissingColumns=True)
        .withColumn("statement_text", F.when(F.col("is_error"), statement))
        .select(
            "test_id", "isFailed", *empty_metrics_df.columns, "is_error", *ERROR_FIELDS
        )
    )
    return results_table.replace(verdicts).read()


def _compare_to_expected(
    df: DataFrame, actual: str, expected: str, null_safe: bool
) -> DataFrame:
    """Return each row's ``actual`` value and a ``failure`` struct, which is null unless the row is a mismatch."""
    failure = F.struct(
        F.col(actual).cast("string").alias("actual"),
        F.col(expected).cast("string").alias("expected"),
        to_report_json(F.struct("*"), df.schema).alias("row_json"),
    )
    is_mismatch = values_differ(F.col(actual), F.col(expected), null_safe)
    return df.select(
        F.col(actual).alias("actual"), F.when(is_mismatch, failure).alias("failure")
    )


@contextmanager
def _as_table_name(spark: SparkSession, source: InputSource) -> Iterator[str]:
    if isinstance(source, str):
        yield source
        return
    view_name = f"assayer_input_{uuid.uuid4().hex}"
    source().createTempView(view_name)
    try:
        yield view_name
    finally:
        spark.catalog.dropTempView(view_name)
