"""Check that a rewritten query returns the same rows as the current query on a set of named inputs.

No ``expected`` column is required, so this also works for queries that filter, join or aggregate, and with production
tables as inputs. The two results are unioned, and a single aggregation counts each row's occurrences on either side.
This needs no join or key, and partial aggregation combines frequent rows before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.names import quoted
from assayer.plans.lineage import materialize, materialize_in_scope
from assayer.sources.results import ResultTable
from assayer.sql.templates import (
    BoundSql,
    ValidationResult,
    InputSource,
    validate_inputs,
)

CHANGED_ROWS_SCHEMA = (
    "test_id string, row_json string, current_copies bigint, proposed_copies bigint"
)

_METRICS_SCHEMA = (
    "row_count bigint, violations bigint, lost_rows bigint, gained_rows bigint"
)
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def compare_sql_texts(
    spark: SparkSession,
    current: str,
    proposed: str,
    inputs: Sequence[str] | Mapping[str, InputSource],
    results_path: str,
    details_path: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run both queries on each full input, as ``run_sql_tests`` does, and fail the input if their results differ.

    The comparison is null-safe, ignores row and column order, and counts duplicates. Each verdict has the current
    query's ``row_count``, the proposed query's ``lost_rows`` and ``gained_rows``, and their sum as ``violations``.
    Each differing row is written to ``details_path`` as JSON, with its number of occurrences on either side.

    A failing query is reported as an error with its SQL in ``statement_text``, as is an added, dropped or retyped
    column. To test against stored results, set ``current`` to ``SELECT * FROM IDENTIFIER(:input || '_result')``.
    """

    def validate(run_query: BoundSql) -> ValidationResult:
        return _build_validation_result(
            materialize_in_scope(
                spark, lambda: _compare_row_counts(run_query, current, proposed)
            )
        )

    tables = ResultTable(spark, results_path), ResultTable(
        spark, details_path, CHANGED_ROWS_SCHEMA
    )
    return validate_inputs(validate, inputs, *tables, _METRICS_SCHEMA, parameters)


def _compare_row_counts(run_query: BoundSql, current: str, proposed: str) -> DataFrame:
    """Count each distinct row's occurrences in both results, setting ``row_json`` only where the counts differ."""
    # Materialize each result before running the next query, so that errors are attributed to the right query.
    current_df, proposed_df = (
        materialize(_pack_into_struct(run_query(sql))) for sql in (current, proposed)
    )
    current_dtypes, proposed_dtypes = (
        set(df.select("row.*").dtypes) for df in (current_df, proposed_df)
    )
    if current_dtypes != proposed_dtypes:
        raise ValueError(
            f"the columns differ: lost {sorted(current_dtypes - proposed_dtypes)}, gained {sorted(proposed_dtypes - current_dtypes)}"
        )
    union_df = current_df.withColumn("is_current", F.lit(True)).union(
        proposed_df.withColumn("is_current", F.lit(False))
    )
    current_count = F.count_if("is_current")
    proposed_count = F.count_if(~F.col("is_current"))
    counts_df = union_df.groupBy("row").agg(
        current_count.alias("current_copies"), proposed_count.alias("proposed_copies")
    )
    diff_json = F.when(
        F.col("current_copies") != F.col("proposed_copies"),
        F.to_json("row", _LOSSLESS_JSON_OPTIONS),
    )
    return counts_df.select(
        diff_json.alias("row_json"), "current_copies", "proposed_copies"
    )


def _pack_into_struct(df: DataFrame) -> DataFrame:
    return df.select(F.struct(*map(quoted, sorted(df.columns))).alias("row"))


def _build_validation_result(counts_df: DataFrame) -> ValidationResult:
    delta = F.col("proposed_copies") - F.col("current_copies")
    row_count, lost, gained = (
        F.zeroifnull(F.sum(F.greatest(n, F.lit(0))))
        for n in (F.col("current_copies"), -delta, delta)
    )
    verdict = counts_df.agg(
        (lost + gained > 0).alias("isFailed"),
        row_count.alias("row_count"),
        (lost + gained).alias("violations"),
        lost.alias("lost_rows"),
        gained.alias("gained_rows"),
    )
    return ValidationResult(verdict, counts_df.dropna(subset="row_json"))
