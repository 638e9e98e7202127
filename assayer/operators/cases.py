"""Test a transform by comparing its output with each test case's expected values."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.json_text import to_report_json
from assayer.functions.predicates import is_true
from assayer.functions.times import END_OF_TIMESTAMPS_MS, timestamp_from_ms
from assayer.operators.nesting import collect_sorted_list
from assayer.operators.stacking import stack_expiry
from assayer.sources.schemas import CASE, EXPIRY_COL

Transform = Callable[[DataFrame], DataFrame]

# Columns reported for each row of a stacking test case.
DETAIL_FIELDS = ("transaction_id", "created_at", EXPIRY_COL, "expected", "isFailed")


def stack_cases(case_rows: DataFrame) -> DataFrame:
    """Recompute expiries, treating each case as one chain ordered by ``row_id``. This is the transform under test."""
    stacked = stack_expiry(case_rows, CASE, ["row_id"], out="_expire_ms")
    return stacked.withColumn(
        EXPIRY_COL, timestamp_from_ms(F.col("_expire_ms"), END_OF_TIMESTAMPS_MS)
    ).drop("_expire_ms")


def values_differ(actual: Column, expected: Column, null_safe: bool = True) -> Column:
    """Return whether two values differ; never null. Without ``null_safe``, a null on either side counts as a match."""
    return ~actual.eqNullSafe(expected) if null_safe else is_true(actual != expected)


def compare_expected(
    df: DataFrame,
    actual: str = EXPIRY_COL,
    expected: str = "expected",
    null_safe: bool = True,
) -> DataFrame:
    """Add ``isFailed`` to each row. Without ``null_safe``, a transform that returns only nulls passes."""
    return df.withColumn(
        "isFailed", values_differ(F.col(actual), F.col(expected), null_safe)
    )


def run_cases(
    cases: Mapping[str, DataFrame],
    transform: Transform,
    actual: str = EXPIRY_COL,
    expected: str = "expected",
    null_safe: bool = True,
) -> DataFrame:
    """Apply a transform to each named input separately and return all compared rows, tagged with ``test_id``."""
    if not cases:
        raise ValueError("there must be at least one case")
    tagged_dfs = (
        transform(case_df).select(F.lit(name).alias("test_id"), "*")
        for name, case_df in cases.items()
    )
    return compare_expected(
        reduce(DataFrame.unionByName, tagged_dfs), actual, expected, null_safe
    )


def summarize_comparisons(
    compared: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    fields: Sequence[str] = DETAIL_FIELDS,
    max_info: int | None = 100,
    as_json: bool = False,
) -> DataFrame:
    """Return one result per case: ``isFailed``, ``row_count``, ``violations`` and the row details in ``info``.

    The counts cover all rows. ``info`` holds up to ``max_info`` rows (all if None), selected failures first
    and sorted by ``order_by``. With an empty ``group_by``, a case with no rows fails.
    ``as_json`` serializes each detail to JSON before a case's rows are shuffled to a single task.
    """
    detail = F.struct(*fields)
    detail = (
        to_report_json(detail, compared.select(*fields).schema) if as_json else detail
    ).alias("_detail")
    if max_info is None:
        agg_input = compared.select(
            "*",
            detail,
            F.lit(1).alias("_rows"),
            F.col("isFailed").cast("int").alias("_failures"),
        )
    else:
        counts = compared.groupBy(*group_by).agg(
            F.count("*").alias("_rows"), F.count_if("isFailed").alias("_failures")
        )
        failures_first = Window.partitionBy(*group_by).orderBy(
            F.desc("isFailed"), *order_by
        )
        top_rows = compared.withColumn(
            "_turn", F.row_number().over(failures_first)
        ).filter(F.col("_turn") <= max_info)
        agg_input = counts.unionByName(
            top_rows.select(*group_by, *order_by, detail), allowMissingColumns=True
        )
    row_count, violations = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("_rows", "_failures")
    )
    return agg_input.groupBy(*group_by).agg(
        ((violations > 0) | (row_count == 0)).alias("isFailed"),
        row_count.alias("row_count"),
        violations.alias("violations"),
        collect_sorted_list(F.col("_detail"), order_by).alias("info"),
    )


def check_transform(
    case: DataFrame,
    transform: Transform,
    order_by: Sequence[str],
    actual: str = EXPIRY_COL,
    expected: str = "expected",
    fields: Sequence[str] = DETAIL_FIELDS,
    max_info: int | None = 100,
) -> DataFrame:
    """Test a transform on one case and return a single ``summarize_comparisons`` row, for use with ``run_suite``."""
    return summarize_comparisons(
        compare_expected(transform(case), actual, expected),
        [],
        order_by,
        fields,
        max_info,
    )


def diagnose_failures(
    df: DataFrame,
    group_by: Sequence[str],
    row_id_col: str,
    actual: str = EXPIRY_COL,
    expected: str = "expected",
) -> DataFrame:
    """For each case with mismatched timestamps, report the first failing row and the offsets in microseconds.

    ``constant_offset`` is true if all of a case's failures have the same offset, which suggests a single root cause.
    """
    return (
        df.withColumn("_offset", F.unix_micros(expected) - F.unix_micros(actual))
        .filter(F.col("_offset") != 0)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("failing_rows"),
            F.min(row_id_col).alias("first_row_id"),
            F.min_by("_offset", row_id_col).alias("first_offset_us"),
            F.max(F.abs("_offset")).alias("largest_offset_us"),
            (F.min("_offset") == F.max("_offset")).alias("constant_offset"),
        )
    )
