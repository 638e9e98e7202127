"""Dataset-level data quality checks.

Each ``check_*`` function returns a result row with ``test_id``, ``isFailed`` and ``violations``.
An empty table passes every check except ``check_min_rows``. The other functions return the details behind a result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.lists import descent_positions
from assayer.operators.ranking import (
    distinct_count_difference,
    has_rank_mismatch,
    is_first_occurrence,
    rank_by_both_orders,
    count_input_rows,
)
from assayer.plans.joins import repeat_rows
from assayer.plans.windows import OrderedGroups, running_max

# Labels for the two standard dataset tests. The trailing space allows a pass/fail status to be appended.
PARITY_LABEL = "For every (transaction_id) there is one and only one (created_at): "
ORDER_LABEL = "Transaction_ids are consecutive: "


def verdicts(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Return one result row per label, given aggregate expressions that count its violations in ``df``."""
    result_structs = [
        F.struct(
            F.lit(label).alias("test_id"),
            (count > 0).alias("isFailed"),
            count.cast("bigint").alias("violations"),
        )
        for label, count in violations.items()
    ]
    return df.agg(F.array(*result_structs).alias("_verdicts")).select(
        F.inline("_verdicts")
    )


def check_min_rows(
    df: DataFrame, min_rows: int = 1, name: str = "min_rows"
) -> DataFrame:
    """Check that the table has at least ``min_rows`` rows. ``violations`` is the number of missing rows."""
    return verdicts(
        df,
        {name: F.when(F.count("*") < min_rows, min_rows - F.count("*")).otherwise(0)},
    )


def check_distinct_parity(
    df: DataFrame, a: str, b: str, name: str = "parity"
) -> DataFrame:
    """Check that two columns have the same number of distinct non-null values. ``violations`` is the difference.

    This is a cheap heuristic for a one-to-one relationship, not a proof. Use ``check_dependency`` for a strict check.
    """
    return verdicts(df, {name: F.abs(F.count_distinct(a) - F.count_distinct(b))})


def check_dependency(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "dependency"
) -> DataFrame:
    """Check that every key, including null, has exactly one distinct non-null ``value``.

    ``violations`` is the number of keys that break this functional dependency.
    """
    key_flags = df.groupBy(*keys).agg((F.min(value) == F.max(value)).alias("_single"))
    return verdicts(key_flags, {name: F.count("*") - F.count_if("_single")})


def check_unique(
    df: DataFrame, keys: Sequence[str] | None = None, name: str = "unique"
) -> DataFrame:
    """Check that ``keys`` (all columns by default) are unique. ``violations`` is the number of duplicated keys."""
    return check_nested_keys(df, {name: keys or df.columns}).drop("surplus_rows")


def check_nested_keys(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Check the uniqueness of several named keys in a single scan. Each key must be a subset of the previous one.

    Counts for each key are rolled up from the previous key's groups. The results match ``check_unique``, plus
    ``surplus_rows``, the number of rows in excess of one per key.
    """
    groups = df.withColumn("_rows", F.lit(1))
    count_cols: list[str] = []
    results = []
    for level, (name, columns) in enumerate(keys.items()):
        groups = groups.groupBy(*columns).agg(
            *(F.sum(count_col).alias(count_col) for count_col in ["_rows", *count_cols])
        )
        duplicate_col = f"_repeated_{level}"
        surplus_col = f"_surplus_{level}"
        groups = groups.withColumns(
            {
                duplicate_col: (F.col("_rows") > 1).cast("bigint"),
                surplus_col: F.col("_rows") - 1,
            }
        )
        count_cols += [duplicate_col, surplus_col]
        results += [
            F.lit(name),
            F.col(duplicate_col) > 0,
            F.col(duplicate_col),
            F.col(surplus_col),
        ]
    totals = groups.agg(
        *(
            F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)
            for count_col in count_cols
        )
    )
    return totals.select(
        F.stack(F.lit(len(keys)), *results).alias(
            "test_id", "isFailed", "violations", "surplus_rows"
        )
    )


def check_rank_agreement(
    df: DataFrame, a: str, b: str, by: Sequence[str] = (), name: str = "order"
) -> DataFrame:
    """Check that sorting by ``a`` and by ``b`` gives the same order. ``violations`` counts rows whose ranks differ.

    Gaps, ties and duplicate rows alone never fail the check. With ``by``, each group is ranked separately.
    """
    return verdicts(
        rank_by_both_orders(df, a, b, by).rows,
        {name: count_input_rows(has_rank_mismatch())},
    )


def check_array_sorted(
    df: DataFrame, array: str, field: str, name: str = "sorted"
) -> DataFrame:
    """Check that every array is in non-decreasing order of ``field``. ``violations`` counts the unsorted arrays."""
    return verdicts(
        df, {name: F.count_if(F.array_size(descent_positions(array, field)) > 0)}
    )


def check_ids_against_times(df: DataFrame) -> DataFrame:
    """Both standard dataset tests on ``transaction_id`` and ``created_at``, from one ranking."""
    ranked = rank_by_both_orders(df, "transaction_id", "created_at").rows
    return verdicts(
        ranked,
        {
            PARITY_LABEL: F.abs(distinct_count_difference()),
            ORDER_LABEL: count_input_rows(has_rank_mismatch()),
        },
    )


def screen_ids_against_times(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both standard dataset tests per group, as ``row_count``, ``parity_failed`` and ``order_failed``.

    Without a count of misplaced rows one sort is enough: in id order, the times must never step back.
    """
    transaction_id = F.col("transaction_id")
    created_at = F.col("created_at")
    max_previous_time = F.col("_latest_time")
    ordered_by_id = OrderedGroups.of(
        df.select(*by, transaction_id, created_at), by, ["transaction_id", "created_at"]
    ).running(
        _previous_id=running_max(transaction_id).before(),
        _latest_time=running_max(created_at).before(),
    )
    return ordered_by_id.rows.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        (
            F.count_if(is_first_occurrence(transaction_id, F.col("_previous_id")))
            != F.count_distinct(created_at)
        ).alias("parity_failed"),
        (
            F.count_if(
                max_previous_time.isNotNull()
                & (created_at.isNull() | (created_at < max_previous_time))
            )
            > 0
        ).alias("order_failed"),
    )


def unpivot_screening_results(
    screening_results: DataFrame,
    by: Sequence[str] = (),
    first: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Unpivot ``screen_ids_against_times`` output into one ``test_id`` and ``isFailed`` row per group and test.

    ``first`` prepends additional labelled tests, given as failure conditions on the screening columns.
    """
    tests = {
        **(first or {}),
        PARITY_LABEL: F.col("parity_failed"),
        ORDER_LABEL: F.col("order_failed"),
    }
    stack_args = (
        column for label, failed in tests.items() for column in (F.lit(label), failed)
    )
    return screening_results.select(
        *by, F.stack(F.lit(len(tests)), *stack_args).alias("test_id", "isFailed")
    )


def find_dependency_violations(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return keys that fail ``check_dependency``, with ``distinct_values``, ``row_count``, ``least`` and ``greatest``."""
    return (
        df.groupBy(*keys, value)
        .agg(F.count("*").alias("_rows"))
        .groupBy(*keys)
        .agg(
            F.count(value).alias("distinct_values"),
            F.sum("_rows").alias("row_count"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        .filter(F.col("distinct_values") != 1)
    )


def rank_mismatches(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows that fail ``check_rank_agreement``, with ``<a>_rank`` and ``<b>_rank``."""
    ranked = rank_by_both_orders(df, a, b, by)
    mismatches = ranked.rows.filter(has_rank_mismatch())
    if ranked.ties_were_merged:
        mismatches = repeat_rows(mismatches, "copies")
    return mismatches.select(*by, "a_value", "b_value", "a_rank", "b_rank").toDF(
        *by, a, b, f"{a}_rank", f"{b}_rank"
    )


def check_rank_agreement_by_group(
    df: DataFrame, a: str, b: str, by: Sequence[str]
) -> DataFrame:
    """Check rank agreement per group, returning ``row_count``, ``violations`` and ``isFailed`` for each."""
    return (
        rank_by_both_orders(df, a, b, by)
        .rows.groupBy(*by)
        .agg(
            F.sum("copies").alias("row_count"),
            count_input_rows(has_rank_mismatch()).alias("violations"),
        )
        .withColumn("isFailed", F.col("violations") > 0)
    )


def summarize_array_order(df: DataFrame, array: str, field: str) -> DataFrame:
    """Replace the array column with ``element_count``, ``untimed``, ``descents``, ``first_descent`` and ``isFailed``."""

    def size_or_zero(array_col: Column | str) -> Column:
        return F.coalesce(F.array_size(array_col), F.lit(0)).cast("bigint")

    return df.withColumn("_descents", descent_positions(array, field)).select(
        *(name for name in df.columns if name != array),
        size_or_zero(array).alias("element_count"),
        size_or_zero(F.filter(array, lambda item: item[field].isNull())).alias(
            "untimed"
        ),
        size_or_zero("_descents").alias("descents"),
        F.get("_descents", 0).cast("bigint").alias("first_descent"),
        (size_or_zero("_descents") > 0).alias("isFailed"),
    )
