"""Compare two sort orders of the same rows without sorting a hot group in a single task."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.plans.lineage import snapshot_on_driver
from assayer.plans.skew import HotGroups, find_hot_groups_in_orders
from assayer.plans.windows import (
    SLICE_COL,
    OrderedGroups,
    running_max,
    running_rank,
    running_sum,
    slice_hot_rows,
)

_SORT_ORDERS = {"a": ("a_value", "b_value"), "b": ("b_value", "a_value")}


def rank_by_both_orders(
    df: DataFrame, a: str, b: str, by: Sequence[str] = ()
) -> OrderedGroups:
    """Rank each group's rows by ``(a, b)`` and by ``(b, a)``, ascending with nulls first.

    The result is ordered by ``(b, a)``. Each row represents ``copies`` identical input rows (1 unless
    ties were merged) and has these columns:

    * ``by``, ``a_value`` and ``b_value``;
    * ``a_rank`` and ``b_rank``: 1 plus the number of input rows strictly before it;
    * ``new_a``, ``new_b`` and ``new_pair``: true once per distinct non-null value, and once per distinct pair.

    ``df`` is scanned at most four times: to count, to sample, to compute slice totals for both orders, and to rank.
    """
    values = df.select(
        *by,
        F.col(a).alias("a_value"),
        F.col(b).alias("b_value"),
        F.lit(1).alias("copies"),
    )
    hot_groups = dict(
        zip(
            _SORT_ORDERS,
            find_hot_groups_in_orders(values, by, list(_SORT_ORDERS.values())),
        )
    )
    slice_totals = hot_groups["a"] and _compute_slice_totals(
        values, hot_groups["a"], hot_groups["b"]
    )
    merge_ties = bool(
        hot_groups["a"]
        and (hot_groups["a"].has_hot_ties or hot_groups["b"].has_hot_ties)
    )
    if merge_ties:
        values = values.groupBy(*by, *_SORT_ORDERS["a"]).agg(
            F.sum("copies").alias("copies")
        )

    def rank_by_side(rows: DataFrame, side: str) -> OrderedGroups:
        side_totals = slice_totals and slice_totals.filter(F.col("_side") == side)
        return _add_ranks(
            OrderedGroups.cut(
                rows, by, _SORT_ORDERS[side], hot_groups[side], side_totals
            ),
            side,
        )

    groups_by_a = rank_by_side(values, "a")
    is_new_pair = F.row_number().over(groups_by_a.slice_window) == F.rank().over(
        groups_by_a.slice_window
    )
    ranked_by_a = groups_by_a.map_rows(
        lambda rows: rows.withColumn("new_pair", is_new_pair)
    ).rows
    return replace(rank_by_side(ranked_by_a, "b"), ties_were_merged=merge_ties)


def _compute_slice_totals(
    values: DataFrame, hot_a: HotGroups, hot_b: HotGroups
) -> DataFrame:
    """Compute one summary row per slice of both orders in a single scan. The number of split points bounds the result."""
    sliced = slice_hot_rows(
        slice_hot_rows(values, hot_a).withColumnRenamed(SLICE_COL, "_a_slice"), hot_b
    )
    sides = F.stack(F.lit(2), F.lit("a"), "_a_slice", F.lit("b"), SLICE_COL).alias(
        "_side", SLICE_COL
    )
    return snapshot_on_driver(
        sliced.select(*values.columns, sides)
        .groupBy(*hot_a.by, "_side", SLICE_COL)
        .agg(
            F.sum("copies").alias("copies"),
            F.max("a_value").alias("a_value"),
            F.max("b_value").alias("b_value"),
        )
    )


def _add_ranks(groups: OrderedGroups, side: str) -> OrderedGroups:
    value = F.col(f"{side}_value")
    groups = groups.running(
        _rank=running_rank(),
        _merged_away=running_sum(F.col("copies") - 1).before(),
        _previous=running_max(value).before(),
    )
    rank_columns = {
        f"{side}_rank": F.col("_rank") + F.col("_merged_away"),
        f"new_{side}": is_first_occurrence(value, F.col("_previous")),
    }
    return groups.map_rows(
        lambda rows: rows.withColumns(rank_columns).drop(
            "_rank", "_merged_away", "_previous"
        )
    )


def is_first_occurrence(value: Column, previous: Column) -> Column:
    """Return whether a row is the first occurrence of a non-null value in a sorted column."""
    return value.isNotNull() & ~value.eqNullSafe(previous)


def count_input_rows(condition: Column) -> Column:
    """Count the input rows that satisfy ``condition``, weighting each ranked row by ``copies``."""
    return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))


def has_rank_mismatch() -> Column:
    """Return whether a row's rank differs between the two sort orders."""
    return F.col("a_rank") != F.col("b_rank")


def distinct_count_difference() -> Column:
    """Aggregate ranked rows to the distinct count of ``a`` minus the distinct count of ``b``."""
    return F.count_if("new_a") - F.count_if("new_b")
