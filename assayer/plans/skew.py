"""Sample-based skew detection: find hot groups that are too large for a single task.

The sample only affects how rows are distributed across tasks. Results never depend on it.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.plans.sizing import get_min_slice_rows, get_shuffle_task_count

SPLIT_POINTS_COL = "_cuts"

# Approximate maximum number of slices per table, which bounds the size of the sample and of all broadcast data.
MAX_SLICES = 65_536
# Slices are hash partitioned, so each task needs many of them for the load to be balanced.
_SLICES_PER_TASK = 32
_SAMPLED_ROWS_PER_SLICE = 20
_SAMPLE_SEED = 1
# A single value that spans this many slices has too many rows to keep in one slice.
_HOT_VALUE_SLICES = 6


@dataclass(frozen=True)
class HotGroups:
    """The groups that are too large for a single task, with the split points that divide them into slices.

    ``table`` has one row per hot group: its ``by`` columns and ``_cuts``, a sorted array of values of the sort key
    ``place``. Together the arrays hold at most about ``MAX_SLICES`` values, regardless of the input size.
    ``has_hot_ties`` is true if range splitting is not enough, because too many rows tie on the full sort key.
    """

    by: tuple[str, ...]
    place: Column
    table: DataFrame
    most_cuts: int
    has_hot_ties: bool

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add ``_cuts`` to the rows of hot groups; ``how="inner"`` also drops all other rows."""
        if not self.by:
            return df.withColumn(SPLIT_POINTS_COL, self.table.scalar())
        return join_null_safe(df, F.broadcast(self.table), self.by, how)


def find_hot_groups(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> HotGroups | None:
    """Count and sample ``df`` to find groups that span multiple slices. Return None if there are none."""
    [hot_groups] = find_hot_groups_in_orders(df, by, [order_by])
    return hot_groups


def find_hot_groups_in_orders(
    df: DataFrame, by: Sequence[str], sort_orders: Sequence[Sequence[str]]
) -> list[HotGroups | None]:
    """Like ``find_hot_groups``, but for several sort orders of the same groups, sharing one count and one sample."""
    slice_rows = _get_target_slice_rows(df, whole_table=not by)
    if slice_rows is None:
        return [None] * len(sort_orders)
    stride = min(_SAMPLED_ROWS_PER_SLICE, slice_rows)
    orders_by_name = {
        f"{SPLIT_POINTS_COL}_{i}": order_by for i, order_by in enumerate(sort_orders)
    }

    def collect_split_points(order_by: Sequence[str]) -> Column:
        return F.filter(
            F.sort_array(F.collect_list(F.struct(*order_by))),
            lambda _, index: (index + 1) % stride == 0,
        )

    summary_df = (
        df.select(*dict.fromkeys(chain(by, *sort_orders)))
        .sample(stride / slice_rows, _SAMPLE_SEED)
        .groupBy(*by)
        .agg(
            F.count("*").alias("_sampled"),
            *(
                collect_split_points(order_by).alias(name)
                for name, order_by in orders_by_name.items()
            ),
        )
        .filter(F.col("_sampled") >= 2 * stride)
        .select(
            *by,
            *(
                _describe_split_points(name, order_by[0]).alias(name)
                for name, order_by in orders_by_name.items()
            ),
        )
    )
    # Collect the split points to the driver so that every later use and every task retry sees the same values.
    arrow_table = summary_df.toArrow()
    if arrow_table.num_rows == 0:
        return [None] * len(sort_orders)
    snapshot_df = df.sparkSession.createDataFrame(arrow_table, summary_df.schema)

    def build_hot_groups(name: str, order_by: Sequence[str]) -> HotGroups:
        def get_max(field: str) -> int:
            return max(arrow_table[name].combine_chunks().field(field).to_pylist())

        # If the leading sort column is enough to split on, compare plain values instead of structs.
        sort_key = F.struct(*order_by)
        split_points = F.col(name)["points"]
        if not get_max("hot_leading_value"):
            sort_key = F.col(order_by[0])
            split_points = F.array_compact(split_points[order_by[0]])
        return HotGroups(
            tuple(by),
            sort_key,
            snapshot_df.select(*by, split_points.alias(SPLIT_POINTS_COL)),
            get_max("count"),
            bool(get_max("hot_ties")),
        )

    return [
        build_hot_groups(name, order_by) for name, order_by in orders_by_name.items()
    ]


def _describe_split_points(points_col: str, leading_col: str) -> Column:
    """Return a group's split points, their count, and whether a leading value or full sort key spans many slices."""

    def has_hot_value(get_key: Callable[[Column], Column]) -> Column:
        def matches_earlier_point(point: Column, index: Column) -> Column:
            return (index >= _HOT_VALUE_SLICES) & get_key(point).eqNullSafe(
                get_key(F.get(points_col, index - _HOT_VALUE_SLICES))
            )

        return F.size(F.filter(points_col, matches_earlier_point)) > 0

    return F.struct(
        F.col(points_col).alias("points"),
        F.size(points_col).alias("count"),
        has_hot_value(lambda point: point[leading_col]).alias("hot_leading_value"),
        has_hot_value(lambda point: point).alias("hot_ties"),
    )


def _get_target_slice_rows(df: DataFrame, whole_table: bool) -> int | None:
    """Return the target number of rows per slice, or None if ``df`` is smaller than two slices."""
    total_rows = df.count()
    num_tasks = get_shuffle_task_count(df.sparkSession)
    min_rows = get_min_slice_rows(df.sparkSession)
    if whole_table:
        min_rows = min(
            min_rows, total_rows // df.sparkSession.sparkContext.defaultParallelism
        )
    slice_rows = max(
        1,
        min_rows,
        math.ceil(total_rows / min(num_tasks * _SLICES_PER_TASK, MAX_SLICES)),
    )
    return slice_rows if total_rows >= 2 * slice_rows else None


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join, keeping the join keys from ``left``."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
