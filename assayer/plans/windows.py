"""Running aggregates over ordered groups of any size.

A Spark window sends each group to a single task, which fails when one group holds a third of the table, or all
of it. ``OrderedGroups`` splits such hot groups into slices (contiguous ranges of the sort order), evaluates the
window within each slice, and combines the result with a carry-in value aggregated from the preceding slices.
Each row is still shuffled only once for its result, and the carry-in values require an extra read of only the
hot groups. Without hot groups, this is a plain window.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assayer.plans.lineage import materialize, with_column_evaluated_once
from assayer.plans.sizing import get_shuffle_task_count
from assayer.plans.skew import (
    SPLIT_POINTS_COL,
    HotGroups,
    find_hot_groups,
    join_null_safe,
)

SLICE_COL = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group that can be assembled from the partial results of consecutive slices.

    ``aggregate`` reduces the rows of one slice. ``carry`` aggregates a named column of per-slice results over a window.
    ``combine`` merges any number of partial results, each of which is null or empty if it covers no rows.
    """

    aggregate: Column
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[..., Column]
    includes_current_row: bool = True

    def before(self) -> Self:
        """Return the same aggregate over the preceding rows only."""
        return replace(self, includes_current_row=False)

    def within(self, window: WindowSpec) -> Column:
        """Return the running value within a single slice."""
        frame_end = Window.currentRow if self.includes_current_row else -1
        return self.aggregate.over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


class _Rank(RunningAggregate):
    def within(self, window: WindowSpec) -> Column:
        return F.rank().over(window).cast("bigint")


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the running sum of ``value``, which is 0 if there are no values."""
    return RunningAggregate(F.sum(value), _make_carry_function(F.sum), _null_safe_sum)


def running_count(value: Column | str) -> RunningAggregate:
    """Return the running count of non-null values."""
    return RunningAggregate(F.count(value), _make_carry_function(F.sum), _null_safe_sum)


def running_rank() -> RunningAggregate:
    """Return 1 plus the number of strictly preceding rows. Ties must be merged, not distributed across slices."""
    return _Rank(F.count("*"), _make_carry_function(F.sum), _null_safe_sum)


def running_max(value: Column | str) -> RunningAggregate:
    """Return the running maximum of ``value``, which is null if there are no values."""
    return RunningAggregate(
        F.max(value),
        _make_carry_function(F.max),
        lambda *parts: reduce(F.greatest, parts),
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Return the running minimum of ``value``, which is null if there are no values."""
    return RunningAggregate(
        F.min(value), _make_carry_function(F.min), lambda *parts: reduce(F.least, parts)
    )


def _make_carry_function(
    agg_func: Callable[[str], Column],
) -> Callable[[str, WindowSpec], Column]:
    return lambda totals_col, preceding_slices: agg_func(totals_col).over(
        preceding_slices
    )


def _null_safe_sum(*parts: Column) -> Column:
    return reduce(operator.add, (F.coalesce(part, F.lit(0)) for part in parts))


@dataclass(frozen=True)
class OrderedGroups:
    """The rows of a DataFrame, grouped by ``by`` and ordered by ``order_by`` (ascending, nulls first).

    Null is a valid grouping key, and an empty ``by`` treats the whole table as one group.
    ``sliced`` holds every row with its ``_slice`` index, which increases with the sort order. Carry-in values
    are computed from ``hot_rows``, which is None if there are no hot groups.
    """

    by: tuple[str, ...]
    order_by: tuple[str, ...]
    sliced: DataFrame
    hot_rows: DataFrame | None
    ties_were_merged: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order_by: Sequence[str],
        totals_from: DataFrame | None = None,
    ) -> Self:
        """Detect hot groups in ``df`` and split them into slices. ``df`` must return the same rows on every read.

        If a very large number of rows tie on the sort key, they are distributed across several slices.

        ``totals_from`` avoids computing an expensive ``df`` twice. It is a cheaper DataFrame with the same totals over
        every range of the sort order. When it is given, ties are never distributed, so ``df`` should have few.
        """
        by = tuple(by)
        order_by = tuple(dict.fromkeys(order_by))
        source = df if totals_from is None else totals_from
        hot_groups = find_hot_groups(source, by, order_by)
        if hot_groups and hot_groups.has_hot_ties and totals_from is None:
            distributed = materialize(_distribute_across_slices(df, hot_groups))
            return cls(
                by,
                order_by,
                distributed,
                hot_groups.attach(distributed, "inner").drop(SPLIT_POINTS_COL),
            )
        return cls.cut(
            df,
            by,
            order_by,
            hot_groups,
            hot_groups and slice_hot_rows(source, hot_groups),
        )

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order_by: Sequence[str],
        hot_groups: HotGroups | None,
        hot_rows: DataFrame | None,
    ) -> Self:
        """Slice ``df`` at precomputed split points, taking the carry-in values from ``hot_rows``."""
        if hot_groups is None:
            return cls(
                tuple(by), tuple(order_by), df.withColumn(SLICE_COL, F.lit(0)), None
            )
        sliced = _slice(hot_groups.attach(df), hot_groups)
        if not by:
            # Slices are equally sized, so round-robin assignment balances tasks better than hash partitioning.
            sliced = sliced.repartitionById(
                min(get_shuffle_task_count(df.sparkSession), hot_groups.most_cuts + 1),
                SLICE_COL,
            )
        return cls(tuple(by), tuple(order_by), sliced, hot_rows)

    @classmethod
    def by_year(cls, calendar_df: DataFrame, time: str) -> Self:
        """Treat a DataFrame with one row per hour or day as a single group, sliced by year without sampling."""
        sliced = calendar_df.withColumn(SLICE_COL, F.year(time))
        return cls((), (time,), sliced, sliced)

    @property
    def rows(self) -> DataFrame:
        """The input rows, with every running column added so far."""
        return self.sliced.drop(SLICE_COL)

    @property
    def slice_window(self) -> WindowSpec:
        """The window spec partitioned by group and slice, and ordered by ``order_by``."""
        return Window.partitionBy(*self.by, SLICE_COL).orderBy(*self.order_by)

    def map_rows(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``transform`` to add or drop output columns that no later running aggregate depends on."""
        return replace(self, sliced=transform(self.sliced))

    def look_up(self, lookup: DataFrame, on: Sequence[str]) -> Self:
        """Left join a materialized table with at most one row per key, for use by later running aggregates."""

        def join_lookup(df: DataFrame) -> DataFrame:
            return join_null_safe(df, lookup, on, "left")

        return replace(
            self,
            sliced=join_lookup(self.sliced),
            hot_rows=self.hot_rows and join_lookup(self.hot_rows),
        )

    def condense_hot_rows(
        self, pre_aggregate: Callable[[DataFrame], DataFrame]
    ) -> Self:
        """Compute carry-in values from a materialized summary of the hot rows, which must preserve per-slice totals."""
        return (
            self
            if self.hot_rows is None
            else replace(self, hot_rows=materialize(pre_aggregate(self.hot_rows)))
        )

    def running(self, **columns: RunningAggregate) -> Self:
        """Add running aggregate columns. Later calls may reference columns added by earlier ones."""
        if self.hot_rows is None:
            result_cols = {
                name: spec.combine(spec.within(self.slice_window))
                for name, spec in columns.items()
            }
            return replace(self, sliced=self.sliced.withColumns(result_cols))

        carry_df = self._carried(columns)
        local_cols = {
            f"_local_{name}": spec.within(self.slice_window)
            for name, spec in columns.items()
        }
        result_cols = {
            name: spec.combine(F.col(f"_carried_{name}"), F.col(f"_local_{name}"))
            for name, spec in columns.items()
        }

        def add_running_columns(df: DataFrame) -> DataFrame:
            joined = join_null_safe(
                df.withColumns(local_cols),
                F.broadcast(carry_df),
                [*self.by, SLICE_COL],
                "left",
            )
            return joined.withColumns(result_cols).drop(
                *local_cols, *(f"_carried_{name}" for name in columns)
            )

        return replace(
            self,
            sliced=add_running_columns(self.sliced),
            hot_rows=add_running_columns(self.hot_rows),
        )

    def _carried(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the carry-in values for each slice of a hot group. The result size is bounded by the slice count."""
        preceding_slices = (
            Window.partitionBy(*self.by)
            .orderBy(SLICE_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_totals = (spec.aggregate.alias(name) for name, spec in columns.items())
        carry_cols = (
            spec.carry(name, preceding_slices).alias(f"_carried_{name}")
            for name, spec in columns.items()
        )
        return (
            self.hot_rows.groupBy(*self.by, SLICE_COL)
            .agg(*slice_totals)
            .select(*self.by, SLICE_COL, *carry_cols)
        )


def slice_hot_rows(df: DataFrame, hot_groups: HotGroups) -> DataFrame:
    """Return only the rows of hot groups, each with its ``_slice`` index."""
    return _slice(hot_groups.attach(df, "inner"), hot_groups)


def slice_by_value(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Assign each row a ``_slice`` index in the order of a non-null column. Each hot value gets its own slice."""
    hot_groups = find_hot_groups(df, by, [column])
    if hot_groups is None:
        return df.withColumn(SLICE_COL, F.lit(0))
    if hot_groups.has_hot_ties:
        # With hot ties the split points are structs. Unwrap them, since plain values are much faster to compare.
        hot_groups = replace(
            hot_groups,
            place=F.col(column),
            table=hot_groups.table.withColumn(
                SPLIT_POINTS_COL, F.col(SPLIT_POINTS_COL)[column]
            ),
        )
    preceding_count = F.col("_cuts_passed")
    slice_index = 2 * preceding_count + F.get(
        SPLIT_POINTS_COL, preceding_count
    ).eqNullSafe(hot_groups.place).cast("int")
    indexed = _count_preceding_split_points(
        hot_groups.attach(df), hot_groups, "_cuts_passed", operator.lt
    ).select(*df.columns, slice_index.alias("_found"))
    return with_column_evaluated_once(indexed, SLICE_COL, F.col("_found")).drop(
        "_found"
    )


def _slice(df: DataFrame, hot_groups: HotGroups) -> DataFrame:
    indexed = _count_preceding_split_points(
        df, hot_groups, "_cuts_passed", operator.lt
    ).drop(SPLIT_POINTS_COL)
    # Optimizer rules that trace a join key would inline the binary search, whose expression triples with every step.
    return with_column_evaluated_once(indexed, SLICE_COL, F.col("_cuts_passed")).drop(
        "_cuts_passed"
    )


def _distribute_across_slices(df: DataFrame, hot_groups: HotGroups) -> DataFrame:
    """Assign slices, distributing rows that match a run of equal split points across all the slices that it spans.

    The assignment is non-deterministic, so the result must be materialized before use.
    """
    with_bounds = _count_preceding_split_points(
        hot_groups.attach(df), hot_groups, "_first_slice", operator.lt
    )
    with_bounds = _count_preceding_split_points(
        with_bounds, hot_groups, "_last_slice", operator.le
    )
    first_slice = F.col("_first_slice")
    last_slice = F.col("_last_slice")
    slice_index = first_slice + F.pmod(
        F.hash(F.monotonically_increasing_id()), last_slice - first_slice + 1
    )
    return with_bounds.select(*df.columns, slice_index.alias(SLICE_COL))


def _count_preceding_split_points(
    df: DataFrame,
    hot_groups: HotGroups,
    output_col: str,
    precedes: Callable[[Column, Column], Column],
) -> DataFrame:
    """Count the split points that precede each row, using binary search.

    The search is unrolled into projections. A higher-order function would fall out of whole-stage codegen, and the
    upstream join would then copy the split point array into every row.
    """
    position = F.col(output_col)
    sort_key = F.col("_place")
    df = df.withColumns({output_col: F.lit(0), "_place": hot_groups.place})
    for bit in reversed(range(hot_groups.most_cuts.bit_length())):
        candidate = position + (1 << bit)
        df = df.withColumn(
            output_col,
            F.when(
                precedes(F.get(SPLIT_POINTS_COL, candidate - 1), sort_key), candidate
            ).otherwise(position),
        )
    return df.drop("_place")
