"""Compute the exact minimum number of rows to remove so that two columns have the same sort order.

The remaining rows form a longest non-decreasing subsequence. That algorithm is sequential, so Spark first
reduces the problem without changing the result:

1. Rows that are consecutive in both orders are kept or removed together, so they collapse into one weighted *run*.
2. Runs are split into independent *blocks* wherever all earlier values are less than all later values.
3. Small blocks are batched into one task. A block too large for one task is processed in *chunks* (the ``leg``
   column), each extending the subsequences found in earlier chunks.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.times import floor_div
from assayer.operators.ranking import rank_by_both_orders
from assayer.plans.lineage import materialize
from assayer.plans.shipping import runs_on_executors
from assayer.plans.sizing import get_min_slice_rows
from assayer.plans.skew import join_null_safe
from assayer.plans.windows import SLICE_COL, OrderedGroups, running_count, running_max

_SLICES_PER_CHUNK = 10


def count_out_of_order_rows(
    df: DataFrame, a: str, b: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count`` and the minimum ``rows_to_remove`` for ``check_rank_agreement`` to pass."""
    runs = materialize(_assign_chunks(materialize(_collapse_runs(df, a, b, by)), by))
    subsequences = _find_subsequences_by_chunk(runs, [*by, "batch"])
    max_lengths = subsequences.groupBy(*by, "batch").agg(F.max("kept").alias("kept"))
    return (
        runs.select(*by, "weight")
        .unionByName(max_lengths.drop("batch"), allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.sum("weight").alias("row_count"),
            (F.sum("weight") - F.sum("kept")).alias("rows_to_remove"),
        )
    )


def _collapse_runs(df: DataFrame, a: str, b: str, by: Sequence[str]) -> DataFrame:
    """Return one row per run, with its starting ``a_rank`` and ``b_rank`` and its row count as ``weight``."""
    ranked = rank_by_both_orders(df, a, b, by)
    rank_offset = F.col("a_rank") - F.col("b_rank")
    return (
        ranked.sliced.withColumn(
            "_opens",
            ~rank_offset.eqNullSafe(F.lag(rank_offset).over(ranked.slice_window)),
        )
        .withColumn("_run", F.count_if("_opens").over(ranked.slice_window))
        .groupBy(*by, SLICE_COL, "_run")
        .agg(
            F.min("a_rank").alias("a_rank"),
            F.min("b_rank").alias("b_rank"),
            F.sum("copies").alias("weight"),
        )
        .drop(SLICE_COL, "_run")
    )


def _assign_chunks(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign whole blocks to a ``batch``, and split oversized batches into chunks numbered by ``leg``."""
    chunk_size = _SLICES_PER_CHUNK * get_min_slice_rows(runs.sparkSession)
    is_block_start = F.coalesce("_reach", F.lit(1)) == F.col("a_rank")
    end_rank = F.col("b_rank") + F.col("weight")
    indexed_runs = (
        OrderedGroups.of(runs, by, ["a_rank"])
        .running(
            _index=running_count("weight").before(),
            _reach=running_max(end_rank).before(),
        )
        .running(_block_index=running_max(F.when(is_block_start, F.col("_index"))))
    )
    batch_index = floor_div(F.col("_block_index"), chunk_size // 2)
    chunk_index = floor_div(
        F.col("_index") - batch_index * (chunk_size // 2), chunk_size
    )
    return indexed_runs.rows.select(
        *runs.columns, batch_index.alias("batch"), chunk_index.alias("leg")
    )


def _find_subsequences_by_chunk(
    runs: DataFrame, batch_keys: Sequence[str]
) -> DataFrame:
    """Find the best subsequences iteratively, processing the n-th chunk of every batch in the n-th iteration."""
    subsequences = _extend_subsequences(
        runs.filter(F.col("leg") == 0).withColumn("carried", F.lit(0)), batch_keys
    )
    chunks = materialize(
        runs.filter(F.col("leg") > 0)
        .groupBy(*batch_keys, "leg")
        .agg(F.min("b_rank").alias("_floor"))
    )
    for chunk_index in range(1, (chunks.agg(F.max("leg")).first()[0] or 0) + 1):
        # Among subsequences that end below every remaining run, only the longest needs to be kept.
        min_remaining_ranks = (
            chunks.filter(F.col("leg") >= chunk_index)
            .groupBy(*batch_keys)
            .agg(F.min("_floor").alias("_floor"))
        )
        subsequences = materialize(
            join_null_safe(subsequences, min_remaining_ranks, batch_keys, "left")
            .groupBy(
                *batch_keys,
                F.when(F.col("b_rank") > F.col("_floor"), F.col("b_rank"))
                .otherwise(0)
                .alias("b_rank")
            )
            .agg(F.max("kept").alias("kept"))
        )
        combined = runs.filter(F.col("leg") == chunk_index).unionByName(
            subsequences, allowMissingColumns=True
        )
        seeded = OrderedGroups.of(combined, batch_keys, ["b_rank"]).running(
            carried=running_max(F.coalesce("kept", F.lit(0)))
        )
        subsequences = subsequences.unionByName(
            _extend_subsequences(seeded.rows.filter(F.col("kept").isNull()), batch_keys)
        )
    return subsequences


def _extend_subsequences(runs: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Return the best subsequences through one chunk, each with its ending ``b_rank`` and its length as ``kept``."""
    keys = list(batch_keys)
    schema = runs.select(
        *keys, "b_rank", F.col("weight").alias("kept")
    ).schema.toNullable()
    grouped_runs = runs.select(*keys, "a_rank", "b_rank", "weight", "carried").groupBy(
        *keys
    )
    return grouped_runs.applyInArrow(
        lambda chunk: _find_max_weight_subsequences(chunk, keys), schema
    )


@runs_on_executors
def _find_max_weight_subsequences(leg: pa.Table, keys: list[str]) -> pa.Table:
    """Run weighted patience sorting on one chunk.

    ``end_ranks`` and ``total_weights`` are both increasing: a subsequence that ends at a higher rank is only
    kept if it has a greater weight.
    """
    end_ranks, total_weights = [0], [0]
    sorted_runs = leg.sort_by("a_rank").select(["b_rank", "weight", "carried"])
    for rank, weight, carried_weight in zip(
        *(column.to_numpy().tolist() for column in sorted_runs.columns)
    ):
        position = bisect_left(end_ranks, rank)
        total = max(total_weights[position - 1], carried_weight) + weight
        dominated = slice(position, bisect_right(total_weights, total, position))
        end_ranks[dominated], total_weights[dominated] = [rank], [total]
    key_columns = {name: pa.repeat(leg[name][0], len(end_ranks)) for name in keys}
    return pa.table({**key_columns, "b_rank": end_ranks, "kept": total_weights})
