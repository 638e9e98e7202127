"""Per-group data quality scorecard that combines all checks on the purchase data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import all_not_null
from assayer.operators.ranking import (
    distinct_count_difference,
    has_rank_mismatch,
    rank_by_both_orders,
    count_input_rows,
)
from assayer.plans.skew import join_null_safe
from assayer.sources.schemas import PURCHASE_COLUMNS

_PAIR_METRICS = ("parity_gap", "repeated_ids", "conflicting_ids", "misplaced_rows")


def check_scorecard(purchases_df: DataFrame, by: str) -> DataFrame:
    """Return ``row_count``, five quality metrics (all 0 for clean data) and ``isFailed`` for each value of ``by``.

    ``incomplete_rows`` counts rows with a null purchase field. The other metrics use only rows with both an ID and a
    timestamp: ``parity_gap`` is distinct IDs minus distinct timestamps, ``repeated_ids`` counts duplicated IDs,
    ``conflicting_ids`` counts IDs with multiple timestamps, and ``misplaced_rows`` counts rows whose rank by ID
    differs from their rank by timestamp.
    """
    row_counts_df = purchases_df.groupBy(by).agg(
        F.count("*").alias("row_count"),
        F.count_if(~all_not_null(*PURCHASE_COLUMNS)).alias("incomplete_rows"),
    )
    non_null_df = purchases_df.filter(all_not_null("transaction_id", "created_at"))
    has_conflicting_timestamp = F.col("new_pair") & ~F.col("new_a")
    # Unique IDs collapse into one group per task, so only duplicated IDs are shuffled again.
    duplicate_id = F.when(~F.col("new_a") | (F.col("copies") > 1), F.col("a_value"))
    metrics_df = (
        rank_by_both_orders(non_null_df, "transaction_id", "created_at", [by])
        .rows.groupBy(by, duplicate_id.alias("_repeated_id"))
        .agg(
            distinct_count_difference().alias("_gap"),
            F.bool_or(has_conflicting_timestamp).alias("_conflicts"),
            count_input_rows(has_rank_mismatch()).alias("_misplaced"),
        )
        .groupBy(by)
        .agg(
            F.sum("_gap").alias("parity_gap"),
            F.count("_repeated_id").alias("repeated_ids"),
            F.count_if("_conflicts").alias("conflicting_ids"),
            F.sum("_misplaced").alias("misplaced_rows"),
        )
    )
    scorecard_df = join_null_safe(row_counts_df, metrics_df, [by], "left").fillna(
        0, list(_PAIR_METRICS)
    )
    return scorecard_df.withColumn(
        "isFailed", F.greatest("incomplete_rows", *map(F.abs, _PAIR_METRICS)) > 0
    )
