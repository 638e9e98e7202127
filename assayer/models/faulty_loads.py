"""Classify loads as faulty from their data quality metrics, using labelled loads as training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import all_not_null
from assayer.functions.times import US_PER_HOUR
from assayer.models.scoring import fit_logistic_regression
from assayer.plans.lineage import materialize
from assayer.plans.windows import OrderedGroups, running_count, running_max
from assayer.sources.schemas import PURCHASE_COLUMNS

_FAULT_INDICATORS = (
    "incomplete_rows",
    "repeated_ids",
    "shared_times",
    "steps_back",
    "early_rows",
    "late_rows",
)


def compute_load_fault_indicators(purchases: DataFrame) -> DataFrame:
    """Return each load's ``row_count`` and the number of rows matching each fault indicator."""
    txn_id = F.col("transaction_id")
    created_at = F.col("created_at")
    ingest_lag_us = F.unix_micros("received_at") - F.unix_micros(created_at)
    ordered_by_id = OrderedGroups.of(
        purchases, ["load_id"], ["transaction_id", "created_at"]
    ).running(
        _previous_id=running_max(txn_id).before(),
        _latest_time=running_max(F.when(txn_id.isNotNull(), created_at)).before(),
    )
    return ordered_by_id.rows.groupBy("load_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(~all_not_null(*PURCHASE_COLUMNS)).alias("incomplete_rows"),
        F.count_if(txn_id == F.col("_previous_id")).alias("repeated_ids"),
        (F.count(created_at) - F.count_distinct(created_at)).alias("shared_times"),
        F.count_if(created_at < F.col("_latest_time")).alias("steps_back"),
        F.count_if(ingest_lag_us < 0).alias("early_rows"),
        F.count_if(ingest_lag_us > US_PER_HOUR).alias("late_rows"),
    )


def score_newer_loads(
    load_log: DataFrame, purchases: DataFrame, training_percent: int = 70
) -> DataFrame:
    """Train on the ``marked_faulty`` labels of the oldest loads and return a ``fault_score`` for the remaining loads."""
    train_size = load_log.count() * training_percent // 100
    numbered = (
        OrderedGroups.of(load_log, [], ["load_id"])
        .running(_number=running_count(F.lit(1)))
        .rows
    )
    loads = materialize(
        numbered.select(
            "load_id",
            "declared_rows",
            "marked_faulty",
            (F.col("_number") <= train_size).alias("_old"),
        )
        .join(compute_load_fault_indicators(purchases), "load_id", "left")
        .fillna(0, ["row_count", *_FAULT_INDICATORS])
    )

    row_count = F.col("row_count")
    count_diff = row_count - F.col("declared_rows")
    counts = [
        *map(F.col, _FAULT_INDICATORS),
        F.greatest(count_diff, F.lit(0)),
        F.greatest(-count_diff, F.lit(0)),
    ]
    # One or two anomalous rows are noise for some indicators and a fault for others, so use several thresholds.
    features = [
        row_count == 0,
        *(
            flag
            for count in counts
            for flag in (count > 0, count > 2, count > row_count / 4)
        ),
    ]
    probability = fit_logistic_regression(
        loads.filter(F.col("_old") & all_not_null("marked_faulty")),
        features,
        "marked_faulty",
        0.03,
    )
    return loads.filter(~F.col("_old")).select(
        "load_id", row_count, "marked_faulty", probability.alias("fault_score")
    )
