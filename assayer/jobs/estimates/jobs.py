"""Jobs that use approximation or machine learning where an exact answer is too expensive or does not exist."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.predicates import all_not_null
from assayer.functions.times import to_utc_date
from assayer.models.faulty_loads import score_newer_loads
from assayer.models.hourly_volume import check_learned_volume
from assayer.models.lapse_risk import score_lapse_risk
from assayer.operators.cleaning import filter_complete_purchases
from assayer.operators.estimates import (
    estimate_daily_distinct_counts,
    find_heavy_hitters,
    estimate_quantiles,
)
from assayer.sources.schemas import SUBSCRIPTION_KEY
from assayer.sources.tables import read_table

LAPSE_CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)


def approx_distinct_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct ids and timestamps by arrival date, within 2%, to detect drift."""
    purchases = read_table(spark, data_dir, "purchase_summary").withColumn(
        "received_day", to_utc_date("received_at")
    )
    value_cols = {"ids": F.col("transaction_id"), "times": F.unix_micros("created_at")}
    return estimate_daily_distinct_counts(purchases, "received_day", value_cols)


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase arrival lag percentiles per product, to tune the allowed lateness of the hourly checks."""
    purchases = read_table(spark, data_dir, "purchase_summary").filter(
        all_not_null("created_at")
    )
    lag_us = F.unix_micros("received_at") - F.unix_micros("created_at")
    lag_quantiles = estimate_quantiles(
        purchases,
        ["product_id"],
        lag_us,
        {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99},
    )
    return lag_quantiles.withColumnRenamed("greatest", "max_lag_us")


def approx_heavy_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the subscriptions with over 0.1% of all purchases, which are too large to collect safely into one array."""
    heavy_hitters = find_heavy_hitters(
        read_table(spark, data_dir, "purchase_summary"),
        SUBSCRIPTION_KEY,
        min_share=0.001,
    )
    return heavy_hitters.withColumnRenamed("row_count", "estimated_rows")


def learned_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the last eight weeks of hourly payment volume against a model trained on the earlier hours."""
    return check_learned_volume(
        read_table(spark, data_dir, "payment_transaction"), "created_at"
    )


def learned_faulty_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fault classifier on the labels of the oldest 70% of loads and score the rest."""
    return score_newer_loads(
        read_table(spark, data_dir, "load_log"),
        read_table(spark, data_dir, "purchase_summary"),
    )


def learned_lapse_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAPSE_CUTOFF
) -> DataFrame:
    """Predict which subscriptions due in the 30 days after a cutoff will lapse, using only earlier purchases."""
    return score_lapse_risk(
        filter_complete_purchases(
            read_table(spark, data_dir, "purchase_summary")
        ).distinct(),
        cutoff,
    )
