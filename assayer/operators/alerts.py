"""Actionable transaction-level alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import all_not_null
from assayer.functions.times import US_PER_HOUR, floor_div
from assayer.plans.joins import salted_join
from assayer.plans.windows import OrderedGroups, running_min


def get_first_deliveries(purchases: DataFrame) -> DataFrame:
    """Return the earliest ``load_id`` for each distinct, non-null (``transaction_id``, ``created_at``) pair."""
    valid_df = purchases.filter(all_not_null("transaction_id", "created_at"))
    return valid_df.groupBy("transaction_id", "created_at").agg(
        F.min("load_id").alias("load_id")
    )


def time_conflicts(purchases: DataFrame) -> DataFrame:
    """Return each conflicting ``created_at`` of a transaction and its first load, with the original time and load."""
    valid_df = purchases.filter(all_not_null("transaction_id", "created_at"))
    versions = get_first_deliveries(purchases)
    order_by = ("load_id", "created_at")
    return (
        OrderedGroups.of(versions, ["transaction_id"], order_by, totals_from=valid_df)
        .running(_original=running_min(F.struct(*order_by)).before())
        .rows.filter(F.col("_original").isNotNull())
        .select(
            *versions.columns,
            F.col("_original.created_at").alias("original_created_at"),
            F.col("_original.load_id").alias("original_load_id"),
        )
    )


def find_nearest_receipts(
    payments: DataFrame, receipts: DataFrame, within_hours: int = 1
) -> DataFrame:
    """Aggregate receipts (``received_at``) by time bucket to match payments (``paid_at``) within +/- ``within_hours``.

    Buckets are as wide as a payment's tolerance window, so each window spans the end of one bucket and the
    start of the next. Only the last receipt of the first bucket and the first receipt of the second are needed,
    which avoids joining a payment to every receipt of its transaction. Each payment also adds a row to its bucket,
    so that a streaming aggregation re-emits the bucket whenever a payment arrives for it.
    """
    tolerance_us = within_hours * US_PER_HOUR
    received_us = F.unix_micros("received_at")
    bucket = floor_div(received_us, 2 * tolerance_us)
    null_bigint = F.lit(None).cast("bigint")
    bucket_rows = F.stack(
        F.lit(2), bucket, received_us, null_bigint, bucket - 1, null_bigint, received_us
    )
    return (
        receipts.select("transaction_id", bucket_rows.alias("_bucket", "_in", "_after"))
        .unionByName(
            payments.select("transaction_id", _payment_bucket(tolerance_us)),
            allowMissingColumns=True,
        )
        .groupBy("transaction_id", "_bucket")
        .agg(F.max("_in").alias("_last_in"), F.min("_after").alias("_first_after"))
    )


def undelivered_payments(
    payments: DataFrame, nearest_receipts: DataFrame, within_hours: int = 1
) -> DataFrame:
    """Return the distinct payments with no match in the output of ``find_nearest_receipts``, each with its ``due_at``."""
    tolerance_us = within_hours * US_PER_HOUR
    paid_us = F.unix_micros("paid_at")
    bucketed_payments = payments.select(
        "transaction_id", "paid_at", _payment_bucket(tolerance_us)
    )
    is_delivered = (F.col("_last_in") >= paid_us - tolerance_us) | (
        F.col("_first_after") <= paid_us + tolerance_us
    )
    return (
        salted_join(
            bucketed_payments, nearest_receipts, ["transaction_id", "_bucket"], "left"
        )
        .filter(~is_delivered.eqNullSafe(True))
        .select(
            "transaction_id",
            "paid_at",
            F.timestamp_micros(paid_us + tolerance_us).alias("due_at"),
        )
        .distinct()
    )


def _payment_bucket(tolerance_us: int) -> Column:
    return floor_div(F.unix_micros("paid_at") - tolerance_us, 2 * tolerance_us).alias(
        "_bucket"
    )
