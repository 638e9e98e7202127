"""Subscription-level stacking results, computed from aggregates instead of sorted rows.

Purchases are bucketed into time slots one billing period long. The first purchase in a slot keeps the
subscription active past the end of the slot, so every other purchase in it is an extension. Stacking
therefore needs only each slot's earliest timestamp and row count. Both are pre-aggregated before the
shuffle, and a group has at most about one slot per month, regardless of how many purchases it has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.times import (
    MS_PER_DAY,
    US_PER_DAY,
    floor_div,
    as_utc_timestamp,
    date_from_epoch_day,
)
from assayer.operators.stacking import PERIOD_DAYS, Stacking


def aggregate_slots(
    df: DataFrame,
    by: Sequence[str],
    start: str = "created_at",
    period_days: int = PERIOD_DAYS,
    zero_ms: int = 0,
) -> DataFrame:
    """Aggregate purchases to one row per group and ``slot``, with ``first_at``, ``last_at`` and ``purchase_count``.

    Slot 0 starts at ``zero_ms``.
    """
    start_ts = as_utc_timestamp(df, start)
    slot = floor_div(F.unix_millis(start_ts) - zero_ms, period_days * MS_PER_DAY)
    return (
        df.filter(F.col(start).isNotNull())
        .groupBy(*by, slot.alias("slot"))
        .agg(
            F.min(start_ts).alias("first_at"),
            F.max(start_ts).alias("last_at"),
            F.count("*").alias("purchase_count"),
        )
    )


def stack_slots(
    slots_df: DataFrame, by: Sequence[str], period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Add ``expire_ms``, the expiry after each slot, and ``origin_ms``, which increases by the length of each lapse."""
    add_periods = Stacking(period_days).shifted
    running_window = (
        Window.partitionBy(*by)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_purchases = F.col("_bought")
    origin = add_periods(
        F.unix_millis("first_at"), F.col("purchase_count") - cumulative_purchases
    )
    return (
        slots_df.withColumn("_bought", F.sum("purchase_count").over(running_window))
        .withColumn("origin_ms", F.max(origin).over(running_window))
        .withColumn("expire_ms", add_periods(F.col("origin_ms"), cumulative_purchases))
        .drop("_bought")
    )


def current_expiries(
    slots_df: DataFrame, by: Sequence[str], period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return one row per group with ``first_at``, ``last_at``, ``purchase_count`` and the latest ``expire_ms``."""
    return (
        stack_slots(slots_df, by, period_days)
        .groupBy(*by)
        .agg(*_purchase_aggregates(), _last_expiry())
    )


def find_subscription_periods(
    df: DataFrame,
    by: Sequence[str],
    start: str = "created_at",
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Return one row per continuous subscription period. A purchase made exactly at expiry continues the period.

    The output has ``spell_no`` (1-based), ``started_at``, ``purchase_count``, ``expire_ms`` and ``lapse_ms``,
    the gap since the previous subscription period expired.
    """
    period_window = Window.partitionBy(*by).orderBy("origin_ms")
    return (
        stack_slots(aggregate_slots(df, by, start, period_days), by, period_days)
        .groupBy(*by, "origin_ms")
        .agg(*_purchase_aggregates(), _last_expiry())
        .select(
            *by,
            F.row_number().over(period_window).cast("bigint").alias("spell_no"),
            F.col("first_at").alias("started_at"),
            "purchase_count",
            "expire_ms",
            (F.col("origin_ms") - F.lag("origin_ms").over(period_window)).alias(
                "lapse_ms"
            ),
        )
    )


def count_active_subscriptions(
    periods_df: DataFrame, by: Sequence[str], until: Column
) -> DataFrame:
    """Count active subscriptions (``live_spells``) at each UTC midnight (``active_day``) up to ``until``.

    Days with a zero count are omitted. Each subscription period becomes a +1 delta on its first day and a -1 delta
    after its last, so the cost of counting it does not depend on its length.
    """
    first_day = -floor_div(-F.unix_micros("started_at"), US_PER_DAY)
    last_day = floor_div(F.least("expire_ms", "_until_ms"), MS_PER_DAY)
    deltas_df = (
        periods_df.withColumn("_until_ms", F.unix_millis(until))
        .select(
            *by,
            F.stack(F.lit(2), first_day, F.lit(1), last_day + 1, F.lit(-1)).alias(
                "_day", "_change"
            ),
        )
        .groupBy(*by, "_day")
        .agg(F.sum("_change").alias("_change"))
    )
    day_window = Window.partitionBy(*by).orderBy("_day")
    return (
        deltas_df.withColumns(
            {
                "live_spells": F.sum("_change").over(day_window),
                "_next_change": F.lead("_day").over(day_window),
            }
        )
        .filter(F.col("live_spells") > 0)
        .withColumn("_day", F.explode(F.sequence("_day", F.col("_next_change") - 1)))
        .select(
            *by, date_from_epoch_day(F.col("_day")).alias("active_day"), "live_spells"
        )
    )


def _last_expiry() -> Column:
    return F.max_by("expire_ms", "slot").alias("expire_ms")


def _purchase_aggregates() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("purchase_count").alias("purchase_count"),
    ]
