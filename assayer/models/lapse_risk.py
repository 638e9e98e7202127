"""Predict the lapse (churn) risk of subscriptions that are about to expire."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.predicates import is_true
from assayer.functions.times import MS_PER_DAY, floor_div
from assayer.models.scoring import fit_logistic_regression
from assayer.operators.spells import aggregate_slots, stack_slots
from assayer.operators.stacking import PERIOD_DAYS
from assayer.plans.lineage import materialize
from assayer.sources.schemas import SUBSCRIPTION_KEY

_PERIOD_MS = PERIOD_DAYS * MS_PER_DAY


def score_lapse_risk(purchases: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``expire_ms``, ``lapsed`` and ``lapse_risk`` for subscriptions expiring within one period after ``cutoff``.

    The model is trained on snapshots at all earlier cutoffs, one period apart. Their labels were all known before
    ``cutoff``, so no data leaks from the prediction period.
    """
    snapshots = materialize(
        _build_due_subscription_snapshots(purchases, round(cutoff.timestamp() * 1_000))
    )
    probability = fit_logistic_regression(
        snapshots.filter(F.col("due_slot") < 0), _build_features(), "lapsed"
    )
    return snapshots.filter(F.col("due_slot") == 0).select(
        *SUBSCRIPTION_KEY, "expire_ms", "lapsed", probability.alias("lapse_risk")
    )


def _build_due_subscription_snapshots(
    purchases: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Return a point-in-time snapshot of each subscription at the start of every slot in which it was due to expire."""
    slots = stack_slots(
        aggregate_slots(purchases, SUBSCRIPTION_KEY, zero_ms=cutoff_ms),
        SUBSCRIPTION_KEY,
    )
    window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("slot")
    expiry = F.col("expire_ms")
    origin = F.col("origin_ms")
    due_slot = floor_div(expiry - cutoff_ms, _PERIOD_MS)
    snapshot_ms = due_slot * _PERIOD_MS + cutoff_ms
    return (
        slots.withColumn("restarted", is_true(origin > F.lag(origin).over(window)))
        .select(
            *SUBSCRIPTION_KEY,
            expiry,
            "restarted",
            due_slot.alias("due_slot"),
            is_true(F.lead("slot").over(window) < due_slot).alias("_extended_earlier"),
            (~is_true(F.unix_millis(F.lead("first_at").over(window)) <= expiry)).alias(
                "lapsed"
            ),
            F.sum("purchase_count").over(window).alias("purchases"),
            F.count_if("restarted").over(window).alias("lapses"),
            ((expiry - snapshot_ms) / MS_PER_DAY).alias("days_left"),
            ((snapshot_ms - F.unix_millis("last_at")) / MS_PER_DAY).alias("days_quiet"),
            ((origin - F.min(origin).over(window)) / MS_PER_DAY).alias("days_lapsed"),
        )
        .filter(~F.col("_extended_earlier") & (F.col("due_slot") <= 0))
        .drop("_extended_earlier")
    )


def _build_features() -> list[Column]:
    purchases, lapses, days_inactive, days_left = map(
        F.col, ("purchases", "lapses", "days_quiet", "days_left")
    )
    carryover_days = F.greatest(days_inactive + days_left - PERIOD_DAYS, F.lit(0))
    return [
        F.log(purchases),
        *(purchases > count for count in (1, 2)),
        lapses > 0,
        lapses / purchases,
        F.col("restarted"),
        F.log1p("days_lapsed"),
        F.log1p(days_left),
        F.log1p(carryover_days),
        *(carryover_days > days for days in (1, 7, PERIOD_DAYS)),
        *(days_inactive > days for days in (21, 26, PERIOD_DAYS, 35, 2 * PERIOD_DAYS)),
    ]
