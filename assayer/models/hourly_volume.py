"""Forecast hourly row counts to detect low-volume hours as well as empty ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.times import floor_div, to_epoch_hour
from assayer.operators.health import fill_missing_hours, count_rows_by_hour
from assayer.plans.lineage import materialize

EIGHT_WEEKS_IN_HOURS = 8 * 7 * 24
# Blend the recent mean with the long-term mean so that a long outage does not become the baseline.
_RECENT_WEIGHT = 0.9


def check_learned_volume(
    df: DataFrame,
    time: str,
    checked_hours: int = EIGHT_WEEKS_IN_HOURS,
    false_alarm_rate: float = 0.02,
) -> DataFrame:
    """Check the last ``checked_hours`` against a forecast, returning ``expected_rows``, ``min_rows`` and ``isFailed``.

    The forecast is trained on the preceding hours: a baseline level times hour-of-day and weekday seasonal factors.
    The threshold scales the forecast by the ``false_alarm_rate`` quantile (capped at 1) of the actual-to-forecast ratio
    over non-empty training hours at that time of day. Without training data, both are 0 and no hour fails.
    """
    hour = to_epoch_hour("hour_start")
    count = F.col("row_count")
    expected = F.col("expected_rows")
    hourly_counts = materialize(
        fill_missing_hours(count_rows_by_hour(df, time))
    ).withColumns(
        {
            "_hour_of_day": F.pmod(hour, F.lit(24)),
            "_weekday": F.pmod(floor_div(hour, 24), F.lit(7)),
        }
    )
    last_training_hour = (
        hourly_counts.agg(F.max(hour)).first()[0] or 0
    ) - checked_hours
    is_training = hour <= last_training_hour
    recent_mean = F.avg(F.when(hour > last_training_hour - checked_hours, count))
    blended_mean = _RECENT_WEIGHT * recent_mean + (1 - _RECENT_WEIGHT) * F.avg(count)
    mean, level = (
        hourly_counts.filter(is_training).agg(F.avg(count), blended_mean).first()
    )

    # The lookup tables below are small enough to broadcast: one row per hour of the day or per weekday.
    forecast = hourly_counts.withColumn("expected_rows", F.lit(level or 0.0))
    for season_col in ("_hour_of_day", "_weekday"):
        factors = (
            hourly_counts.filter(is_training)
            .groupBy(season_col)
            .agg((F.avg(count) / (mean or 1.0)).alias("_factor"))
        )
        with_factors = forecast.join(F.broadcast(factors), season_col, "left")
        forecast = with_factors.withColumn(
            "expected_rows", expected * F.coalesce("_factor", F.lit(1.0))
        ).drop("_factor")

    min_ratios = (
        forecast.filter(is_training & (count > 0))
        .groupBy("_hour_of_day")
        .agg(
            F.least(F.percentile(count / expected, false_alarm_rate), F.lit(1.0)).alias(
                "_share"
            )
        )
    )
    threshold = expected * F.coalesce("_share", F.lit(0.0))
    eval_df = forecast.filter(~is_training).join(
        F.broadcast(min_ratios), "_hour_of_day", "left"
    )
    return eval_df.select(
        "hour_start",
        count,
        expected,
        threshold.alias("min_rows"),
        (count < threshold).alias("isFailed"),
    )
