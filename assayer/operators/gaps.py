"""Detect gaps in a sequence that should be contiguous, and count the upstream records in each gap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.times import hour_start
from assayer.operators.health import count_rows_by_hour
from assayer.plans.lineage import materialize
from assayer.plans.windows import OrderedGroups, running_max

_BITS_PER_WORD = 64
_WORD_SHIFT = 6


def find_id_gaps(df: DataFrame, upstream: DataFrame, column: str) -> DataFrame:
    """Return the integer ranges missing from ``df``, as ``gap_start``, ``gap_end`` and ``upstream_count``.

    ``upstream_count`` is the number of distinct upstream IDs in the gap. IDs are packed into 64-bit bitmaps before
    the shuffle, and only the boundaries of contiguous runs and upstream-only IDs are unpacked, so a mostly
    complete sequence produces very little data.
    """

    def to_bitmasks(source_df: DataFrame, name: str) -> DataFrame:
        id_value = F.col(column).cast("bigint")
        bit_position = F.pmod(id_value, F.lit(_BITS_PER_WORD)).cast("int")
        bitmask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        return source_df.filter(id_value.isNotNull()).select(
            F.shiftright(id_value, _WORD_SHIFT).alias("word"), bitmask.alias(name)
        )

    def is_bit_set(bitmap: Column) -> Column:
        return F.getbit(bitmap, F.col("_place")) == 1

    present_bits = F.col("own")
    run_starts = present_bits.bitwiseAND(F.bitwise_not(F.shiftleft(present_bits, 1)))
    run_ends = present_bits.bitwiseAND(
        F.bitwise_not(F.shiftrightunsigned(present_bits, 1))
    )
    upstream_only = F.col("upstream").bitwiseAND(F.bitwise_not(present_bits))
    points = (
        to_bitmasks(df, "own")
        .unionByName(to_bitmasks(upstream, "upstream"), allowMissingColumns=True)
        .groupBy("word")
        .agg(
            *(
                F.coalesce(F.bit_or(name), F.lit(0)).alias(name)
                for name in ("own", "upstream")
            )
        )
        .withColumn(
            "_place", F.explode(F.sequence(F.lit(0), F.lit(_BITS_PER_WORD - 1)))
        )
        .filter(is_bit_set(run_starts.bitwiseOR(run_ends).bitwiseOR(upstream_only)))
        .select(
            (F.col("word") * _BITS_PER_WORD + F.col("_place")).alias("number"),
            is_bit_set(present_bits).alias("present"),
            is_bit_set(run_starts).alias("may_follow_gap"),
            is_bit_set(upstream_only).cast("bigint").alias("upstream_count"),
        )
    )
    return _find_gaps_between(OrderedGroups.of(materialize(points), [], ["number"]))


def find_outages(df: DataFrame, upstream: DataFrame, time: str) -> DataFrame:
    """Return the ranges of consecutive hours in which ``df`` has no rows.

    Each has ``outage_start``, ``outage_end``, ``empty_hours`` and ``upstream_count``, the number of upstream
    rows in those hours.
    """
    active_hours = count_rows_by_hour(df, time).select(
        "hour", F.lit(True).alias("_own")
    )
    is_present = F.count("_own") > 0
    points = (
        active_hours.unionByName(
            count_rows_by_hour(upstream, time), allowMissingColumns=True
        )
        .groupBy(F.col("hour").alias("number"))
        .agg(
            is_present.alias("present"),
            is_present.alias("may_follow_gap"),
            F.sum("row_count").alias("upstream_count"),
        )
        .withColumn("hour_start", hour_start(F.col("number")))
    )
    return _find_gaps_between(
        OrderedGroups.by_year(materialize(points), "hour_start")
    ).select(
        hour_start(F.col("gap_start")).alias("outage_start"),
        hour_start(F.col("gap_end") + 1).alias("outage_end"),
        (F.col("gap_end") - F.col("gap_start") + 1).alias("empty_hours"),
        "upstream_count",
    )


def _find_gaps_between(points: OrderedGroups) -> DataFrame:
    """Find gaps by grouping points on the previous present number. Each group covers a gap and the point after it."""
    present_number = F.when(F.col("present"), F.col("number"))
    return (
        points.running(_before=running_max(present_number).before())
        .rows.filter(F.col("may_follow_gap") | ~F.col("present"))
        .groupBy((F.col("_before") + 1).alias("gap_start"))
        .agg(
            F.max(present_number).alias("_after"),
            F.coalesce(
                F.sum(F.when(~F.col("present"), F.col("upstream_count"))), F.lit(0)
            ).alias("upstream_count"),
        )
        .filter(F.col("gap_start") < F.col("_after"))
        .select("gap_start", (F.col("_after") - 1).alias("gap_end"), "upstream_count")
    )
