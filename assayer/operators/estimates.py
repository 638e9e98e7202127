"""Low-cost approximations for screening tables that are too large to check exactly on every run."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.plans.lineage import materialize
from assayer.plans.skew import join_null_safe
from assayer.plans.windows import OrderedGroups, RunningAggregate

# 2^17 registers give a standard error of 0.3%, so a 2% deviation is about seven standard errors.
_SKETCH_BITS = 17

# A KLL sketch of size k has a rank error below 3 / k with 99% confidence.
_SKETCH_ITEMS_PER_ERROR = 4

# Expected number of sampled rows for a group exactly at ``min_share``. The candidate threshold is half of this,
# so the probability of missing such a group is below e^-50.
_EXPECTED_SAMPLE_HITS = 400
_SAMPLE_SEED = 1


def estimate_daily_distinct_counts(
    df: DataFrame, day: str, values: Mapping[str, Column]
) -> DataFrame:
    """Return each day's ``row_count``, plus ``day_<name>`` and ``total_<name>`` for each integer or string value.

    These are the approximate daily and cumulative distinct counts. The table is scanned once to build
    a HyperLogLog sketch per day; the cumulative counts come from running unions of those sketches.
    """
    sketches = df.groupBy(day).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(f"day_{name}")
            for name, value in values.items()
        ),
    )
    running_unions = {
        f"total_{name}": _running_hll_union(f"day_{name}") for name in values
    }
    cumulative_sketches = (
        OrderedGroups.by_year(materialize(sketches), day).running(**running_unions).rows
    )
    sketch_cols = [f"{scope}_{name}" for scope in ("day", "total") for name in values]
    return cumulative_sketches.select(
        day,
        "row_count",
        *(F.hll_sketch_estimate(name).alias(name) for name in sketch_cols),
    )


def _running_hll_union(sketch_col: str) -> RunningAggregate:
    return RunningAggregate(
        F.hll_union_agg(sketch_col),
        # An empty union would have Spark's default sketch size and could not be merged with our sketches.
        carry=lambda totals, preceding: F.when(
            F.count(totals).over(preceding) > 0, F.hll_union_agg(totals).over(preceding)
        ),
        combine=lambda *sketches: reduce(
            lambda left, right: F.coalesce(F.hll_union(left, right), right), sketches
        ),
    )


def estimate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the named quantiles of an integer column per group, to within ``rank_error``.

    Also returns the exact ``row_count`` and maximum (``greatest``). The sketch stores 64-bit integers, so every
    estimate is a value that occurs in the data.
    """
    sketch = F.kll_sketch_agg_bigint(
        value, math.ceil(_SKETCH_ITEMS_PER_ERROR / rank_error)
    ).alias("_sketch")
    summary = df.groupBy(*by).agg(
        F.count(value).alias("row_count"), sketch, F.max(value).alias("greatest")
    )
    estimates = (
        F.when(
            F.col("row_count") > 0,
            F.kll_sketch_get_quantile_bigint("_sketch", F.lit(probability)),
        ).alias(name)
        for name, probability in quantiles.items()
    )
    return summary.select(*by, "row_count", *estimates, "greatest")


def find_heavy_hitters(df: DataFrame, by: Sequence[str], min_share: float) -> DataFrame:
    """Return the groups with more than ``min_share`` of all rows, with their ``row_count`` and the ``total_rows``.

    Candidates are selected from a fixed-size sample and only those are counted exactly, which avoids shuffling
    the long tail of small groups.
    """
    total_rows = df.count()
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / (min_share * max(total_rows, 1)))
    sample_counts = df.select(*by).sample(fraction, _SAMPLE_SEED).groupBy(*by).count()
    # Each candidate makes up at least min_share / 2 of the sample, so there are at most about 2 / min_share of them.
    candidates = sample_counts.filter(
        F.col("count") >= min_share * total_rows * fraction / 2
    ).drop("count")
    return (
        join_null_safe(df.select(*by), F.broadcast(candidates), by, "semi")
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(F.col("row_count") > min_share * total_rows)
    )
