"""Skew-resistant joins and row expansion for data in which one key holds a large share of the rows."""

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from assayer.functions.predicates import any_of
from assayer.plans.sizing import get_min_slice_rows, get_shuffle_task_count
from assayer.plans.skew import SPLIT_POINTS_COL, find_hot_groups

# Range pruning aggregates keys into equal-width buckets, collects them, and merges them into a bounded set of ranges.
_RANGE_BUCKETS = 4096
_MAX_RANGES = 32

MAX_BROADCAST_ROWS = 500_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` table with few rows per key.

    Each hot key is salted across many tasks, and its lookup rows are replicated for every salt value.
    ``how`` is inner, left, semi or anti. ``like`` is a DataFrame with roughly the same key distribution as
    ``rows`` that is cheaper to sample.
    """
    hot_groups = find_hot_groups(rows if like is None else like, on, on)
    if hot_groups is None:
        return rows.join(lookup, list(on), how)
    num_salts = F.coalesce(F.array_size(SPLIT_POINTS_COL), F.lit(1))
    # The partition ID spreads exact duplicates and, unlike a random number, is stable across task retries.
    salt = (
        F.pmod(F.hash(*rows.columns), num_salts) + F.spark_partition_id()
    ) % num_salts
    salted = hot_groups.attach(rows).withColumn("_salt", salt)
    replicated = hot_groups.attach(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop(SPLIT_POINTS_COL)
        .join(replicated.drop(SPLIT_POINTS_COL), [*on, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Broadcast join a narrow ``lookup`` table if it is small enough, otherwise fall back to ``salted_join``.

    Triggers a count of ``lookup`` unless ``lookup_rows`` provides an upper bound.
    """
    if fits_broadcast(lookup.count() if lookup_rows is None else lookup_rows):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def filter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi join a stored table to distinct ``keys``, pruning the scan if the first join key is an integer column."""
    if isinstance(df.schema[on[0]].dataType, IntegralType):
        df = prune_by_value_ranges(df, keys, on[0])
    return broadcast_or_salted_join(df, keys, on, "semi")


def prune_by_value_ranges(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter a large stored table to a few ranges that cover the values of the integer ``column`` in ``keys``.

    The ranges are split at the widest gaps and pushed down to the scan, so the files and pages between them are
    skipped. One old ID in a batch of new ones costs one extra page rather than a scan of everything in between.
    """
    min_value, max_value = keys.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return df.limit(0)
    bucket = F.floor(
        (F.col(column).cast("double") - min_value)
        / ((max_value - min_value + 1) / _RANGE_BUCKETS)
    )
    buckets = (
        keys.dropna(subset=column).groupBy(bucket).agg(F.min(column), F.max(column))
    )
    gaps = [
        (left[1], right[0])
        for left, right in pairwise(sorted(row[1:] for row in buckets.collect()))
    ]
    widest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [
        min_value,
        *(bound for gap in widest_gaps if gap[1] - gap[0] > 1 for bound in gap),
        max_value,
    ]
    return df.filter(any_of(*map(F.col(column).between, bounds[::2], bounds[1::2])))


def nullify_with_bloom_filter(
    rows: DataFrame, keys: DataFrame, column: str, key_count: int
) -> DataFrame:
    """Keep ``column`` where its value occurs in ``keys`` and set it to null in most other rows, without a shuffle.

    The keys are broadcast as a Bloom filter in which each value sets three bits of one 64-bit word. The filter size is
    capped, so the false positive rate grows once there are more than a few million keys.
    """
    key_hash = F.xxhash64(column)
    one = F.lit(1).cast("bigint")
    word_index = F.shiftrightunsigned(key_hash, 18) % max(
        1, min(key_count, MAX_BROADCAST_ROWS)
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    value_or_null = F.when(F.col("_bits").bitwiseAND(mask) == mask, F.col(column))
    return (
        rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(column, value_or_null)
        .drop(*bloom_filter.columns)
    )


def repeat_rows(df: DataFrame, count_col: str, index: str | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks. Counts must be at least 1.

    ``index`` optionally names an output column for the zero-based index of each copy.
    """
    chunk_size = F.lit(get_min_slice_rows(df.sparkSession))
    count, offset = F.col(count_col), F.col("_offset")
    chunks = df.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), count - 1, chunk_size))
    )
    return (
        chunks.repartition(get_shuffle_task_count(df.sparkSession), *chunks.columns)
        .withColumn(
            index or "_copy",
            F.explode(F.sequence(offset, F.least(count, offset + chunk_size) - 1)),
        )
        .drop(count_col, "_offset", "_copy")
    )
