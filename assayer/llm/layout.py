"""Skew-resistant joins and prefix sums that stay parallel when one key has a large share of the rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.key_filter import BloomFilter
from assayer.plans.lineage import materialize
from assayer.plans.sizing import get_shuffle_task_count

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def fits_broadcast(df: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast, given its size per row."""
    [total_bytes] = df.agg(F.sum(F.lit(row_bytes))).first()
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough; otherwise joins with it shuffle."""
    return F.broadcast(df) if fits_broadcast(df, row_bytes) else df


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df``, which may be skewed on ``key``, to a ``lookup_df`` with few rows per key.

    Each key's rows are distributed across tasks by a hash of ``salt_col``. Its lookup rows are replicated only for
    the salt values that occur, so a rare key needs just one copy. ``how`` is inner or left.
    """
    salted_df = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(salt_col), F.lit(get_shuffle_task_count(df.sparkSession))),
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_col: str,
    row_bytes: Column | int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the materialized ``lookup_df`` is small enough, and ``salted_join`` otherwise."""
    if fits_broadcast(lookup_df, row_bytes):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(
        prefilter_by_keys(df, lookup_df, key) if how == "inner" else df,
        lookup_df,
        key,
        salt_col,
        how,
    )


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose integer ``key`` is not in ``lookup_df``, ahead of a shuffle.

    If the keys are too large to broadcast, a Bloom filter is used, so some false positives remain.
    """
    keys_df = materialize(lookup_df.select(key).distinct())
    if fits_broadcast(keys_df, 16):
        return df.join(F.broadcast(keys_df), key, "semi")
    return BloomFilter.of(keys_df, key).split(df, key)[0]


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_bytes: Column | int,
    how: str = "inner",
    shuffle_join: Callable[
        [DataFrame, DataFrame, list[str], str], DataFrame
    ] = lambda left, *args: left.join(*args),
) -> DataFrame:
    """Join a wide ``df`` to a materialized ``lookup_df`` that few rows match. ``how`` is inner, left, semi or anti.

    The lookup is broadcast if it is small enough. Otherwise only rows that pass a Bloom filter of its keys go through
    ``shuffle_join``; left and anti joins recover the remaining rows with a second scan.
    """
    if fits_broadcast(lookup_df, row_bytes):
        return df.join(F.broadcast(lookup_df), key, how)
    candidates_df, unmatched_df = BloomFilter.of(lookup_df, key).split(df, key)
    joined_df = shuffle_join(candidates_df, lookup_df, [key], how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined_df
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each of ``amounts`` with its sum over the preceding rows of the same ``group_cols`` group.

    Rows are ordered by ``bucket``, then by ``order_by``. Tasks sort individual buckets, never a whole group. Only the
    bucket totals are combined in one task, so the caller must keep the number of buckets bounded. ``group_cols`` and
    ``bucket`` must not be null. ``df`` is scanned twice.
    """
    df = df.withColumn("_bucket", bucket)
    bucket_keys = [*group_cols, "_bucket"]
    preceding_buckets = (
        Window.partitionBy(*group_cols)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_over(amount: Column | str, window: Window) -> Column:
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    bucket_offsets_df = (
        df.groupBy(*bucket_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *bucket_keys,
            F.struct(
                *(sum_over(name, preceding_buckets).alias(name) for name in amounts)
            ).alias("_carried")
        )
    )
    prefix_sums = {
        name: F.col("_carried")[name] + sum_over(amount, preceding_rows)
        for name, amount in amounts.items()
    }
    return (
        df.join(bucket_offsets_df, bucket_keys)
        .withColumns(prefix_sums)
        .drop("_bucket", "_carried")
    )
