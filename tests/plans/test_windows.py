import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from assayer.plans.skew import MAX_SLICES, find_hot_groups
from assayer.plans.windows import (
    SLICE_COL,
    OrderedGroups,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from assayer.sources.tables import read_table
from tests.support import assert_rows_equal, frame, session_settings, collect_tuples


def get_max_slice_size(groups: OrderedGroups) -> int:
    return (
        groups.sliced.groupBy(*groups.by, SLICE_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("leading_values", [2, 500])
def test_running_aggregates_match_plain_window(spark, tiny_slices, by, leading_values):
    rng = random.Random(leading_values)
    lead_choices = [None, *range(leading_values)]
    rows = [
        tuple(
            map(
                rng.choice,
                ([None, "hot", str(n)], lead_choices, [n], [None, n % 17 - 8]),
            )
        )
        for n in range(400)
    ]
    df = frame(spark, rows, "key string, lead bigint, n bigint, value bigint")

    marker_col = F.when(F.col("value") == 8, F.col("seen"))
    groups = OrderedGroups.of(df, by, ["lead", "n"])
    actual = groups.running(
        total=running_sum("value"),
        seen=running_count("n"),
        low=running_min("value").before(),
    ).running(peak=running_max("total"), last_mark=running_max(marker_col))

    window = Window.partitionBy(*by).orderBy("lead", "n")
    expected_df = df.select(
        "*",
        F.coalesce(F.sum("value").over(window), F.lit(0)).alias("total"),
        F.count("n").over(window).alias("seen"),
        F.min("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    ).select("*", F.max("total").over(window), F.max(marker_col).over(window))
    assert groups.hot_rows is not None
    assert_rows_equal(actual.rows, collect_tuples(expected_df))


@pytest.mark.parametrize(
    ("time", "number"),
    [("id", "id"), ("NULL", "id"), ("1", "1"), ("if(id % 2 = 0, 1, id)", "1")],
    ids=["distinct times", "no times", "exact copies", "half copies"],
)
def test_hot_key_is_split_into_small_slices(spark, tiny_slices, time, number):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"bigint({time}) AS t", f"{number} AS n"
    )
    groups = OrderedGroups.of(df, ["key"], ["t", "n"])
    assert get_max_slice_size(groups) < 1_500
    positions_df = groups.running(position=running_count("n")).rows.filter("key = -1")
    assert collect_tuples(
        positions_df.agg(F.count_distinct("position"), F.max("position"))
    ) == [(30_000, 30_000)]


def test_slice_count_is_bounded_with_many_shuffle_partitions(spark, tiny_slices):
    df = spark.range(2_000_000).selectExpr("id % 2 AS key", "id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        hot_groups = find_hot_groups(df, ["key"], ["id"])
        groups = OrderedGroups.of(df, ["key"], ["id"])
    assert MAX_SLICES * 0.45 < hot_groups.most_cuts < MAX_SLICES * 0.55
    numbered_df = groups.running(before=running_count("id").before()).rows
    assert numbered_df.filter("before * 2 + key <> id").count() == 0


def test_small_groups_are_not_sliced(spark, data_root):
    purchases_df = read_table(spark, data_root / "sf0.1", "purchase_summary")
    assert OrderedGroups.of(purchases_df, ["user_id"], ["created_at"]).hot_rows is None


def test_hot_key_in_small_file_is_sliced(spark, tmp_path):
    spark.range(1_000_000, numPartitions=1).selectExpr(
        "7 AS key", "id div 5000 AS t"
    ).write.parquet(f"{tmp_path}/t")
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 50_000
    assert (
        get_max_slice_size(
            OrderedGroups.of(spark.read.parquet(f"{tmp_path}/t"), ["key"], ["t"])
        )
        < 150_000
    )


def test_global_window_is_sliced_regardless_of_size(spark, data_root):
    purchases_df = read_table(spark, data_root / "sf0.01", "purchase_summary")
    assert (
        get_max_slice_size(OrderedGroups.of(purchases_df, [], ["created_at"]))
        < purchases_df.count() / 3
    )
