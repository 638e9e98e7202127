import pytest
from pyspark.sql import functions as F

from assayer.plans.joins import repeat_rows, salted_join
from assayer.plans.lineage import materialize
from assayer.plans.skew import join_null_safe
from tests.support import assert_rows_equal, frame, session_settings, collect_tuples


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, tiny_slices, how):
    keys = [1] * 100 + [2] * 100 + [None] * 100 + list(range(3, 20))
    skewed_df = frame(
        spark, [(key, n % 3) for n, key in enumerate(keys)], "key bigint, n bigint"
    )
    lookup_df = frame(
        spark,
        [(1, "a"), (1, "b"), (4, "c"), (None, "d"), (99, "e")],
        "key bigint, label string",
    )
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, ["key"], how),
        collect_tuples(skewed_df.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_exact_duplicates_across_partitions(spark, tiny_slices):
    skewed_df = spark.range(80_000, numPartitions=64).select(F.lit(1).alias("key"))
    lookup_df = spark.range(10).selectExpr("int(id) AS key")
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert (
            get_max_partition_size(salted_join(skewed_df, lookup_df, ["key"])) < 25_000
        )


def test_null_safe_join_matches_null_keys(spark):
    left_df = frame(spark, [(None,), (0,)], "k bigint")
    right_df = frame(spark, [(None, "x")], "k bigint, v string")
    assert_rows_equal(
        join_null_safe(left_df, right_df, ["k"], "left"), [(None, "x"), (0, None)]
    )


def test_repeat_rows_spreads_large_count_across_partitions(spark, tiny_slices):
    repeated_df = repeat_rows(
        frame(spark, [("a", 1), ("b", 1_001), ("c", None)], "name string, n bigint"),
        "n",
        "i",
    )
    assert_rows_equal(
        repeated_df, [("a", 0), *(("b", index) for index in range(1_001))]
    )
    assert get_max_partition_size(repeated_df) < 300


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(5)).inputFiles()
    )
