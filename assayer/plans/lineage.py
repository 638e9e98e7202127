"""Helpers for computing a result once and reusing it. All of them tolerate executor loss."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.sources.files import new_scratch_path, scratch_scope


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage by writing ``df`` to the shared scratch directory and reading it back.

    Unlike a row-based checkpoint, the copy is columnar, so later reads get column pruning and size statistics.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_in_scope(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_df``, then delete the intermediate files it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        result = build_df()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def apply_materialized_steps(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, each to the materialized output of the previous one.

    A step's intermediate files and materialized input are deleted as soon as its own output is written.
    """
    return (
        materialize_in_scope(
            df.sparkSession, lambda: steps[-1](apply_materialized_steps(df, steps[:-1]))
        )
        if steps
        else df
    )


def snapshot_on_driver(df: DataFrame) -> DataFrame:
    """Collect a DataFrame of bounded size to the driver, so that every later use and retry sees the same rows."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row. Spark would inline a plain one wherever a filter or join uses it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def split_by_condition(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """The rows that meet a condition and all others, from one write that is partitioned by it."""
    path = new_scratch_path(df.sparkSession)
    flagged = df.withColumn("meets_condition", condition.eqNullSafe(True))
    flagged.write.partitionBy("meets_condition").parquet(path)
    materialized = df.sparkSession.read.schema(flagged.schema).parquet(path)
    return tuple(
        materialized.filter(F.col("meets_condition") == is_match).drop(
            "meets_condition"
        )
        for is_match in (True, False)
    )
