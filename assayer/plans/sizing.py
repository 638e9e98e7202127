"""Helpers for choosing slice sizes and task parallelism."""

from pyspark.sql import DataFrame, SparkSession

MIN_SLICE_ROWS_CONFIG_KEY = "spark.assayer.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = "50000"


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the configured minimum number of rows per slice."""
    return int(spark.conf.get(MIN_SLICE_ROWS_CONFIG_KEY, DEFAULT_MIN_SLICE_ROWS))


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has fewer partitions than cores, to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )
