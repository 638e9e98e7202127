"""Write results to catalog tables, which plain SQL can query and append to without this library."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.names import quote_table_name, quoted
from assayer.sources.files import has_content, publish_folder
from assayer.sources.results import ResultTable, stage_rows

BATCH_ID_COL = "batch_id"


def write_results(results: DataFrame, name: str, batch_id: int | None = None) -> None:
    """Append ``results`` to the catalog table ``name``, creating it if needed. Missing columns are filled with null.

    With ``batch_id``, as passed by ``foreachBatch``, the table is Parquet with one partition per batch. Each batch
    write is then atomic and idempotent.
    """
    spark = results.sparkSession
    table = quote_table_name(name)
    if not spark.catalog.tableExists(table):
        if batch_id is None:
            results.write.saveAsTable(table, format="parquet")
            return
        empty_df = results.limit(0).withColumn(
            BATCH_ID_COL, F.lit(batch_id).cast("bigint")
        )
        empty_df.write.saveAsTable(table, format="parquet", partitionBy=BATCH_ID_COL)
    if unknown_cols := [
        column for column in results.columns if column not in spark.table(table).columns
    ]:
        raise ValueError(f"the table {name} has no columns {unknown_cols}")
    if batch_id is None:
        column_list = ", ".join(map(quoted, results.columns))
        target = f"{table} ({column_list})".replace("{", "{{").replace("}", "}}")
        spark.sql(f"INSERT INTO {target} SELECT * FROM {{results}}", results=results)
    else:
        _add_batch_partition(results, table, batch_id)


def name_result(table: ResultTable, name: str) -> None:
    """Register the current version of a result table as the external catalog table ``name``.

    Appends from jobs and from SQL go to the same folder. After an overwrite, call this again to atomically point the
    catalog table at the new version. As with any Parquet table, other sessions that have already read it need
    ``REFRESH TABLE``.
    """
    spark = table.spark
    target = quote_table_name(name)
    schema = table.schema.toNullable()
    if not spark.catalog.tableExists(target):
        spark.catalog.createTable(
            target, table.folder, "parquet", schema, recursiveFileLookup="true"
        )
    elif (
        _describe_table(spark, target)["type"] == "EXTERNAL"
        and _get_column_types(spark, target) == table.read().dtypes
    ):
        spark.sql(f"ALTER TABLE {target} SET LOCATION {{folder}}", folder=table.folder)
    else:
        raise ValueError(
            f"{name} exists, and is not an external table with the columns of {table.path}"
        )


def _add_batch_partition(results: DataFrame, table: str, batch_id: int) -> None:
    spark = results.sparkSession
    metadata = _describe_table(spark, table)
    if (metadata.get("provider"), metadata.get("partition_columns")) != (
        "parquet",
        [BATCH_ID_COL],
    ):
        raise ValueError(
            f"to take numbered batches, {table} must be Parquet and partitioned by {BATCH_ID_COL} alone"
        )
    location = metadata["location"]
    partition = f"{BATCH_ID_COL}={batch_id:d}"
    if not has_content(spark, f"{location}/{partition}"):
        schema = spark.table(table).drop(BATCH_ID_COL).schema
        null_cols = {
            column: F.lit(None)
            for column in schema.names
            if column not in results.columns
        }
        publish_folder(
            spark,
            stage_rows(results.withColumns(null_cols).to(schema), location),
            f"{location}/{partition}",
        )
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({partition})")


def _describe_table(spark: SparkSession, table: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])


def _get_column_types(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    return [
        (column.name, column.dataType) for column in spark.catalog.listColumns(table)
    ]
