"""Batch and streaming readers that load input tables by name with their declared schemas."""

import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayer.sources.files import get_shared_folder
from assayer.sources.schemas import TABLE_SCHEMAS

CATALOG_PREFIX = "catalog:"
LIBRARY_SCHEMA = "assayer"

FILES_PER_BATCH_CONFIG_KEY = "spark.assayer.filesPerBatch"
DEFAULT_FILES_PER_BATCH = "10000"

# By default, Spark ignores files more than a week older than the newest one, which could skip restored files.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def get_table_schema(name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return TABLE_SCHEMAS[name]


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files.

    If ``data_dir`` has the form ``catalog:<schema>``, read the catalog table ``<schema>.<name>`` instead.
    For a table that is not declared in ``schemas``, pass ``schema`` as a DDL string.
    """
    schema = schema or get_table_schema(name)
    if table := _resolve_catalog_name(data_dir, name):
        return spark.table(table).to(StructType.fromDDL(schema))
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def make_table_readers(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Return a lazy reader for each table, so that a missing table fails only the checks that need it."""
    return {name: partial(read_table, spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, all_at_once: bool = False
) -> DataFrame:
    """Read an input table as a file stream, with up to ``spark.assayer.filesPerBatch`` files per micro-batch.

    With ``all_at_once``, each micro-batch includes all pending files, so their write order does not matter.
    """
    schema = get_table_schema(name)
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_CONFIG_KEY, DEFAULT_FILES_PER_BATCH
    )
    rate_limit = {} if all_at_once else {"maxFilesPerTrigger": files_per_batch}
    if table := _resolve_catalog_name(data_dir, name):
        return (
            spark.readStream.options(**_MAX_FILE_AGE_OPTIONS, **rate_limit)
            .table(table)
            .to(StructType.fromDDL(schema))
        )
    # A streaming path must be a folder or a glob; the braces make it a glob that also matches a single file.
    return stream_files(spark, data_dir, f"{{{name}.parquet}}", schema, **rate_limit)


def stream_files(
    spark: SparkSession, folder: str, pattern: str, schema: str, **options: str
) -> DataFrame:
    """Stream the Parquet files or folders in ``folder`` that match the glob ``pattern``."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder))
    reader = spark.readStream.options(**_MAX_FILE_AGE_OPTIONS, **options)
    return reader.schema(schema).parquet(f"{escaped_folder}/{pattern}")


def qualify_library_name(spark: SparkSession, name: str) -> str:
    """Qualify a function or table name with the library's catalog schema, creating the schema if needed."""
    location = f"{get_shared_folder(spark)}/assayer/catalog"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {LIBRARY_SCHEMA} LOCATION {{location}}",
        location=location,
    )
    return f"{LIBRARY_SCHEMA}.{name}"


def _resolve_catalog_name(data_dir: str, name: str) -> str | None:
    location = str(data_dir)
    return (
        f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
        if location.startswith(CATALOG_PREFIX)
        else None
    )
