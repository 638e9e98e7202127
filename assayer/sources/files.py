"""File system utilities that work on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Where that is unset, it is ``_checkpoints`` in the warehouse, which executors must share in any case.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        folder
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    ).rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/assayer/{purpose}/{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, deleted when the enclosing ``scratch_scope`` (if any) exits."""
    folder = new_shared_path(spark, "scratch")
    _scoped_scratch_paths.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders that were created inside the block.

    DataFrames built in the block may read from those folders, so write out any results before it exits.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scratch_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def stores_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run the decorated job in its own scratch scope. Its result must read only its inputs and the tables it wrote."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def has_content(spark: SparkSession, folder: str) -> bool:
    """Check whether a folder exists and is non-empty, without fetching the full listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def publish_folder(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a staged folder to ``path``, which must not exist. This is atomic on file systems with atomic renames."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, staged)[1], target_path
    ):
        raise OSError(f"could not publish {staged} as {path}")
