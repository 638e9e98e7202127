"""I/O helpers for non-tabular files: vocabularies on the driver, models, and shared storage accessed from tasks."""

import json
import os
import pickle
import uuid
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import SparkSession


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a vocabulary or model with its code using cloudpickle. Each Python worker caches one copy."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def write_model(spark: SparkSession, path: str, fields: dict[str, Any]) -> None:
    """Write a small model as JSON to a new directory. Arrays become lists, and numbers keep full precision."""
    model_json = json.dumps(fields, default=np.ndarray.tolist)
    spark.createDataFrame(pa.table({"value": [model_json]})).coalesce(1).write.text(
        path
    )


def read_model(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the model fields saved by ``write_model``."""
    return json.loads(spark.read.text(path).first()["value"])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI Spark would use for a path, so tasks do not mistake it for a local path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
    )


def make_attempt_file_name(suffix: str) -> str:
    """Return a file name unique to this task attempt, so a failed attempt's file is never referenced by an index."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(directory_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for buffered writing, with no compression regardless of its extension."""
    file_system, directory = _resolve_filesystem(directory_uri)
    file_system.create_dir(directory)
    return file_system.open_output_stream(
        f"{directory}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(directory_uri: str, name: str, mapped: bool = False) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if ``mapped`` is set and the filesystem is local."""
    file_system, directory = _resolve_filesystem(directory_uri)
    if mapped and isinstance(file_system, LocalFileSystem):
        return pa.memory_map(f"{directory}/{name}")
    return file_system.open_input_file(f"{directory}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
