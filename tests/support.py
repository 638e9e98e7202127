"""Shared test helpers."""

import os
import subprocess
import sys
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.jobs.catalog import Job, get_reference_sql
from assayer.sources.results import ResultTable
from assayer.sources.schemas import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY_MS = 86_400_000


def day(days: float, **offset: float) -> datetime:
    """Return midnight UTC on 2024-01-01 plus ``days`` and any additional ``timedelta`` offset."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, **offset)


def ms(time: datetime | None) -> int | None:
    return None if time is None else (time - EPOCH) // timedelta(milliseconds=1)


def reference_stacked_expiries(
    start_times, period_days=30, extension_days=None
) -> list[int | None]:
    """Compute one subscription's stacked expiries in epoch milliseconds, as a row-by-row reference implementation."""
    expiries, expiry = [], None
    for start in map(ms, start_times):
        if start is None:
            expiries.append(None)
            continue
        is_active = expiry is not None and start <= expiry
        expiry = (
            expiry + (extension_days or period_days) * DAY_MS
            if is_active
            else start + period_days * DAY_MS
        )
        expiries.append(expiry)
    return expiries


def nulls_first(values) -> tuple:
    """Return a tuple sort key that orders None before all other values."""
    return tuple((value is not None, value) for value in values)


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in records(df)]


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_counts = Counter(collect_tuples(df))
    expected_counts = Counter(map(tuple, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_at_commit(
    table_name: str, skip: int = 0, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before (or just ``after``) a commit to a table, once ``skip`` commits have succeeded."""
    original_commit = ResultTable.commit
    commit_counter = count()

    def commit_or_fail(table: ResultTable, *args, **kwargs) -> None:
        should_fail = table.path.endswith(table_name) and next(commit_counter) == skip
        if after or not should_fail:
            original_commit(table, *args, **kwargs)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with patch.object(ResultTable, "commit", commit_or_fail):
        yield


@contextmanager
def rows_written() -> Iterator[list[int]]:
    """Record the row count of each Parquet write in a ``with`` block, including intermediate writes."""
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(path).rglob("*.parquet")
            )
        )

    with patch.object(DataFrameWriter, "parquet", write_and_count):
        yield row_counts


def run_without_library_on_workers(folder: Path, data_dir: Path, *jobs: Job) -> None:
    """Run jobs in a subprocess where only the driver can import the library."""
    script = f"""if True:
        import importlib, sys
        sys.path.insert(0, {str(Path(__file__).parents[1])!r})
        from assayer.session import build_session
        spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2", "spark.assayer.minSliceRows": "50"}})
        for module, name in {[(job.__module__, job.__name__) for job in jobs]!r}:
            assert getattr(importlib.import_module(module), name)(spark, {str(data_dir)!r}).collect()"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=folder,
        env=env,
        capture_output=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]


def write_tables(folder: Path, file_name: str = "part", **tables) -> str:
    """Write one Parquet file to each named input table and return the data directory."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        temp_path = folder / f"{name}.parquet" / f".{file_name}"
        pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[name]), temp_path)
        temp_path.rename(temp_path.with_name(f"{file_name}.parquet"))
    return str(folder)


def read_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'Asia/Kathmandu'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir) -> None:
    """Assert that the result has the same columns, types and rows as the job's reference SQL."""
    with connect_duckdb(data_dir) as connection:
        connection.execute(f"CREATE TABLE stated AS {get_reference_sql(job)}")
        connection.from_arrow(result_df.toArrow()).create("computed")
        expected = connection.table("stated")
        actual = connection.table("computed")
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        unexpected = connection.sql(
            "FROM computed EXCEPT ALL FROM stated ORDER BY ALL LIMIT 3"
        ).fetchall()
        missing = connection.sql(
            "FROM stated EXCEPT ALL FROM computed ORDER BY ALL LIMIT 3"
        ).fetchall()
        assert (
            not unexpected and not missing
        ), f"unexpected: {unexpected}\nmissing: {missing}"
