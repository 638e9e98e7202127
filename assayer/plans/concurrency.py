"""Run independent Spark jobs concurrently on a shared cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENCY = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the steps concurrently in the caller's job group and scratch scope, and return their results in order."""
    with_session_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(with_session_properties(copy_context().run), step)
            for step in steps
        ]
    return [future.result() for future in futures]
