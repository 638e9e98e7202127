"""Job discovery and reference SQL lookup."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

FAMILIES = (
    "checks",
    "expiry",
    "histories",
    "suites",
    "health",
    "loading",
    "streams",
    "estimates",
)


def get_family_jobs(family: str) -> dict[str, Job]:
    """Return the jobs in a family, keyed by name."""
    return get_module_jobs(import_module(f"assayer.jobs.{family}.jobs"))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a jobs module, keyed by name, in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for family in FAMILIES
        for name, job in get_family_jobs(family).items()
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query that computes a job's expected result from the input tables, or None if it has none.

    Each ``-- include: <file>`` directive is replaced with the CTEs from that file in this package.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / f"{job.__name__}.sql"
    return _expand_includes(sql_file) if sql_file and sql_file.is_file() else None


def _expand_includes(sql_file: Traversable) -> str:
    sql = sql_file.read_text(encoding="utf-8").strip()
    return re.sub(
        r"-- include: (\w+\.sql)",
        lambda match: _expand_includes(resources.files(__package__) / match[1]),
        sql,
    )
