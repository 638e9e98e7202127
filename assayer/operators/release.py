"""Write-audit-publish: publish a table only after its tests pass."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import is_true
from assayer.sources.results import ResultTable


class ReleaseResult(NamedTuple):
    """The tested rows and whether they were published."""

    candidate: DataFrame
    published: bool


def all_passed(verdicts: DataFrame) -> bool:
    """Return whether ``verdicts`` is non-empty and every test passed."""
    return bool(verdicts.agg(F.bool_and(is_true(~F.col("isFailed")))).first()[0])


def release_if_passing(
    candidate: DataFrame,
    run_tests: Callable[[DataFrame], DataFrame],
    table: ResultTable,
    verdicts: ResultTable,
) -> ReleaseResult:
    """Stage ``candidate``, record the verdicts from ``run_tests``, and publish it if every test passes.

    The candidate is computed and written once, so the published files are exactly the ones that were
    tested. Readers see the previous version of the table until the commit.
    """
    staged_folder = table.stage(candidate)
    staged_df = table.read_folders([staged_folder])
    if not all_passed(verdicts.replace(run_tests(staged_df)).read()):
        return ReleaseResult(staged_df, published=False)
    table.commit(staged_folder)
    return ReleaseResult(table.read(), published=True)
