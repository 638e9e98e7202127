import pytest

from assayer.llm import jobs
from tests.support import assert_matches_sql

JOBS_WITH_REFERENCE_SQL = [
    jobs.quality_verdicts,
    jobs.benchmark_overlap,
    jobs.archive_pages,
    jobs.near_duplicate_groups,
]


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_sample_data(spark, data_root, job):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(job(spark, data_dir), job, data_dir)
