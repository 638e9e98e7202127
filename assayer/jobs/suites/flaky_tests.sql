WITH verdicts AS (
    SELECT suite_id, test_id, code_revision, bool_or(is_failed) AS failed, max(run_at) AS run_at,
           count(DISTINCT bool_or(is_failed)) OVER (PARTITION BY suite_id, test_id, code_revision) = 2 AS flaky
    FROM test_run_history
    WHERE is_failed IS NOT NULL AND code_revision IS NOT NULL
    GROUP BY suite_id, test_id, code_revision, run_id
)
SELECT suite_id, test_id, count(DISTINCT code_revision) AS revisions,
       count(DISTINCT code_revision) FILTER (flaky) AS flaky_revisions,
       count(*) FILTER (flaky AND failed) AS flaky_failures, max(run_at) FILTER (flaky) AS last_flaky_at
FROM verdicts
GROUP BY suite_id, test_id
HAVING flaky_revisions > 0
