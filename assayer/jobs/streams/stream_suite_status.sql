WITH tests AS (
    SELECT suite_id, run_id, run_at, bool_or(is_failed) AS failed
    FROM test_run_history
    GROUP BY suite_id, run_id, run_at, test_id
    QUALIFY rank() OVER (PARTITION BY suite_id ORDER BY run_at DESC, run_id DESC) = 1
)
SELECT suite_id, run_id, run_at, count(*) AS test_count, count(*) FILTER (failed) AS failed_tests,
       count(*) FILTER (failed IS NULL) AS aborted_tests, failed_tests + aborted_tests > 0 AS isFailed
FROM tests
GROUP BY suite_id, run_id, run_at
