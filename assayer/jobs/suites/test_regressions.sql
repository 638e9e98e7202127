WITH verdicts AS (
    SELECT suite_id, test_id, run_id, run_at, bool_or(is_failed) AS failed,
           row_number() OVER newest_first AS age, bool_and(bool_or(is_failed)) OVER newest_first AS failed_ever_since
    FROM test_run_history
    WHERE is_failed IS NOT NULL
    GROUP BY suite_id, test_id, run_id, run_at
    WINDOW newest_first AS (PARTITION BY suite_id, test_id ORDER BY run_at DESC, run_id DESC)
)
SELECT suite_id, test_id, count(*) AS verdict_count, arg_min(run_id, age) AS last_run_id,
       arg_min(failed, age) AS isFailed,
       CASE WHEN verdict_count = 1 THEN 'new'
            WHEN isFailed = bool_or(failed AND age = 2) THEN 'same'
            WHEN isFailed THEN 'regressed'
            ELSE 'fixed' END AS trend,
       min(run_at) FILTER (failed_ever_since) AS failing_since
FROM verdicts
GROUP BY suite_id, test_id
