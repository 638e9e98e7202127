WITH RECURSIVE
-- include: compare_cases.sql
,
-- include: list_entries.sql
, recorded AS (
    FROM test_run_history QUALIFY rank() OVER (PARTITION BY suite_id ORDER BY run_at DESC, run_id DESC) = 1
)
SELECT suite_id, test_id, bool_or(is_failed) AS isFailed, run_id
FROM recorded ANTI JOIN runnable USING (suite_id)
GROUP BY suite_id, test_id, run_id
UNION ALL
SELECT suite_id, 'UDF ' || case_name, bool_or(differs), NULL
FROM compared SEMI JOIN runnable USING (suite_id, case_name)
GROUP BY suite_id, case_name
