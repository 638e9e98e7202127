WITH RECURSIVE
-- include: compare_cases.sql
SELECT run_id, suite_id, run_at, code_revision, test_id, is_failed FROM test_run_history
UNION ALL
SELECT NULL, suite_id, NULL, NULL, 'UDF ' || case_name, bool_or(differs) FROM compared GROUP BY suite_id, case_name
