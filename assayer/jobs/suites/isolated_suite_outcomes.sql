WITH RECURSIVE
-- include: compare_cases.sql
,
-- include: list_entries.sql
, verdicts AS (SELECT suite_id, case_name, bool_or(differs_null_safe) AS failed FROM compared GROUP BY ALL)
SELECT suite_id, count(*) FILTER (NOT failed) AS tests_passed, count(*) FILTER (failed) AS tests_failed,
       count(*) FILTER (NOT has_case) AS tests_errored, tests_failed + tests_errored > 0 AS isFailed
FROM test_suites LEFT JOIN entries USING (suite_id) LEFT JOIN verdicts USING (suite_id, case_name)
GROUP BY suite_id
