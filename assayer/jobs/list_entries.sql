-- The entries of all suites, and those of the suites in which every entry names a case.
entries AS (
    SELECT listed.*, known.suite_id IS NOT NULL AS has_case
    FROM (SELECT suite_id, unnest(tests) AS case_name, generate_subscripts(tests, 1) AS test_no FROM test_suites) listed
    LEFT JOIN (SELECT DISTINCT suite_id, case_name FROM test_case_rows) known
        ON known.suite_id = listed.suite_id AND known.case_name = listed.case_name
),
runnable AS (
    SELECT * FROM entries WHERE suite_id NOT IN (SELECT suite_id FROM entries WHERE NOT has_case)
)
