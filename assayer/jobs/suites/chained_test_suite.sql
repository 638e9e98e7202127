WITH RECURSIVE
-- include: compare_cases.sql
,
-- include: list_entries.sql
, first_cases AS (
    SELECT suite_id, transaction_id, created_at,
           rank() OVER (PARTITION BY suite_id ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST) AS by_time,
           rank() OVER (PARTITION BY suite_id ORDER BY transaction_id NULLS FIRST, created_at NULLS FIRST) AS by_id
    FROM runnable JOIN test_case_rows USING (suite_id, case_name)
    WHERE test_no = 1
)
SELECT suite_id, 'UDF ' || case_name AS test_id, bool_or(differs) AS isFailed,
       list(
           struct_pack(transaction_id, created_at, expire_time_after_purchase := expiry, expected, isFailed := differs)
           ORDER BY row_id
       ) AS info
FROM runnable JOIN compared USING (suite_id, case_name)
GROUP BY suite_id, test_no, case_name
UNION ALL
SELECT suite_id, 'For every (transaction_id) there is one and only one (created_at): ',
       count(DISTINCT transaction_id) <> count(DISTINCT created_at), NULL
FROM first_cases
GROUP BY suite_id
UNION ALL
SELECT suite_id, 'Transaction_ids are consecutive: ', bool_or(by_time <> by_id), NULL FROM first_cases GROUP BY suite_id
