WITH RECURSIVE
-- include: compare_cases.sql
,
-- include: list_entries.sql
SELECT suite_id, test_no, case_name AS test_id, row_id, transaction_id, created_at,
       expiry AS expire_time_after_purchase, expected, differs AS isFailed
FROM runnable JOIN compared USING (suite_id, case_name)
