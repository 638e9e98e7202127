WITH RECURSIVE
-- include: compare_cases.sql
SELECT row_id, suite_id, case_name, expiry AS expire_time_after_purchase, expected, differs_null_safe AS isFailed,
       differs_null_safe AND NOT differs AS one_side_null
FROM compared
