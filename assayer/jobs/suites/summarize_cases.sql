WITH RECURSIVE
-- include: compare_cases.sql
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY chain ORDER BY differs_null_safe DESC, row_id) AS turn FROM compared
)
SELECT suite_id, case_name, bool_or(differs_null_safe) AS isFailed, count(*) AS row_count,
       count(*) FILTER (differs_null_safe) AS violations,
       list(
           struct_pack(
               transaction_id, created_at, expire_time_after_purchase := expiry, expected, isFailed := differs_null_safe
           )
           ORDER BY row_id
       ) FILTER (turn <= 100) AS info
FROM ranked
GROUP BY suite_id, case_name
