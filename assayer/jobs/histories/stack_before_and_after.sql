WITH RECURSIVE
-- include: compare_cases.sql
SELECT suite_id, case_name,
       list(
           struct_pack(user_id, product := product_id, expire_time_after_purchase, transaction_id, created_at)
           ORDER BY row_id
       ) AS original,
       list(
           struct_pack(user_id, product := product_id, expire_time_after_purchase := expiry, transaction_id, created_at)
           ORDER BY row_id
       ) AS processed
FROM compared
GROUP BY suite_id, case_name
