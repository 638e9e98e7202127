-- Every purchase row with its expire_ms, as stacked.
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY user_id, product_id) AS chain,
           row_number() OVER (
               PARTITION BY user_id, product_id
               ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST, expire_time_after_purchase NULLS FIRST
           ) AS step
    FROM purchase_summary
),
-- include: stack_chains.sql
