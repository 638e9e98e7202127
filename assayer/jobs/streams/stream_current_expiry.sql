WITH RECURSIVE
purchases AS (
    SELECT DISTINCT user_id, product_id, transaction_id, created_at
    FROM purchase_summary
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY user_id, product_id) AS chain,
           row_number() OVER (PARTITION BY user_id, product_id ORDER BY created_at) AS step
    FROM purchases
),
-- include: stack_chains.sql
SELECT user_id, product_id, count(*) AS purchase_count, max(created_at) AS last_created_at,
       arg_max(expire_ms, step) AS expire_ms
FROM stacked
GROUP BY user_id, product_id
