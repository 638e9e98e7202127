WITH RECURSIVE
purchases AS (
    SELECT user_id, product_id, transaction_id, created_at
    FROM purchase_summary
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY as_loaded, user_id, product_id) AS chain,
           row_number() OVER (PARTITION BY as_loaded, user_id, product_id ORDER BY created_at) AS step
    FROM (SELECT *, true AS as_loaded FROM purchases UNION ALL SELECT DISTINCT *, false FROM purchases)
),
-- include: stack_chains.sql
, finals AS (
    SELECT user_id, product_id, max(expire_ms) FILTER (as_loaded) AS expire_ms,
           max(expire_ms) FILTER (NOT as_loaded) AS deduplicated_expire_ms
    FROM stacked
    GROUP BY user_id, product_id
)
SELECT *, expire_ms - deduplicated_expire_ms AS unpaid_ms FROM finals WHERE unpaid_ms <> 0
