WITH RECURSIVE
purchases AS (
    SELECT user_id, product_id, transaction_id, created_at, min(received_at) AS first_received_at,
           unnest([true, false]) AS as_arrived
    FROM purchase_summary
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY user_id, product_id, transaction_id, created_at
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY as_arrived, user_id, product_id) AS chain,
           row_number() OVER (
               PARTITION BY as_arrived, user_id, product_id
               ORDER BY CASE WHEN as_arrived THEN first_received_at END, created_at, transaction_id
           ) AS step
    FROM purchases
),
-- include: stack_chains.sql
SELECT user_id, product_id, transaction_id, created_at, first_received_at,
       max(s.expire_ms) FILTER (as_arrived) AS arrival_expire_ms, max(s.expire_ms) FILTER (NOT as_arrived) AS expire_ms
FROM stacked s
GROUP BY user_id, product_id, transaction_id, created_at, first_received_at
HAVING min(s.expire_ms) <> max(s.expire_ms)
