WITH RECURSIVE
purchases AS (
    SELECT DISTINCT user_id || ':' || product_id AS chain, user_id, product_id, transaction_id, created_at
    FROM purchase_summary
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY chain ORDER BY created_at, transaction_id) AS step
    FROM purchases
    QUALIFY dense_rank() OVER (PARTITION BY product_id ORDER BY sha256(chain)) <= 5
),
-- include: stack_chains.sql
SELECT chain AS case_name, step AS row_no, user_id, product_id, transaction_id, created_at, expire_ms AS expected_ms
FROM stacked
