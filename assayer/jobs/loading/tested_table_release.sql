WITH RECURSIVE
candidate AS (
    SELECT DISTINCT transaction_id, user_id, product_id, created_at
    FROM payment_transaction
    WHERE translate(pay_status, 'CAPTURED', 'captured') = 'captured'
      AND transaction_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY user_id, product_id) AS chain,
           row_number() OVER (PARTITION BY user_id, product_id ORDER BY created_at, transaction_id) AS step,
           rank() OVER (ORDER BY created_at, transaction_id) AS by_time,
           rank() OVER (ORDER BY transaction_id, created_at) AS by_id
    FROM candidate
),
-- include: stack_chains.sql
SELECT transaction_id, user_id, product_id, created_at, expire_ms,
       (SELECT count(DISTINCT transaction_id) = count(DISTINCT created_at) AND bool_and(by_time = by_id) FROM numbered)
           AS published
FROM stacked
