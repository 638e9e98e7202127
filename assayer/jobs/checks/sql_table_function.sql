WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT user_id, product_id, transaction_id, created_at,
           row_number() OVER (PARTITION BY user_id, product_id ORDER BY created_at, transaction_id) AS step
    FROM payment_transaction
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_id IS NOT NULL AND created_at IS NOT NULL
),
walk(user_id, product_id, step, opens, burst_no, first_transaction_id, started_at) AS (
    SELECT user_id, product_id, step, true, step, transaction_id, created_at FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.user_id, n.product_id, n.step, epoch_us(n.created_at) - epoch_us(w.started_at) >= 3600000000 AS is_new,
           w.burst_no + is_new::BIGINT, if(is_new, n.transaction_id, w.first_transaction_id),
           if(is_new, n.created_at, w.started_at)
    FROM walk w JOIN numbered n ON n.user_id = w.user_id AND n.product_id = w.product_id AND n.step = w.step + 1
)
SELECT user_id, product_id, burst_no, first_transaction_id, started_at, max(created_at) AS ended_at,
       count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids
FROM numbered JOIN walk USING (user_id, product_id, step)
GROUP BY ALL
HAVING distinct_ids > 1
