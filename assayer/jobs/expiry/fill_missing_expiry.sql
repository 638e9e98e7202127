WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT *, epoch_ms(date_trunc('millisecond', timezone('UTC', created_at))) AS start_ms,
           epoch_ms(date_trunc('millisecond', timezone('UTC', expire_time_after_purchase))) AS stored_ms,
           dense_rank() OVER (ORDER BY user_id, product_id) AS chain,
           row_number() OVER (
               PARTITION BY user_id, product_id
               ORDER BY created_at NULLS LAST, transaction_id NULLS FIRST, expire_time_after_purchase NULLS FIRST
           ) AS step
    FROM purchase_summary
),
walk(chain, step, expire_ms) AS (
    SELECT DISTINCT chain, 0::BIGINT, NULL::BIGINT FROM numbered
    UNION ALL
    SELECT n.chain, n.step,
           CASE WHEN n.stored_ms IS NOT NULL OR n.start_ms IS NULL THEN n.stored_ms
                ELSE greatest(n.start_ms, w.expire_ms) + 2592000000 END
    FROM walk w JOIN numbered n ON n.chain = w.chain AND n.step = w.step + 1
)
SELECT user_id, product_id, transaction_id, created_at, expire_time_after_purchase AS stored_expiry, expire_ms
FROM numbered JOIN walk USING (chain, step)
