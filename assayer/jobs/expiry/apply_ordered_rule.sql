WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT *, epoch_ms(date_trunc('millisecond', timezone('UTC', created_at))) AS start_ms,
           dense_rank() OVER (ORDER BY user_id, product_id) AS chain,
           row_number() OVER (PARTITION BY user_id, product_id ORDER BY created_at, transaction_id NULLS FIRST) AS step
    FROM purchase_summary
    WHERE created_at IS NOT NULL
),
walk(chain, step, accepted, expire_ms) AS (
    SELECT chain, step, true, start_ms + 2592000000 FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.chain, n.step, w.expire_ms - n.start_ms <= 7776000000 AS has_room,
           CASE WHEN has_room THEN greatest(n.start_ms, w.expire_ms) + 2592000000 ELSE w.expire_ms END
    FROM walk w JOIN numbered n ON n.chain = w.chain AND n.step = w.step + 1
)
SELECT user_id, product_id, transaction_id, created_at, accepted, expire_ms FROM numbered JOIN walk USING (chain, step)
