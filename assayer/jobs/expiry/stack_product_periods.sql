WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT user_id, product_id, transaction_id, created_at,
           CASE WHEN period_days >= 1 THEN period_days ELSE 30 END AS period_days,
           dense_rank() OVER (ORDER BY user_id, product_id) AS chain,
           row_number() OVER (
               PARTITION BY user_id, product_id ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST
           ) AS step
    FROM purchase_summary LEFT JOIN subscription_products USING (product_id)
),
walk(chain, step, expire_us) AS (
    SELECT DISTINCT chain, 0::BIGINT, NULL::HUGEINT FROM numbered
    UNION ALL
    SELECT n.chain, n.step, greatest(epoch_us(n.created_at), w.expire_us) + n.period_days::HUGEINT * 86400000000
    FROM walk w JOIN numbered n ON n.chain = w.chain AND n.step = w.step + 1
)
SELECT user_id, product_id, transaction_id, created_at, period_days,
       CASE WHEN expire_us < epoch_us(TIMESTAMP '10000-01-01') THEN make_timestamptz(expire_us::BIGINT) END
           AS expire_time_after_purchase
FROM numbered JOIN walk USING (chain, step)
