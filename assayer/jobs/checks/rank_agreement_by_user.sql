WITH ranked AS (
    SELECT user_id,
           rank() OVER (PARTITION BY user_id ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST) AS by_time,
           rank() OVER (PARTITION BY user_id ORDER BY transaction_id NULLS FIRST, created_at NULLS FIRST) AS by_id
    FROM purchase_summary
)
SELECT user_id, count(*) AS row_count, count(*) FILTER (by_time <> by_id) AS violations, violations > 0 AS isFailed
FROM ranked
GROUP BY user_id
