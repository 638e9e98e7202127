WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY load_id ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST) AS by_time,
           rank() OVER (PARTITION BY load_id ORDER BY transaction_id NULLS FIRST, created_at NULLS FIRST) AS by_id
    FROM purchase_summary
)
SELECT load_id, count(by_id) AS row_count, row_count = 0 AS empty_failed,
       count(DISTINCT transaction_id) <> count(DISTINCT created_at) AS parity_failed,
       count(*) FILTER (by_time <> by_id) > 0 AS order_failed,
       CASE WHEN parity_failed OR order_failed THEN 0 ELSE row_count END AS forwarded_rows
FROM ranked FULL JOIN load_log USING (load_id)
GROUP BY load_id
