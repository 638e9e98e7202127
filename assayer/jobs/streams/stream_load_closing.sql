WITH followed AS (
    SELECT load_id, received_at + INTERVAL 1 HOUR AS times_out_at,
           lead(received_at) OVER (PARTITION BY load_id ORDER BY received_at) AS next_at
    FROM purchase_summary
),
loads AS (
    SELECT load_id,
           coalesce(min(finished_at), min(times_out_at) FILTER (next_at IS NULL OR next_at > times_out_at)) AS closes_at
    FROM followed FULL JOIN load_log USING (load_id)
    GROUP BY load_id
),
in_time AS (
    SELECT load_id, transaction_id, created_at,
           rank() OVER (PARTITION BY load_id ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST) AS by_time,
           rank() OVER (PARTITION BY load_id ORDER BY transaction_id NULLS FIRST, created_at NULLS FIRST) AS by_id
    FROM purchase_summary JOIN loads USING (load_id)
    WHERE received_at <= closes_at
),
judged AS (
    SELECT load_id, closes_at, count(by_id) AS row_count,
           CASE WHEN (closes_at < (SELECT max(received_at) FROM purchase_summary)) IS NOT TRUE THEN 'open'
                WHEN count(by_id) = 0 THEN 'empty'
                WHEN count(DISTINCT transaction_id) <> count(DISTINCT created_at) THEN 'parity_failed'
                WHEN bool_or(by_time <> by_id) THEN 'order_failed'
                ELSE 'published' END AS outcome
    FROM loads LEFT JOIN in_time USING (load_id)
    GROUP BY load_id, closes_at
)
SELECT load_id, closes_at, row_count, coalesce(delivered, 0) - row_count AS late_rows, outcome,
       CASE WHEN outcome = 'published' THEN row_count ELSE 0 END AS published_rows
FROM judged LEFT JOIN (SELECT load_id, count(*) AS delivered FROM purchase_summary GROUP BY load_id) USING (load_id)
