WITH followed AS (
    SELECT load_id, received_at + INTERVAL 1 HOUR AS times_out_at,
           lead(received_at) OVER (PARTITION BY load_id ORDER BY received_at) AS next_at
    FROM purchase_summary
),
clock AS (
    SELECT max(received_at) AS latest
    FROM (SELECT received_at FROM purchase_summary UNION ALL SELECT beat_at FROM scheduler_heartbeat)
),
loads AS (
    SELECT load_id,
           coalesce(min(finished_at), min(times_out_at) FILTER (next_at IS NULL OR next_at > times_out_at)) AS closes_at
    FROM followed FULL JOIN load_log USING (load_id)
    GROUP BY load_id
),
-- Each load is checked twice: with its rows in time, and whole.
ranked AS (
    SELECT load_id, is_whole, transaction_id, created_at,
           rank() OVER (one_check ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST) AS by_time,
           rank() OVER (one_check ORDER BY transaction_id NULLS FIRST, created_at NULLS FIRST) AS by_id
    FROM purchase_summary JOIN loads USING (load_id), (VALUES (false), (true)) AS checks(is_whole)
    WHERE is_whole OR received_at <= closes_at
    WINDOW one_check AS (PARTITION BY load_id, is_whole)
),
checked AS (
    SELECT load_id, is_whole, count(*) AS checked_rows,
           CASE WHEN count(DISTINCT transaction_id) <> count(DISTINCT created_at) THEN 'parity_failed'
                WHEN bool_or(by_time <> by_id) THEN 'order_failed' END AS failure
    FROM ranked
    GROUP BY load_id, is_whole
),
judged AS (
    SELECT load_id, closes_at, coalesce(in_time.checked_rows, 0) AS row_count,
           coalesce(whole.checked_rows, 0) - row_count AS late_rows, whole.failure AS late_failure,
           CASE WHEN (closes_at < (SELECT latest FROM clock)) IS NOT TRUE THEN 'open'
                WHEN row_count = 0 THEN 'empty'
                ELSE coalesce(in_time.failure, 'published') END AS outcome
    FROM loads
    LEFT JOIN (FROM checked WHERE NOT is_whole) AS in_time USING (load_id)
    LEFT JOIN (FROM checked WHERE is_whole) AS whole USING (load_id)
)
SELECT load_id, closes_at, row_count, late_rows, outcome,
       CASE WHEN outcome = 'published' THEN row_count ELSE 0 END AS published_rows,
       CASE WHEN late_rows = 0 THEN NULL
            WHEN outcome NOT IN ('published', 'empty') THEN 'load_refused'
            ELSE coalesce(late_failure, 'recovered') END AS late_outcome,
       CASE WHEN late_outcome = 'recovered' THEN late_rows ELSE 0 END AS recovered_rows
FROM judged
