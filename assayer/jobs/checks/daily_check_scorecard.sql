WITH arrivals AS (SELECT *, timezone('UTC', received_at)::DATE AS received_day FROM purchase_summary),
totals AS (
    SELECT received_day, count(*) AS row_count,
           count(*) FILTER (user_id IS NULL OR product_id IS NULL OR transaction_id IS NULL OR created_at IS NULL)
               AS incomplete_rows
    FROM arrivals
    GROUP BY received_day
),
timed AS (
    SELECT *,
           rank() OVER (PARTITION BY received_day ORDER BY created_at, transaction_id) AS by_time,
           rank() OVER (PARTITION BY received_day ORDER BY transaction_id, created_at) AS by_id,
           count(*) OVER same_id AS id_rows,
           count(DISTINCT created_at) OVER same_id AS id_times
    FROM arrivals
    WHERE transaction_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW same_id AS (PARTITION BY received_day, transaction_id)
)
SELECT received_day, row_count, incomplete_rows,
       count(DISTINCT transaction_id) - count(DISTINCT created_at) AS parity_gap,
       count(DISTINCT transaction_id) FILTER (id_rows > 1) AS repeated_ids,
       count(DISTINCT transaction_id) FILTER (id_times > 1) AS conflicting_ids,
       count(*) FILTER (by_time <> by_id) AS misplaced_rows,
       incomplete_rows + abs(parity_gap) + repeated_ids + conflicting_ids + misplaced_rows > 0 AS isFailed
FROM totals LEFT JOIN timed USING (received_day)
GROUP BY received_day, row_count, incomplete_rows
